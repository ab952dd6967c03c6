"""Test reports against hand-calculated results, using small synthetic datasets of boundary cases.

Day numbers are relative to August 2026. The run is for the 14th, its window includes the 13th, and today is the 15th.
"""

import hashlib
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.support import assert_same_rows, collect_tuples, write_snapshot
from tradelake.operators import hot_keys
from tradelake.queries.catalog import QUERIES
from tradelake.schema import (
    LANDING_FILES,
    LANDING_LINES,
    RAW,
    REJECTED,
    STAGED,
    TRADE_FIELDS,
    VALID,
)

FIXED_TIMESTAMP = datetime(2026, 8, 1)


def day(number):
    return None if number is None else date(2026, 7, 31) + timedelta(days=number)


def terms(
    trade_id,
    version,
    notional=100,
    matures=400,
    executed=0,
    counterparty="CP",
    currency="USD",
):
    return (
        trade_id,
        Decimal(version),
        counterparty,
        Decimal(notional),
        currency,
        day(matures),
        day(executed),
    )


def raw(trade_id, version, batch, **overrides):
    return *(
        None if value is None else str(value)
        for value in terms(trade_id, version, **overrides)
    ), day(batch)


def sent(batch=1, **overrides):
    """Build a default raw row, overriding the given fields with verbatim values."""
    return *(dict(zip(TRADE_FIELDS, raw("A", 1, batch))) | overrides).values(), day(
        batch
    )


def staged(trade_id, version, batch, **overrides):
    return *terms(trade_id, version, **overrides), day(batch), FIXED_TIMESTAMP


def booked(trade_id, version, batch=0, status="ACTIVE", **overrides):
    return *terms(trade_id, version, **overrides), status, day(batch), FIXED_TIMESTAMP


def rejected(trade_id, version, batch=0, reason="STALE_VERSION: made up", **overrides):
    return *terms(trade_id, version, **overrides), day(batch), reason, FIXED_TIMESTAMP


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query_name, tables, columns, expected):
        result = QUERIES[query_name](spark, write_snapshot(tmp_path, tables))
        assert_same_rows(collect_tuples(result, *columns.split()), expected)

    return assert_query_result


def test_batch_reconciliation(check):
    rows = [
        raw("A", 2, 1),
        raw("A", 2, 2),
        raw("A", 2, 2),
        raw("A", 1, 2),
        raw("A", 9, None),
    ]
    rows += [
        raw("B", 1, 1, matures=0),
        raw("B", 2, 1, matures=-1),
        raw("C", 1, 2, matures=None),
        raw("C", 1, 2),
    ]
    rows += [raw("D", 1, 2, notional=101, matures=None), raw("D", 1, 2)]
    columns = "etl_date raw_rows duplicate_rows invalid_maturity_rows early_maturity_rows stale_rows accepted_rows"
    expected = [(day(1), 3, 1, 0, 1, 0, 1), (day(2), 7, 3, 1, 0, 1, 2)]
    check(
        "batch_reconciliation", {RAW: rows, VALID: [booked("A", 2)]}, columns, expected
    )


def test_status_trend_by_run(check):
    tables = {
        VALID: [booked("A", 1, matures=2)],
        REJECTED: [rejected("C", 1)],
        STAGED: [
            staged("A", 1, 4),
            staged("B", 1, 6),
            staged("B", 2, 7),
            staged("B", 3, 9),
        ]
        + [staged("C", 1, 9, matures=None)],
    }
    counts = (
        [(1, 0, 1)] + [(0, 1, 1)] * 2 + [(1, 0, 1)] * 2 + [(2, 0, 1)] + [(2, 0, 2)] * 9
    )
    expected = [(day(number), *row) for number, row in enumerate(counts, start=1)]
    check(
        "status_trend_by_run",
        tables,
        "batch_date active_trades expired_trades rejected_trades",
        expected,
    )


MERGE_TABLES = {
    VALID: [
        booked("same", 2),
        booked("higher", 1, matures=14),
        booked("lower", 2, matures=14, notional=7),
    ]
    + [booked("today", 1, matures=15), booked("gone", 1, status="EXPIRED", matures=1)],
    STAGED: [
        staged("same", 2, 13),
        staged("higher", 2, 14, notional=-30),
        staged("higher", 3, 14, matures=None),
    ]
    + [
        staged("lower", 1, 14),
        staged("new", 1, 14, matures=14),
        staged("early", 1, 12),
        staged("late", 1, 15),
    ],
}


def test_merge_change_feed(check):
    expected = [
        ("same", "REPLACE", 2, 2, "ACTIVE"),
        ("higher", "AMEND", 1, 2, "ACTIVE"),
        ("lower", "EXPIRE", 2, 2, "EXPIRED"),
        ("new", "INSERT", None, 1, "EXPIRED"),
    ]
    check(
        "merge_change_feed",
        MERGE_TABLES,
        "trade_id change_type old_version new_version new_status",
        expected,
    )


def test_exposure_change_by_run(check):
    columns = "opening_notional replaced_notional expired_notional added_notional closing_notional"
    check("exposure_change_by_run", MERGE_TABLES, columns, [(307, 200, 7, 70, 170)])


def test_trade_version_history(check):
    rows = [
        staged("A", 2, 1, notional=5),
        staged("A", 1, 2),
        staged("A", 3, 3),
        staged("A", 4, 3),
    ]
    rows += [staged("A", 5, 4, matures=-1), staged("B", 1, 6)]
    expected = [
        ("A", 2, 5, day(1), day(3), False),
        ("A", 4, 100, day(3), None, True),
        ("B", 1, 100, day(0), day(6), False),
        ("B", 1, 100, day(6), None, True),
    ]
    tables = {STAGED: rows, VALID: [booked("A", 2, batch=1), booked("B", 1)]}
    check(
        "trade_version_history",
        tables,
        "trade_id version notional valid_from valid_to is_current",
        expected,
    )


def test_unjudged_batches(check):
    trade_ids = (
        "new",
        "resent",
        "stale",
        "refused before",
        "refused",
        "booked",
        "superseded",
    )
    tables = {
        STAGED: [
            *(staged(trade_id, 2, 12) for trade_id in trade_ids),
            staged("in the window", 1, 13),
        ],
        VALID: [
            booked("resent", 2, 11),
            booked("stale", 3, 11),
            booked("booked", 2, 12),
            booked("superseded", 3, 14),
        ],
        REJECTED: [rejected("refused before", 2, 11), rejected("refused", 2, 12)],
    }
    columns = "etl_date unjudged_versions unbooked_versions unapplied_amendments unrecorded_rejections"
    check("unjudged_batches", tables, columns, [(day(12), 4, 2, 1, 1)])


def test_trace_delivered_lines(check):
    def build_line(trade_id, **overrides):
        return ",".join(value or "" for value in raw(trade_id, 1, 14, **overrides)[:7])

    paths = [
        "trades_2026-08-14.csv",
        "trades_2026-08-14.csv",
        "trades_2026-08-01/trades_2026-08-14.csv",
    ]
    cases = [
        (1, 1, "header", "SKIPPED", None),
        (1, 2, "  ", "SKIPPED", None),
        (1, 3, 'A,"1', "MALFORMED", None),
        (1, 4, build_line("A"), "ACCEPTED", None),
        (1, 5, build_line("A"), "DUPLICATE", None),
        (1, 6, build_line("stored"), "DUPLICATE", None),
        (1, 7, build_line("behind"), "REJECTED", "STALE_VERSION"),
        (
            1,
            8,
            build_line("undated", matures=None),
            "REJECTED",
            "INVALID_MATURITY_DATE",
        ),
        (2, 2, build_line("redelivered"), "NOT_LOADED", None),
        (3, 2, build_line("A", notional=999), "OUTSIDE_WINDOW", None),
        (9, 2, build_line("of no delivery"), "NOT_LOADED", None),
    ]
    tables = {
        LANDING_FILES: [
            (delivery_id, path, FIXED_TIMESTAMP)
            for delivery_id, path in enumerate(paths, start=1)
        ],
        LANDING_LINES: [row[:3] for row in cases],
        RAW: [raw("stored", 1, 14)],
        STAGED: [staged("behind", 2, 13), staged("A", 2, 12)],
    }
    check(
        "trace_delivered_lines",
        tables,
        "delivery_id line_no fate reason_code",
        [row[:2] + row[3:] for row in cases],
    )


def test_maturity_ladder(check):
    days_to_maturity = (-1, 0, 7, 8, 30, 91, 365, 366, 1825, 1826)
    book = [
        booked(str(days), 1, matures=15 + days, notional=1) for days in days_to_maturity
    ]
    expected = [(1, 2, 2), (2, 2, 4), (3, 0, 4), (4, 2, 6), (5, 2, 8), (6, 1, 9)]
    tables = {VALID: [*book, booked("early", 1, status="EXPIRED")]}
    check("maturity_ladder", tables, "bucket_no trades cumulative_notional", expected)


REJECTION_TABLES = {
    VALID: [booked("A", 2), booked("B", 1, status="EXPIRED")],
    REJECTED: [
        rejected("A", 1),
        rejected("A", 2),
        rejected("A", 3, batch=16),
        rejected("a", 1, batch=5),
    ],
}


def test_rejection_resolution(check):
    expected = [
        (1, "SUPERSEDED", None),
        (2, "CORRECTED", None),
        (3, "OPEN_AMENDMENT", -1),
        (1, "NEVER_ACCEPTED", 10),
    ]
    check(
        "rejection_resolution",
        REJECTION_TABLES,
        "version resolution days_open",
        expected,
    )


def test_trade_state_counts(check):
    expected = [
        ("ACTIVE", True, 1, 3),
        ("EXPIRED", False, 1, 0),
        ("NEVER_ACCEPTED", True, 1, 1),
    ]
    check(
        "trade_state_counts",
        REJECTION_TABLES,
        "trade_state has_rejections trades rejected_versions",
        expected,
    )


def test_version_sequence_faults(check):
    rows = [
        staged("A", 0, 9),
        staged("A", 2, 3),
        staged("A", 5, 2),
        staged("A", 6, 2),
        staged("B", 4, 1),
    ]
    columns = "version previous_version missing_versions overtaken_by"
    check(
        "version_sequence_faults",
        {STAGED: rows, VALID: [booked("A", 1)]},
        columns,
        [(2, 1, 0, 6), (5, 2, 2, None)],
    )


def test_book_as_of_date(check):
    tables = {
        VALID: [
            booked("equal", 1, batch=5),
            booked("matured", 1),
            booked("unknown yet", 1),
        ],
        STAGED: [
            staged("equal", 1, 1),
            staged("matured", 2, 7, matures=6),
            staged("unknown yet", 2, 8),
        ]
        + [staged("one day", 1, 7, matures=7, executed=7)],
    }
    expected = [
        ("equal", "stg_trades"),
        ("unknown yet", "valid_trades"),
        ("one day", "stg_trades"),
    ]
    check("book_as_of_date", tables, "trade_id source_table", expected)


def test_late_booking_report(check):
    tables = {
        VALID: [booked("A", 1, batch=1), booked("amended", 2, batch=9)],
        STAGED: [
            staged("A", 1, 1, executed=-50),
            staged("B", 1, 2),
            staged("C", 1, 1, executed=2),
            staged("D", 1, 10),
        ],
    }
    columns = "bookings late_bookings mean_lag median_lag p95_lag"
    check("late_booking_report", tables, columns, [(4, 2, 3.0, 1, 10)])


def test_duplicate_bookings(check):
    book = [
        booked("a", 1),
        booked("Z", 3, status="EXPIRED"),
        booked("A", 1, batch=1),
        booked("x", 1, currency="usd"),
    ]
    book += [booked(f"zero {i}", 1, notional=0) for i in range(2)]
    expected = [("a", 3, "Z"), ("Z", 3, "Z"), ("A", 3, "Z")]
    check(
        "duplicate_bookings",
        {VALID: book},
        "trade_id group_size original_trade_id",
        expected,
    )


def test_amendment_field_changes(check):
    rows = [
        staged("A", 1, 1),
        staged("A", 4, 1, matures=None),
        staged("A", 5, 1, matures=None, notional=-1),
    ]
    expected = [
        (4, 1, "maturity_date", "2027-09-04", None),
        (5, 4, "notional", "100.00", "-1.00"),
    ]
    tables = {STAGED: rows, VALID: [booked("A", 1, currency="EUR")]}
    check(
        "amendment_field_changes",
        tables,
        "version previous_version field_name old_value new_value",
        expected,
    )


def test_redelivery_conflicts(check):
    rows = [
        raw("same", 1, 1, notional="5.0"),
        raw("same", 1, 2, notional=5),
        raw("same", 1, None, notional=6),
    ]
    rows += [
        raw("settled", 1, 1, notional=1),
        raw("settled", 1, 2),
        raw("settled", 1, 2),
    ]
    rows += [raw("open", 1, 2, matures=None), raw("open", 1, 2)]
    expected = [("settled", 3, 2, False), ("open", 2, 2, True)]
    check(
        "redelivery_conflicts",
        {RAW: rows},
        "trade_id deliveries variants undecided",
        expected,
    )


@pytest.mark.parametrize("slice_rows", [hot_keys.MIN_SLICE_ROWS, 3, 1])
def test_redelivery_conflicts_with_missing_keys_and_duplicates(
    check, monkeypatch, slice_rows
):
    monkeypatch.setattr(hot_keys, "MIN_SLICE_ROWS", slice_rows)
    rows = [
        (*(None,) * 7, day(1)),
        (*("",) * 7, day(2)),
        sent(2, trade_id=" ", version="x"),
        (None,) * 8,
    ]
    rows += [raw("copies", 1, 1, matures=None)] * 4
    rows += [
        raw("restored", 1, 1),
        raw("restored", 1, 1, notional=7),
        raw("restored", 1, 3),
        raw("restored", 1, 3),
    ]
    rows += [raw("case", 1, 1, currency="usd"), raw("case", 1, 1), raw("case", 2, 1)]
    expected = [
        ("UNKNOWN", 0, 3, 2, day(1), day(2), 0, 100, True),
        ("restored", 1, 4, 2, day(1), day(3), 7, 100, False),
        ("case", 1, 2, 2, day(1), day(1), 100, 100, True),
    ]
    columns = "trade_id version deliveries variants first_etl_date last_etl_date min_notional max_notional undecided"
    check("redelivery_conflicts", {RAW: rows}, columns, expected)


def test_unknown_id_losses(check):
    rows = [
        raw(None, 1, 2),
        raw(" ", 1, 2),
        raw("UNKNOWN", 1, 2, notional=99),
        raw("", 1, 1, notional=500),
    ]
    expected = [(100, 2, True), (99, 1, False), (500, 1, False)]
    check(
        "unknown_id_losses",
        {RAW: [*rows, raw("\t", 1, 3)]},
        "notional copies survives",
        expected,
    )


def test_landing_file_manifest(check):
    deliveries = [
        ("trades_2026-08-01.csv", datetime(2026, 8, 1, 23, 59), "ON_TIME"),
        ("trades_2026-08-01.csv", datetime(2026, 8, 1, 23, 59), "REDELIVERED"),
        ("a/trades_2026-08-01.csv", datetime(2026, 8, 2), "LATE"),
        ("b/trades_2026-08-01.csv", datetime(2026, 8, 3), "MISSED"),
        ("trades_2026-02-30.csv", datetime(2026, 8, 1), "UNDATED"),
    ]
    files = [
        (delivery_id, path, arrived_at)
        for delivery_id, (path, arrived_at, _) in enumerate(deliveries)
    ]
    expected = [
        (delivery_id, verdict) for delivery_id, (*_, verdict) in enumerate(deliveries)
    ]
    check(
        "landing_file_manifest", {LANDING_FILES: files}, "delivery_id verdict", expected
    )


def test_raw_column_profile(check):
    rows = [
        sent(trade_id=text, version=None)
        for text in (None, "", "  ", " a", "\ta", "a", "a", "B", "B", "😀é😀")
    ]
    expected = [
        ("trade_id", 1, 2, 1, 7, 3, "B", 2),
        ("version", 10, 0, 0, 0, None, None, 0),
    ]
    constants = {"counterparty": "CP", "notional": "100", "currency": "USD"}
    constants |= {"maturity_date": "2027-09-04", "execution_date": "2026-07-31"}
    expected += [
        (name, 0, 0, 0, 1, len(text), text, 10) for name, text in constants.items()
    ]
    columns = "column_name null_count blank_count padded_count distinct_count max_length top_value top_count"
    check("raw_column_profile", {RAW: rows}, columns, expected)


def test_defaulted_field_report(check):
    rows = [
        sent(
            None,
            trade_id="UNKNOWN",
            version="0",
            notional="9999999999999999.994",
            maturity_date=" 2027-1-5 ",
        ),
        sent(
            None,
            trade_id="  ",
            version="9999999999.5",
            notional="9999999999999999.995",
            maturity_date="2027-02-29",
        ),
        sent(
            None,
            trade_id="\t",
            version="",
            notional="NaN",
            currency=None,
            execution_date=None,
        ),
    ]
    counts = [(1, 0), (1, 1), (0, 0), (0, 2), (1, 0), (0, 1), (1, 0)]
    expected = [
        (None, name, *pair, sum(pair) / 3)
        for name, pair in zip(TRADE_FIELDS, counts, strict=True)
    ]
    columns = "etl_date column_name missing_count unreadable_count defaulted_share"
    check("defaulted_field_report", {RAW: rows}, columns, expected)


def test_unreadable_value_shapes(check):
    rows = [
        sent(version=text) for text in ("v2", " v2 ", "V3", "é2", "2.5", " ", None)
    ] + [sent(notional="1,234.50")]
    expected = [("version", "A9", 3, 2, "V3"), ("version", "é9", 1, 1, "é2")]
    expected += [("notional", "9,999.99", 1, 1, "1,234.50")]
    check(
        "unreadable_value_shapes",
        {RAW: rows},
        "column_name shape row_count distinct_values example",
        expected,
    )


def test_recover_unreadable_dates(check):
    expected = [
        ("08/02/2026", "MM/dd/yyyy", day(2)),
        ("20260803", "yyyyMMdd", day(3)),
        ("2026-08-04T23:59:59", "timestamp", day(4)),
        ("2026-08-05 00:00:00", "timestamp", day(5)),
    ]
    unparseable = (
        "13/08/2026",
        "8/2/2026",
        "20260229",
        "00000101",
        "2026-08-04T24:00:00",
        "2026-08-04T10:00:00Z",
    )
    expected += [(text, None, None) for text in unparseable]
    rows = [sent(maturity_date=text) for text, *_ in expected] + [
        sent(maturity_date="2026-8-2")
    ]
    check(
        "recover_unreadable_dates",
        {RAW: rows},
        "raw_text layout recovered_date",
        expected,
    )


def test_execution_date_drift(check):
    rows = [
        raw("A", 1, 10, matures=maturity_day, executed=None)
        for maturity_day in (9, 10, 10, 15, None)
    ]
    rows += [
        raw("B", 1, 16, matures=15, executed=None),
        raw("C", 1, None, executed=None),
        raw("D", 1, 10),
    ]
    expected = [
        (day(9), False, False, 5),
        *[(day(10), False, True, 5)] * 2,
        (day(15), True, False, 5),
    ]
    expected += [(day(15), True, True, -1)]
    check(
        "execution_date_drift",
        {RAW: rows},
        "maturity_date valid_today flips drift_days",
        expected,
    )


def test_trade_id_variants(check):
    rows = [
        sent(trade_id=text)
        for text in ("ab", " ab ", "A\u00a0B", "é", "É", "\t", "\n", None, "CD", " CD")
    ]
    expected = [
        ("ab", "AB", 3, 2, False),
        ("A\u00a0B", "AB", 3, 1, False),
        ("AB", "AB", 3, 0, True),
    ]
    columns = "trade_id normal_id spelling_count raw_rows in_book"
    check(
        "trade_id_variants",
        {RAW: rows, VALID: [booked("AB", 1), booked("CD", 1)]},
        columns,
        expected,
    )


def test_currency_violations(check):
    tables = {
        STAGED: [
            staged("A", 1, 3, currency="usd"),
            staged("A", 2, 1, currency="usd", counterparty="UNKNOWN"),
        ],
        VALID: [booked("A", 1), booked("B", 1, currency="CHF")],
        REJECTED: [rejected("A", 1, currency=""), rejected("B", 1, currency=" USD")],
    }
    expected = [("stg_trades", "usd", 2, 1, 2, day(1), day(3))]
    expected += [
        ("rejected_trades", currency, 1, 1, 1, day(0), day(0))
        for currency in ("", " USD")
    ]
    columns = "table_name currency row_count trade_count counterparty_count first_etl_date last_etl_date"
    check("currency_violations", tables, columns, expected)


def test_missing_batches(check):
    rows = [raw("A", 1, batch) for batch in (None, -3, *range(2, 15))]
    paths = ["trades_2026-08-01.csv"] * 2 + [
        "TRADES_2026-08-01.csv",
        "trades_2026-08-15/trades_2026-08-01.csv",
    ]
    files = [
        (delivery_id, path, FIXED_TIMESTAMP) for delivery_id, path in enumerate(paths)
    ]
    expected = [(day(1), 2, day(-3), day(2)), (day(15), 1, day(14), None)]
    columns = "batch_date waiting_files previous_batch next_batch"
    check("missing_batches", {RAW: rows, LANDING_FILES: files}, columns, expected)


def test_batch_volume_anomalies(spark, tmp_path):
    latest = {0: (1, "LOW"), -1: (2, "NORMAL"), -2: (8, "NORMAL"), -3: (9, "HIGH")}
    history = {
        batch - 7 * week: count
        for batch in latest
        for week, count in enumerate((4, 0, 0, 5, 30), start=1)
    }
    tables = {
        VALID: [
            booked(f"{batch} {i}", 1, batch)
            for batch, count in history.items()
            for i in range(count)
        ],
        REJECTED: [
            rejected(str(batch), i, batch)
            for batch, (count, _) in latest.items()
            for i in range(count)
        ],
    }
    result = QUERIES["batch_volume_anomalies"](spark, write_snapshot(tmp_path, tables))
    actual = {
        row[0]: row[1:]
        for row in collect_tuples(
            result, "batch_date", "usual_count", "row_count", "verdict"
        )
    }
    assert [actual[day(batch)] for batch in latest] == [
        (4, *outcome) for outcome in latest.values()
    ]
    assert [actual[date(2024, 9, number)] for number in (4, 5)] == [
        (None, 0, "NO_BASELINE"),
        (0, 0, "NORMAL"),
    ]


def test_layer_counts(check):
    tables = {
        RAW: [raw("A", 1, 3), raw("A", 1, 3), raw(" A", 1, None), raw(None, 1, 1)],
        VALID: [booked("A", 1)],
    }
    expected = [
        ("raw_trades", 4, 2, 2, day(1), day(3), None),
        ("valid_trades", 1, 1, 1, day(0), day(0), FIXED_TIMESTAMP),
    ]
    expected += [
        (name, 0, 0, 0, None, None, None) for name in ("stg_trades", "rejected_trades")
    ]
    columns = "table_name row_count trade_count batch_count first_etl_date last_etl_date last_updated_date"
    check("layer_counts", tables, columns, expected)


def test_dashboard_counts(check):
    book = [
        booked("A", 3, matures=1),
        booked("B", 1, status="active"),
        booked("C", 1, status="EXPIRED "),
    ]
    tables = {VALID: book, REJECTED: [rejected("A", 1), rejected("A", 2)]}
    expected = [(1, "Active", 1, 3), (2, "Expired", 0, 3), (3, "Rejected", 2, 3)]
    check("dashboard_counts", tables, "sort_order status trades total_trades", expected)


def test_exposure_rollup(check):
    book = [booked("A", 1), booked("B", 2, status="EXPIRED", notional=-30)]
    book += [booked("C", 0, counterparty="cp", notional=0)]
    expected = [
        (3, "CP", "ACTIVE", 1, 0, 100, 100),
        (3, "CP", "EXPIRED", 1, 1, -30, -30),
    ]
    expected += [
        (3, "cp", "ACTIVE", 1, 0, 0, 0),
        (2, "CP", None, 2, 1, 70, 100),
        (2, "cp", None, 1, 0, 0, 0),
    ]
    columns = "depth counterparty trade_status trades amended_trades total_notional max_notional"
    check(
        "exposure_rollup",
        {VALID: book},
        columns,
        [*expected, (1, None, None, 3, 1, 70, 100)],
    )


def test_outstanding_notional_by_day(spark, tmp_path):
    spans = {
        "always": (-5000, 5000, 1),
        "one day": (2, 2, -10),
        "two days": (2, 3, 100),
        "never": (4, 1, 1000),
    }
    book = [
        booked(name, 1, executed=start, matures=end, notional=size)
        for name, (start, end, size) in spans.items()
    ]
    result = QUERIES["outstanding_notional_by_day"](
        spark, write_snapshot(tmp_path, {VALID: book})
    )
    rows = collect_tuples(
        result,
        "book_date",
        "live_trades",
        "live_notional",
        "maturing_trades",
        "maturing_notional",
    )
    assert len(rows) == (date(2031, 8, 1) - date(2024, 8, 1)).days
    non_baseline_rows = [row for row in rows if row[1:] != (1, 1, 0, 0)]
    assert_same_rows(
        non_baseline_rows, [(day(2), 3, 91, 1, -10), (day(3), 2, 101, 1, 100)]
    )


def test_largest_active_trades(check):
    book = [booked(trade_id, 1, matures=15) for trade_id in "aABCDEFGHI"] + [
        booked("Z", 1, notional=1000)
    ]
    book += [
        booked("0", 1, matures=14),
        booked("1", 1, status="EXPIRED"),
        booked("2", 1, currency="EUR", notional=0),
    ]
    expected = [
        (1, "Z", 2000, 0.5),
        *((rank, name, 2000, 0.05) for rank, name in enumerate("ABCDEFGHI", start=2)),
    ]
    check(
        "largest_active_trades",
        {VALID: book},
        "size_rank trade_id pair_notional pair_share",
        expected,
    )


def test_rejection_reason_summary(check):
    rows = [
        rejected("A", 1, -31, "X: june"),
        rejected("A", 2, 0, "Y"),
        rejected("A", 3, 1, "X: a: b"),
    ]
    rows += [
        rejected("A", 4, 31, "X"),
        rejected("B", 1, 1, "Y:"),
        rejected("C", 1, 1, "y"),
    ]
    expected = [
        (date(2026, 6, 1), "X", 1, 1, 1.0, 0),
        (date(2026, 7, 1), "Y", 1, 1, 1.0, 0),
    ]
    expected += [
        (day(1), "X", 2, 1, 0.5, 0),
        (day(1), "Y", 1, 1, 0.25, 1),
        (day(1), "y", 1, 1, 0.25, 0),
    ]
    columns = (
        "batch_month reason_code rejections trades month_share previous_rejections"
    )
    check("rejection_reason_summary", {REJECTED: rows}, columns, expected)


def test_counterparty_scorecard(check):
    invalid = "INVALID_MATURITY_DATE"
    early = "MATURITY_BEFORE_EXECUTION: made up"
    stale = "STALE_VERSION"
    rejections = [
        ("P", invalid),
        ("Q", invalid),
        ("Q", early),
        ("Q", stale),
        ("Q", f"{invalid} :"),
    ]
    tables = {
        VALID: [booked("A", 1, counterparty="P"), booked("B", 1, counterparty="R")],
        REJECTED: [
            rejected("C", i, reason=reason, counterparty=name)
            for i, (name, reason) in enumerate(rejections)
        ],
    }
    expected = [
        ("P", 1, 1, 0, 0, 0.5, 1),
        ("Q", 0, 1, 1, 1, 0.5, 1),
        ("R", 1, 0, 0, 0, 0.0, 3),
    ]
    columns = "counterparty valid_rows invalid_maturity_rows early_maturity_rows stale_rows date_fault_rate fault_rank"
    check("counterparty_scorecard", tables, columns, expected)


def test_audit_sample(check):
    rows = [rejected("É", version) for version in range(-5, 55)] + [
        rejected("B", 1, currency="usd")
    ]
    hash_order = sorted(
        range(-5, 55),
        key=lambda version: hashlib.sha256(f"audit-2026|É|{version}".encode()).digest(),
    )
    expected = [
        ("É", version, draw_no, 60, 1.2)
        for draw_no, version in enumerate(hash_order[:50], start=1)
    ]
    columns = "trade_id version draw_no stratum_rows weight"
    check("audit_sample", {REJECTED: rows}, columns, [*expected, ("B", 1, 1, 1, 1.0)])


def test_suspect_valid_trades(check):
    book = [
        booked("unknown", 1, status="EXPIRED", notional="0.01", matures=14),
        booked("UNKNOWN", 0, notional=0),
    ]
    book += [
        booked(
            "A",
            1,
            status="EXPIRED",
            matures=15,
            executed=1,
            counterparty="UNKNOWN",
            currency="usd",
        )
    ]
    findings = {
        "UNKNOWN": "UNKNOWN_ID VERSION_NOT_POSITIVE NOTIONAL_NOT_POSITIVE",
        "A": "EXPIRED_EARLY EXECUTED_AFTER_BATCH UNKNOWN_COUNTERPARTY CURRENCY_NOT_ACCEPTED",
    }
    expected = [
        (trade_id, finding)
        for trade_id, codes in findings.items()
        for finding in codes.split()
    ]
    check("suspect_valid_trades", {VALID: book}, "trade_id finding", expected)


def test_notional_outliers(check):
    book = [
        booked(f"P{i}", 1, notional=size)
        for i, size in enumerate((-5, 0, 1, 1, 100, 300, 300, 900))
    ]
    book += [booked(f"Q{size}", 1, notional=size, currency="EUR") for size in range(5)]
    rows = [
        staged("A", i, 1, notional=size)
        for i, size in enumerate(("2000", "2000.01", "5", "4.99", "0"))
    ]
    rows += [staged("B", 1, 1, notional=10**6, currency="EUR")]
    expected = [(1, 100, 6, "HIGH", 20.0001), (3, 100, 6, "LOW", 0.0499)]
    columns = "version median_notional history_trades direction ratio"
    check("notional_outliers", {STAGED: rows, VALID: book}, columns, expected)


def test_trade_audit_trail(check):
    tables = {
        STAGED: [
            staged("A", 10, 1),
            staged("A", 2, 1),
            staged("A", 1, 4),
            staged("a", 1, 9),
        ],
        VALID: [booked("A", 2, 1)],
        REJECTED: [rejected("A", 2, 1, "why")],
    }
    expected = [
        ("A", 1, 5, 2, None, None),
        ("A", 2, 5, 2, "why", 0),
        ("A", 3, 5, 2, "ACTIVE", 0),
    ]
    expected += [
        ("A", 4, 5, 10, None, 0),
        ("A", 5, 5, 1, None, 3),
        ("a", 1, 1, 1, None, None),
    ]
    check(
        "trade_audit_trail",
        tables,
        "trade_id entry_no entry_count version detail days_since_previous",
        expected,
    )


def test_duplicate_files(check):
    contents = {
        1: "hxxy",
        2: "gy xx",
        3: "hxyx",
        4: "hxyy",
        5: "hxy",
        6: "hXxy",
        7: "h ",
        8: "h ",
        99: "hxxy",
    }
    lines = [
        (file, line_no, line)
        for file, text in contents.items()
        for line_no, line in enumerate(text, start=1)
    ]
    files = [(file, f"{file}.csv", FIXED_TIMESTAMP) for file in range(2, 9)] + [
        (1, "2.csv", FIXED_TIMESTAMP + timedelta(seconds=1))
    ]
    columns = "delivery_id original_delivery_id data_lines same_path"
    check(
        "duplicate_files",
        {LANDING_FILES: files, LANDING_LINES: lines},
        columns,
        [(1, 2, 3, True), (3, 2, 3, False)],
    )


def test_daily_volume_forecast_uses_oldest_training_weeks(spark, tmp_path):
    def run_forecast(snapshot_name, book):
        result = QUERIES["daily_volume_forecast"](
            spark, write_snapshot(tmp_path / snapshot_name, {VALID: book})
        )
        return dict(
            collect_tuples(
                result.filter("currency = 'USD'"), "forecast_date", "forecast_trades"
            )
        )

    recent = [booked(f"recent {i}", 1, executed=-30 - i) for i in range(7)]
    old_same_weekday = [booked(f"old {i}", 1, executed=-7 * 100) for i in range(50)]
    assert (
        run_forecast("all", recent + old_same_weekday)[day(0)]
        > 1.5 * run_forecast("recent", recent)[day(0)]
    )
