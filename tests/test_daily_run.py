"""End-to-end tests of the daily run, using two days of synthetic trade files that cover every business rule."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import (
    Stopped,
    assert_same_rows,
    write_landing_file,
    stopping_at,
    collect_tuples,
    write_table,
)
from tradelake.plans.daily import MissingBatchError, resend_records, run_day
from tradelake.plans.gate import QualityGateError
from tradelake.plans.load import load_window
from tradelake.reports.layers import status_counts
from tradelake.reports.raw_values import repair_dates
from tradelake.runs import Run
from tradelake.schema import LOAD_HISTORY, RAW, REJECTED, STAGED, VALID
from tradelake.sources.location import Location

FIRST_DAY = date(2026, 8, 14)
SECOND_DAY = date(2026, 8, 15)
FIRST_LINES = [
    "A1,1,CP_001,100.00,USD,2027-01-01,2026-08-14",
    "B1,2,CP_002,200.00,EUR,2027-01-01,2026-08-14",
    "C1,1,CP_003,300.00,GBP,2026-08-01,2026-08-14",
    "D1,1,CP_004,400.00,JPY,,2026-08-14",
    "E1,1,CP_005,500.00,AUD,2027-01-01,2026-08-14",
    "E1,2,CP_005,550.00,AUD,2027-01-01,2026-08-14",
    "F1,3,CP_006,600.00,CAD,2026-08-14,2026-08-14",
]
SECOND_LINES = [
    "A1,2,CP_001,110.00,USD,2027-02-01,2026-08-15",
    "B1,1,CP_002,190.00,EUR,2027-01-01,2026-08-15",
    "B1,2,CP_002,210.00,EUR,2027-01-01,2026-08-15",
    "C1,1,CP_003,300.00,GBP,2026-12-01,2026-08-15",
    "G1,1,CP_007,700.00,CHF,2027-01-01,2026-08-15",
    "G1,2,CP_007,750.00,CHF,2026-08-01,2026-08-15",
    "  ,x,,n/a,, 2027-01-01 ,2026-08-15",
    " H1 , 1 ,CP_008,800.005,USD,2026-08-20,",
    "I1,1,CP_009,1.00,USD,2026-02-30,2026-08-15",
]


def run_evening_batch(lake, landing, day, **options):
    return run_day(
        lake, landing, run_time=datetime(day.year, day.month, day.day, 22), **options
    )


def test_daily_run_recovers_from_failures_and_is_idempotent(
    lake, landing, landing_path
):
    write_landing_file(landing_path, "trades_2026-08-14.csv", FIRST_LINES)
    checks = run_evening_batch(lake, landing, FIRST_DAY)
    assert [check.passed for check in checks] == [True] * 9
    assert_same_rows(
        collect_tuples(lake.read(VALID), "trade_id", "version", "trade_status"),
        [
            ("A1", 1, "ACTIVE"),
            ("B1", 2, "ACTIVE"),
            ("E1", 2, "ACTIVE"),
            ("F1", 3, "ACTIVE"),
        ],
    )

    write_landing_file(landing_path, "trades_2026-08-15.csv", SECOND_LINES[:4])
    write_landing_file(landing_path, "emea/trades_2026-08-15.csv.gz", SECOND_LINES[4:])
    for table in (RAW, STAGED, REJECTED):
        with stopping_at(lake, table), pytest.raises(Stopped):
            run_evening_batch(lake, landing, SECOND_DAY)
    for _ in range(2):
        run_evening_batch(lake, landing, SECOND_DAY)
        assert_tables_after_second_day(lake)


def assert_tables_after_second_day(lake):
    raw_df, staged_df, valid_df, rejected_df = lake.read_together(
        RAW, STAGED, VALID, REJECTED
    )
    assert (raw_df.count(), staged_df.count()) == (16, 14)
    assert_same_rows(
        collect_tuples(
            valid_df,
            "trade_id",
            "version",
            "notional",
            "execution_date",
            "trade_status",
            "etl_date",
        ),
        [
            ("A1", 2, 110, SECOND_DAY, "ACTIVE", SECOND_DAY),
            ("B1", 2, 210, SECOND_DAY, "ACTIVE", SECOND_DAY),
            ("C1", 1, 300, SECOND_DAY, "ACTIVE", SECOND_DAY),
            ("E1", 2, 550, FIRST_DAY, "ACTIVE", FIRST_DAY),
            ("F1", 3, 600, FIRST_DAY, "EXPIRED", FIRST_DAY),
            ("G1", 1, 700, SECOND_DAY, "ACTIVE", SECOND_DAY),
            ("H1", 1, Decimal("800.01"), SECOND_DAY, "ACTIVE", SECOND_DAY),
            ("UNKNOWN", 0, 0, SECOND_DAY, "ACTIVE", SECOND_DAY),
        ],
    )
    stale_version_reason = "STALE_VERSION: incoming version (1) < existing version (2)"
    invalid_maturity_reason = "INVALID_MATURITY_DATE: NULL or unparseable date"
    assert_same_rows(
        collect_tuples(rejected_df, "trade_id", "version", "rejection_reason"),
        [
            ("A1", 1, stale_version_reason),
            ("B1", 1, stale_version_reason),
            (
                "C1",
                1,
                "MATURITY_BEFORE_EXECUTION: maturity_date (2026-08-01) < execution_date (2026-08-14)",
            ),
            ("D1", 1, invalid_maturity_reason),
            ("E1", 1, stale_version_reason),
            (
                "G1",
                2,
                "MATURITY_BEFORE_EXECUTION: maturity_date (2026-08-01) < execution_date (2026-08-15)",
            ),
            ("I1", 1, invalid_maturity_reason),
        ],
    )
    assert collect_tuples(status_counts(valid_df, rejected_df)) == [(7, 1, 7, 15)]


def test_missing_main_batch_file_raises_before_writing(lake, landing, landing_path):
    write_landing_file(landing_path, "trades_2026-08-14_apac.csv", FIRST_LINES)
    with pytest.raises(MissingBatchError, match="trades_2026-08-14.csv"):
        run_evening_batch(lake, landing, FIRST_DAY)
    assert not lake.exists()


def test_failed_check_does_not_roll_back_and_full_refresh_rebuilds_tables(
    spark, lake, landing, landing_path, tmp_path
):
    write_landing_file(
        landing_path,
        "trades_2026-08-14.csv",
        ["X1,1,CP_001,1,usd,2027-01-01,2026-08-14", "X2,1,CP_001,1,USD,,"],
    )
    with pytest.raises(
        QualityGateError, match="accepted_values on valid_trades.currency"
    ):
        run_evening_batch(lake, landing, FIRST_DAY)
    assert collect_tuples(lake.read(VALID), "trade_id") == [("X1",)]

    write_landing_file(landing_path, "trades_2026-08-14.csv", FIRST_LINES[:1])
    write_landing_file(landing_path, "trades_2026-08-01.csv", FIRST_LINES[1:])
    run_evening_batch(
        lake,
        landing,
        FIRST_DAY,
        full_refresh=True,
        upload_folder=Location(spark, tmp_path / "upload"),
    )
    load_window(lake, landing, Run.on_schedule(FIRST_DAY))
    assert collect_tuples(lake.read(LOAD_HISTORY), "file_path", "compression") == [
        ("trades_2026-08-14.csv", "gzip")
    ]
    assert [
        collect_tuples(lake.read(table), "trade_id") for table in (RAW, STAGED, VALID)
    ] == [[("A1",)]] * 3
    assert lake.read(REJECTED).isEmpty()


def test_repaired_records_load_into_valid_trades_without_overwriting_corrections(
    spark, lake, tmp_path
):
    def make_raw_row(
        trade_id, maturity_date, execution_date, etl_date, counterparty='Smith, "Jr"'
    ):
        return (
            trade_id,
            "1",
            counterparty,
            "5",
            "USD",
            maturity_date,
            execution_date,
            etl_date,
        )

    raw_rows = [
        make_raw_row("broken", "01/31/2027", "20260801", SECOND_DAY),
        make_raw_row("corrected", "01/31/2027", "2026-08-01", FIRST_DAY),
        make_raw_row("corrected", "2028-02-29", "2026-08-01", SECOND_DAY),
        make_raw_row("undated", "2027-01-31", "2026-08-02T10:00:00", None),
        make_raw_row("two lines", "01/31/2027", "2026-08-01", FIRST_DAY, "a\nb"),
    ]
    write_table(tmp_path / "raw.parquet", RAW, raw_rows)
    lake.adopt(RAW, tmp_path / "raw.parquet")
    run = Run.on_schedule(date(2026, 8, 16))
    repairs_dir = Location(spark, tmp_path / "repairs")
    with stopping_at(lake, STAGED), pytest.raises(Stopped):
        resend_records(lake, repair_dates(lake.read(RAW), run), repairs_dir, run)
    resend_records(lake, repair_dates(lake.read(RAW), run), repairs_dir, run)

    assert lake.read(RAW).count() == len(raw_rows) + 2
    assert_same_rows(
        collect_tuples(
            lake.read(VALID),
            "trade_id",
            "counterparty",
            "maturity_date",
            "execution_date",
            "etl_date",
        ),
        [
            (
                "broken",
                'Smith, "Jr"',
                date(2027, 1, 31),
                date(2026, 8, 1),
                run.batch_date,
            ),
            (
                "corrected",
                'Smith, "Jr"',
                date(2028, 2, 29),
                date(2026, 8, 1),
                SECOND_DAY,
            ),
            (
                "undated",
                'Smith, "Jr"',
                date(2027, 1, 31),
                date(2026, 8, 2),
                run.batch_date,
            ),
        ],
    )
