"""Tests for data quality checks, using synthetic tables that violate constraints the jobs normally enforce."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import assert_same_rows, sql, collect_tuples, write_snapshot
from tradelake.plans.gate import QualityGateError, enforce_quality
from tradelake.queries.monitoring import quality_gate
from tradelake.queries.monitoring_sql import QUALITY_GATE
from tradelake.queries.snapshot import read_table, create_scratch_lake
from tradelake.schema import REJECTED, STAGED, VALID


def test_all_nine_checks_can_fail_together(spark, tmp_path):
    day = date(2026, 8, 14)
    timestamp = datetime(2026, 8, 15)
    one = Decimal(1)

    def make_trade_row(trade_id, currency, maturity_date, status):
        return (
            trade_id,
            one,
            "CP_001",
            one,
            currency,
            maturity_date,
            day,
            status,
            day,
            timestamp,
        )

    trade_rows = [make_trade_row("A", "usd", day, "ACTIVE")] * 3 + [
        make_trade_row(None, None, None, None)
    ] * 2
    trade_rows.append(make_trade_row("B", "", day, "Open"))
    invalid_tables = {
        STAGED: [(None,) * 9] * 2,
        VALID: trade_rows,
        REJECTED: [(None,) * 10],
    }
    snapshot = write_snapshot(tmp_path, invalid_tables)

    report = collect_tuples(quality_gate(spark, snapshot))
    assert_same_rows(report, sql(snapshot, QUALITY_GATE).fetchall())
    assert ("unique", "valid_trades", "trade_id", 1, 3, False, False) in report
    assert ("accepted_values", "valid_trades", "currency", 2, 4, False, False) in report
    with pytest.raises(QualityGateError) as exc_info:
        enforce_quality(create_scratch_lake(spark, snapshot, *invalid_tables))
    assert len(exc_info.value.failed) == 9


def test_quality_gate_counts_remaining_and_new_violations_after_upsert(spark, tmp_path):
    day = date(2026, 8, 14)
    timestamp = datetime(2026, 8, 15)
    one = Decimal(1)

    def make_trade_row(trade_id, currency):
        return (
            trade_id,
            one,
            "CP_001",
            one,
            currency,
            day,
            day,
            "ACTIVE",
            day,
            timestamp,
        )

    def make_rejected_row(trade_id, reason):
        return trade_id, one, "CP_001", one, "USD", None, day, day, reason, timestamp

    trade_rows = [
        make_trade_row("mended", "usd"),
        make_trade_row("left", "eur"),
        make_trade_row(None, "eur"),
    ] * 2
    base_snapshot = write_snapshot(
        tmp_path / "bases",
        {VALID: trade_rows, REJECTED: [make_rejected_row("mended", None)]},
    )
    changes = {
        STAGED: [("A", *(None,) * 8)],
        VALID: [
            make_trade_row("mended", "USD"),
            make_trade_row("new", ""),
            make_trade_row(None, "USD"),
        ],
        REJECTED: [make_rejected_row("mended", "STALE_VERSION")],
    }
    lake = create_scratch_lake(spark, base_snapshot, *changes)
    changes_snapshot = write_snapshot(tmp_path / "changes", changes)
    lake.add_together(
        {table: read_table(spark, changes_snapshot, table) for table in changes}
    )

    with pytest.raises(QualityGateError) as exc_info:
        enforce_quality(lake)
    assert [result[:5] for result in exc_info.value.failed] == [
        ("accepted_values", "valid_trades", "currency", 2, 5),
        ("not_null", "stg_trades", "version", 1, 1),
        ("not_null", "valid_trades", "trade_id", 3, 3),
        ("unique", "valid_trades", "trade_id", 1, 2),
    ]
