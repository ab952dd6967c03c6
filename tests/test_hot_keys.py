"""Tests that salting hot keys redistributes rows without changing query results."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, sql, collect_tuples
from tests.test_queries_match_sql import STATEMENTS
from tradelake.operators import hot_keys, order_statistics, sequences, upsert
from tradelake.operators.hot_keys import HotKeys
from tradelake.operators.rejection import with_existing_version
from tradelake.queries.catalog import QUERIES
from tradelake.queries.snapshot import TODAY
from tradelake.reports import reconciliation
from tradelake.reports.history import build_audit_trail, find_field_changes

SALTED_QUERIES = [
    "accept_trades",
    "reject_trades",
    "replay_daily_runs",
    "status_trend_by_run",
    "trade_version_history",
    "trade_audit_trail",
    "amendment_field_changes",
    "version_sequence_faults",
    "rejection_resolution",
    "counterparty_scorecard",
    "duplicate_bookings",
    "notional_outliers",
    "trade_id_variants",
    "redelivery_conflicts",
    "quarantine_bad_lines",
    "load_raw_trades",
    "stream_batch_totals",
]


@pytest.fixture
def everything_is_large(monkeypatch):
    """Lower thresholds so small inputs exercise the large-scale code paths: salted keys and no broadcasts."""
    monkeypatch.setattr(hot_keys, "MIN_SLICE_ROWS", 3)
    monkeypatch.setattr(hot_keys, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(upsert, "SMALL_BATCH_ROWS", 0)
    monkeypatch.setattr(sequences, "VERSIONS_PER_BLOCK", 2)
    monkeypatch.setattr(order_statistics, "CELLS_PER_PASS", 2)


@pytest.mark.parametrize("name", SALTED_QUERIES)
def test_salted_query_matches_reference_sql(spark, odd, everything_is_large, name):
    expected = sql(odd, STATEMENTS[name]).fetchall()
    assert expected
    assert_same_rows(collect_tuples(QUERIES[name](spark, odd)), expected)


def test_only_hot_keys_are_salted_and_replicated(spark):
    df = spark.range(300_000).selectExpr(
        "IF(id % 3 = 0, 'hot', string(id)) AS key", "id"
    )
    skewed_keys = HotKeys(df, ["key"])
    salt_counts = collect_tuples(
        skewed_keys.spread(df, "id").filter("key = 'hot'").groupBy("salt").count(),
        "count",
    )
    assert len(salt_counts) > 4 and max(salt_counts)[0] < 1.1 * hot_keys.MIN_SLICE_ROWS
    assert skewed_keys.copied(df.select("key").distinct()).count() == 200_000 + len(
        salt_counts
    )


def test_versions_of_one_trade_are_distributed_across_partitions(spark, uncoalesced):
    versions_df = spark.range(240_000).selectExpr(
        "'hot' AS trade_id",
        "CAST(id AS decimal(10,0)) AS version",
        "'CP_001' AS counterparty",
        "CAST(id AS decimal(18,2)) AS notional",
        *(f"'' AS {name}" for name in ("currency", "trade_status", "rejection_reason")),
        *(
            f"DATE'2026-08-14' AS {name}"
            for name in ("maturity_date", "execution_date", "etl_date")
        ),
    )
    empty_df = versions_df.limit(0)
    results = (
        with_existing_version(versions_df, empty_df),
        build_audit_trail(versions_df, empty_df, empty_df),
        find_field_changes(versions_df, empty_df),
    )
    for result_df in results:
        partition_stats_df = result_df.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.max(F.xxhash64(*result_df.columns))
        )
        sizes = [size for _, size, _ in collect_tuples(partition_stats_df)]
        assert sum(sizes) >= 239_999 and max(sizes) < sum(sizes) / 2


def test_conflict_detection_handles_hot_keys_separately(spark):
    raw_df = spark.range(90_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'amended' WHEN 1 THEN 'copied' ELSE string(id) END AS trade_id",
        "IF(id % 2 = 0, '1', ' 1.0') AS version",
        "string(IF(id % 3 = 0, id, 1)) AS notional",
        *(
            f"string(NULL) AS {name}"
            for name in ("counterparty", "currency", "maturity_date", "execution_date")
        ),
        "DATE'2026-08-14' AS etl_date",
    )
    with patch.object(
        reconciliation, "_ordinary_conflicts", wraps=reconciliation._ordinary_conflicts
    ) as spy:
        conflicts_df = reconciliation.find_conflicting_deliveries(raw_df, TODAY)
    assert collect_tuples(
        conflicts_df, "trade_id", "deliveries", "variants", "undecided"
    ) == [("amended", 30_000, 30_000, True)]
    assert spy.call_args.args[0].count() == 30_000


def test_median_search_converges_on_closely_spaced_notionals(spark, monkeypatch):
    monkeypatch.setattr(order_statistics, "CELLS_PER_PASS", 10)
    trades_df = spark.range(1001).selectExpr(
        "string(id) AS trade_id",
        "id % 2 AS side",
        "CAST(1000000 + id * id / 100 AS decimal(18,2)) AS notional",
    )
    medians_df = order_statistics.compute_median_notionals(trades_df, ["side"])
    medians_df = medians_df.selectExpr("side", "group_size", "string(median_notional)")
    assert_same_rows(
        collect_tuples(medians_df), [(0, 501, "1002500.00"), (1, 500, "1002490.01")]
    )
