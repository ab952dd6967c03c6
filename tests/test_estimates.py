"""Test that sketch estimates stay within their error bounds on inputs too large for exact results."""

from datetime import date

import numpy as np
import pytest

from tests.support import sql, collect_tuples
from tradelake.queries.book import approx_notional_quantiles
from tradelake.queries.monitoring import approx_distinct_trades, frequent_trade_ids
from tradelake.reports import estimates

TRADE_KEY_SQL = "coalesce(nullif(trim(trade_id, ' '), ''), 'UNKNOWN')"


@pytest.fixture(autouse=True)
def several_merge_groups(monkeypatch, uncoalesced):
    monkeypatch.setattr(estimates, "TASKS_PER_MERGE", 3)


def assert_near_rank(sorted_values, percentile, estimate):
    min_rank = np.searchsorted(sorted_values, estimate) + 1
    max_rank = np.searchsorted(sorted_values, estimate, side="right")
    target_rank = len(sorted_values) * percentile / 100
    tolerance = 0.002 * len(sorted_values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance <= target_rank <= max_rank + tolerance
    )


@pytest.mark.parametrize("snapshot", ["odd", "sample"])
def test_approx_distinct_trades_are_within_five_percent(request, spark, snapshot):
    snapshot_dir = request.getfixturevalue(snapshot)
    rows = sql(
        snapshot_dir,
        f"SELECT etl_date, {TRADE_KEY_SQL} FROM raw_trades WHERE etl_date IS NOT NULL",
    ).fetchall()
    result = collect_tuples(approx_distinct_trades(spark, snapshot_dir))
    assert sorted(row[0] for row in result) == sorted(
        {etl_date for etl_date, _ in rows}
    )
    for batch_date, raw_row_count, *estimated_counts in result:
        assert raw_row_count == sum(etl_date == batch_date for etl_date, _ in rows)
        for estimate, lookback_days in zip(
            estimated_counts, (0, 1, (batch_date - date.min).days), strict=True
        ):
            exact_count = len(
                {
                    trade_id
                    for etl_date, trade_id in rows
                    if 0 <= (batch_date - etl_date).days <= lookback_days
                }
            )
            assert estimate == pytest.approx(exact_count, rel=0.05, abs=2)


def test_quantiles_of_small_edge_case_groups(spark, odd):
    grouped_notionals = sql(
        odd,
        "SELECT currency, trade_status, list(notional ORDER BY notional) FROM valid_trades GROUP BY ALL",
    )
    groups = {
        (currency, status): notionals
        for currency, status, notionals in grouped_notionals.fetchall()
    }
    result = collect_tuples(approx_notional_quantiles(spark, odd))
    assert len(result) == len(groups) * len(estimates.PERCENTILES)
    for currency, status, percentile, trade_count, estimate in result:
        assert trade_count == len(groups[currency, status])
        assert_near_rank(groups[currency, status], percentile, estimate)


def test_quantiles_of_a_large_group(spark):
    trades_df = spark.range(0, 1_000_000, numPartitions=8).selectExpr(
        "'USD' AS currency",
        "'ACTIVE' AS trade_status",
        "CAST(id * 7919 % 1000000 AS decimal(18,2)) AS notional",
    )
    for percentile, estimate in collect_tuples(
        estimates.estimate_notional_quantiles(trades_df),
        "percentile_no",
        "notional_estimate",
    ):
        assert_near_rank(np.arange(1_000_000), percentile, int(estimate))


def test_frequent_ids_are_included_at_threshold_and_excluded_below_half_threshold(
    spark,
):
    trade_id_expr = """CASE WHEN id % 4 = 0 THEN ' flood ' WHEN id % 1000 = 1 THEN NULL
                       WHEN id % 2004 = 2 THEN 'rare' ELSE string(id) END AS trade_id"""
    result = collect_tuples(
        estimates.find_hot_trades(
            spark.range(0, 1_000_000, numPartitions=8).selectExpr(trade_id_expr)
        )
    )
    assert {
        trade_id: (row_count, total_rows) for trade_id, row_count, total_rows in result
    } == {
        "flood": (pytest.approx(250_000, abs=500), 1_000_000),
        "UNKNOWN": (pytest.approx(1000, abs=500), 1_000_000),
    }


@pytest.mark.parametrize(
    "query", [approx_distinct_trades, approx_notional_quantiles, frequent_trade_ids]
)
def test_empty_input_returns_no_rows(spark, empty, query):
    assert collect_tuples(query(spark, empty)) == []
