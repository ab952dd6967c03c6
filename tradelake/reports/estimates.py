"""Monitoring reports built on mergeable sketches, so only the sketches are shuffled, not the rows.

Scanning a very large table produces too many partial sketches for one reducer to merge, so input
partitions are first assigned to groups that are merged in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.amounts import from_cents, to_cents
from tradelake.functions.parsing import trim_or_default
from tradelake.operators.hot_keys import KEY_BUCKETS
from tradelake.schema import UNKNOWN

# 2^14 HyperLogLog registers give distinct counts with a standard error of 0.8%.
HLL_REGISTER_BITS = 14
# A KLL quantile sketch of this size has a rank error well under 0.1%.
KLL_SIZE = 8192
PERCENTILES = (1, 25, 50, 75, 95, 99)
TASKS_PER_MERGE = 1000


def estimate_distinct_trades_by_batch(raw: DataFrame) -> DataFrame:
    """Estimate distinct trade counts per batch, over its two-day arrival window, and cumulatively."""
    daily_sketches = (
        _assign_merge_groups(raw.filter("etl_date IS NOT NULL"))
        .groupBy("etl_date", "merge_group")
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(_cleaned_trade_id(), HLL_REGISTER_BITS).alias("sketch"),
        )
        .groupBy("etl_date")
        .agg(F.sum("rows").alias("raw_rows"), F.hll_union_agg("sketch").alias("sketch"))
    )
    date_window = Window.orderBy(F.unix_date("etl_date"))
    frame_starts = {
        "day_trades": 0,
        "window_trades": -1,
        "total_trades": Window.unboundedPreceding,
    }
    estimates = (
        F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(date_window.rangeBetween(start, 0))
        ).alias(name)
        for name, start in frame_starts.items()
    )
    return daily_sketches.select("etl_date", "raw_rows", *estimates)


def estimate_notional_quantiles(book: DataFrame) -> DataFrame:
    """Estimate notional percentiles per currency and status. Each estimate is a value present in the data."""
    group_cols = ["currency", "trade_status"]
    sketches = (
        _assign_merge_groups(book)
        .groupBy(*group_cols, "merge_group")
        .agg(
            F.count("*").alias("rows"),
            F.kll_sketch_agg_bigint(to_cents(F.col("notional")), KLL_SIZE).alias(
                "sketch"
            ),
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("rows").alias("trades"),
            F.kll_merge_agg_bigint("sketch", KLL_SIZE).alias("sketch"),
        )
    )
    cents = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit([percentile / 100 for percentile in PERCENTILES])
    )
    by_percentile = F.explode(F.map_from_arrays(F.lit(list(PERCENTILES)), cents)).alias(
        "percentile_no", "cents"
    )
    return sketches.select(*group_cols, "trades", by_percentile).select(
        *group_cols,
        "percentile_no",
        "trades",
        from_cents(F.col("cents")).alias("notional_estimate"),
    )


def find_hot_trades(raw: DataFrame, one_in_n: int = 1000) -> DataFrame:
    """Find trades that account for at least ``1 / one_in_n`` of all raw rows, with their row counts.

    The first pass counts rows per hash bucket, like a count-min sketch of depth 1. At most ``one_in_n`` buckets
    can reach the threshold, and the second pass counts only the trades in those buckets, so the counts are exact.
    """
    trades = raw.select(_cleaned_trade_id().alias("trade_id")).withColumn(
        "bucket", F.pmod(F.xxhash64("trade_id"), KEY_BUCKETS)
    )
    total_rows = raw.count()
    is_hot = F.col("count") * one_in_n >= total_rows
    hot_buckets = trades.groupBy("bucket").count().filter(is_hot)
    hot_trades = (
        trades.join(F.broadcast(hot_buckets), "bucket", "left_semi")
        .groupBy("trade_id")
        .count()
        .filter(is_hot)
    )
    return hot_trades.selectExpr(
        "trade_id", "count AS estimated_rows", f"{total_rows}L AS total_rows"
    )


def _cleaned_trade_id() -> Column:
    return trim_or_default(F.col("trade_id"), UNKNOWN)


def _assign_merge_groups(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "merge_group", F.expr(f"spark_partition_id() div {TASKS_PER_MERGE}")
    )
