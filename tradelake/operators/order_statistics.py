"""Exact medians and ranks without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.amounts import from_cents, to_cents
from tradelake.operators.hot_keys import join_lookup_table, salted_join
from tradelake.sources.scratch import materialize

# Maximum number of histogram bins per group in each pass of the median search.
CELLS_PER_PASS = 100_000
RATE_BANDS = 1000


def compute_median_notionals(trades: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``group_size`` (n) and ``median_notional`` (value at position ceil(n/2)) per group of positive notionals.

    The trades are never shuffled. A log-scale histogram locates the bin containing each median, and each
    later pass subdivides only that bin. Two passes are enough unless the bin contains very many amounts.
    """
    amounts = trades.select(
        *keys, "trade_id", to_cents(F.col("notional")).alias("cents")
    )
    group_size = F.sum("in_cell").over(Window.partitionBy(*keys))
    histogram = _build_histogram(
        amounts, keys, F.floor(F.log("cents") * 32)
    ).withColumn("group_size", group_size)
    median_bins = _find_bin_at_position(
        histogram.withColumn("position", F.expr("(group_size + 1) div 2")), keys
    )

    while not median_bins.filter("low < high").isEmpty():
        candidates = join_lookup_table(
            amounts, median_bins, keys, spread_by="trade_id"
        ).filter("cents BETWEEN low AND high")
        bin_width = (
            f"IF(in_cell <= {CELLS_PER_PASS}, 1, (high - low) div {CELLS_PER_PASS} + 1)"
        )
        histogram = _build_histogram(
            candidates,
            [*keys, "group_size", "position"],
            F.expr(f"(cents - low) div {bin_width}"),
        )
        median_bins = _find_bin_at_position(histogram, keys)
    return median_bins.select(
        *keys, "group_size", from_cents(F.col("low")).alias("median_notional")
    )


def with_rank_by_rate(
    rows: DataFrame, rate_col: str, rank: str, spread_by: str
) -> DataFrame:
    """Add ``rank``: 1 plus the number of rows with a higher ``rate_col`` value. Rates must be between 0 and 1.

    Rows are counted per distinct rate, then the counts are accumulated within and across rate bands.
    """
    rate_counts = (
        rows.groupBy(rate_col)
        .count()
        .withColumn("band", F.floor(F.col(rate_col) * RATE_BANDS))
    )
    band_counts = (
        rate_counts.groupBy("band")
        .agg(F.sum("count").alias("count"))
        .filter("band > 0")
    )
    # Replicate each band's count to every lower band as null-rate rows, which sort ahead of all real rates.
    band_offsets = band_counts.select(
        F.explode(F.sequence(F.lit(0), F.col("band") - 1)).alias("band"), "count"
    )
    num_higher = F.sum("count").over(
        Window.partitionBy("band").orderBy(F.desc_nulls_first(rate_col))
    ) - F.col("count")
    ranks = rate_counts.unionByName(band_offsets, allowMissingColumns=True).select(
        rate_col, (num_higher + 1).alias(rank)
    )
    return salted_join(
        rows, ranks.filter(F.col(rate_col).isNotNull()), [rate_col], spread_by
    ).select(*rows.columns, rank)


def _build_histogram(
    amounts: DataFrame, keys: Sequence[str], bin_index: Column
) -> DataFrame:
    return amounts.groupBy(*keys, bin_index.alias("cell")).agg(
        F.count("*").alias("in_cell"),
        F.min("cents").alias("low"),
        F.max("cents").alias("high"),
    )


def _find_bin_at_position(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's bin containing ``position``, with ``position`` made relative to the start of that bin."""
    num_preceding = F.sum("in_cell").over(
        Window.partitionBy(*keys).orderBy("cell")
    ) - F.col("in_cell")
    bins = histogram.withColumn("position", F.col("position") - num_preceding)
    return materialize(bins.filter("position BETWEEN 1 AND in_cell").drop("cell"))
