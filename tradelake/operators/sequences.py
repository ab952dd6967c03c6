"""Skew-safe window functions over each trade's ordered records, including hot keys too large for one task to sort.

A hot trade is split into blocks of consecutive version numbers. Every table holds a version at most
once, so block size is bounded. A few helper rows give each block the context that a window needs from
the rest of the trade. Other trades form a single block and get no helper rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tradelake.operators.hot_keys import HotKeys, first_per_key

VERSIONS_PER_BLOCK = 10_000

_BLOCK = ("trade_id", "block")


def with_previous_version(
    records: DataFrame, fields: tuple[str, ...], tie_break: Column
) -> DataFrame:
    """Deduplicate trade versions and add a ``previous`` struct with the next lower version and its ``fields``.

    If several records have the same version, the first in ``tie_break`` order is kept.
    """
    version_window = Window.partitionBy(*_BLOCK).orderBy("version", tie_break)
    return (
        _with_preceding_records(_assign_blocks(records), tie_break)
        .withColumn(
            "is_repeat",
            F.lag("version").over(version_window).eqNullSafe(F.col("version")),
        )
        .filter("NOT is_repeat")
        .withColumn(
            "previous", F.lag(F.struct("version", *fields)).over(version_window)
        )
        .filter("NOT is_helper")
        .select(*records.columns, "previous")
    )


def with_prior_max_versions(records: DataFrame) -> DataFrame:
    """Add the trade's max lower version (``previous_version``) and max in earlier batches (``earlier_version``).

    Both are maxima, so duplicate versions among a block's helper rows do not affect the result.
    """
    blocks = _assign_blocks(records)
    slices = (
        blocks.filter("is_hot")
        .groupBy(*_BLOCK, "etl_date")
        .agg(F.max("version").alias("version"))
    )
    prior_max_version = F.max("version").over(_earlier_batches_window("trade_id"))
    daily_max_versions = slices.groupBy("trade_id", "etl_date").agg(
        F.max("version").alias("version")
    )
    prior_max_rows = (
        slices.drop("version")
        .join(
            daily_max_versions.withColumn("version", prior_max_version),
            ["trade_id", "etl_date"],
        )
        .withColumns({"etl_date": F.date_sub("etl_date", 1), "is_helper": F.lit(True)})
    )
    lower_versions_window = (
        Window.partitionBy(*_BLOCK)
        .orderBy(F.col("version").cast("bigint"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        _with_preceding_records(blocks)
        .unionByName(prior_max_rows, allowMissingColumns=True)
        .withColumn("previous_version", F.max("version").over(lower_versions_window))
        .withColumn(
            "earlier_version", F.max("version").over(_earlier_batches_window(*_BLOCK))
        )
        .filter("NOT is_helper")
        .select(*records.columns, "previous_version", "earlier_version")
    )


def number_by_arrival(records: DataFrame, tie_break: Column) -> DataFrame:
    """Order each trade's records by batch date and version; add ``entry_no``, ``entry_count`` and ``previous_date``.

    Hot trades are also split by batch date. Each slice gets two boundary rows, weighted by the number of
    records before and after it, so that a running sum of weights gives the row number within the trade.
    """
    blocks = _assign_blocks(records).withColumn(
        "slice_date", F.when(F.col("is_hot"), F.col("etl_date"))
    )
    weighted = blocks.selectExpr("*", "0 AS place", "1L AS weight")
    padded = weighted.unionByName(
        _build_boundary_rows(blocks.filter("is_hot")), allowMissingColumns=True
    )
    slice_window = Window.partitionBy(*_BLOCK, "slice_date").orderBy(
        "place", "etl_date", "version", tie_break
    )
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    new_columns = {
        "entry_no": F.sum("weight").over(running_window),
        "entry_count": F.sum("weight").over(full_window),
        "previous_date": F.lag("etl_date").over(slice_window),
    }
    return (
        padded.withColumns(new_columns)
        .filter("place = 0")
        .select(*records.columns, *new_columns)
    )


def _assign_blocks(records: DataFrame) -> DataFrame:
    block = F.when(
        F.col("is_hot"), F.floor(F.col("version").cast("bigint") / VERSIONS_PER_BLOCK)
    )
    return (
        HotKeys(records, ["trade_id"])
        .marked(records)
        .withColumns({"block": block, "is_helper": F.lit(False)})
    )


def _with_preceding_records(blocks: DataFrame, *tie_breaks: Column) -> DataFrame:
    """Copy each block's highest-version record into the trade's next block as a helper row."""
    max_version_rows = first_per_key(
        blocks.filter("is_hot"), _BLOCK, [F.desc("version"), *tie_breaks]
    )
    next_block = F.lead("block").over(Window.partitionBy("trade_id").orderBy("block"))
    helper_rows = max_version_rows.withColumns(
        {"block": next_block, "is_helper": F.lit(True)}
    )
    return blocks.unionByName(helper_rows.filter("block IS NOT NULL"))


def _earlier_batches_window(*keys: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date("etl_date"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )


def _build_boundary_rows(hot_records: DataFrame) -> DataFrame:
    """Build each slice's leading and trailing helper rows. Counts accumulate across days, then within each day."""
    day_keys = ["trade_id", "slice_date"]
    slice_counts = hot_records.groupBy(*day_keys, "block").count()
    date_window = Window.partitionBy("trade_id").orderBy("slice_date")
    daily_counts = slice_counts.groupBy(*day_keys).agg(F.sum("count").alias("in_day"))
    daily_counts = daily_counts.select(
        *day_keys,
        (F.sum("in_day").over(date_window) - F.col("in_day")).alias("before_day"),
        F.sum("in_day").over(Window.partitionBy("trade_id")).alias("in_trade"),
        F.lag("slice_date").over(date_window).alias("previous_day"),
    )
    offset_in_day = F.sum("count").over(
        Window.partitionBy(*day_keys).orderBy("block")
    ) - F.col("count")
    slice_offsets = slice_counts.withColumn("earlier_in_day", offset_in_day).join(
        daily_counts, day_keys
    )
    return slice_offsets.selectExpr(
        *day_keys,
        "block",
        """stack(2,
            -1, before_day + earlier_in_day, IF(earlier_in_day > 0, slice_date, previous_day),
             1, in_trade - before_day - earlier_in_day - count, NULL
        ) AS (place, weight, etl_date)""",
    )
