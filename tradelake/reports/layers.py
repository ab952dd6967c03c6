"""Aggregate metrics over the storage layers, for the dashboard and feed monitoring."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.calendar import build_date_spine
from tradelake.functions.file_names import days_named_in
from tradelake.schema import ACCEPTED_CURRENCIES, ACTIVE, EXPIRED, NEVER_ACCEPTED, Table

# A day's baseline volume is the median for the same weekday over this many preceding weeks. Must be odd.
BASELINE_WEEKS = 5


def status_counts(book: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return one row of active, expired, rejected and total trade counts. Each rejected version counts separately."""
    statuses = book.selectExpr("trade_status", "false AS is_rejected").union(
        rejected.selectExpr("NULL", "true")
    )
    counts = statuses.agg(
        F.count_if(F.col("trade_status") == ACTIVE).alias("active_trades"),
        F.count_if(F.col("trade_status") == EXPIRED).alias("expired_trades"),
        F.count_if("is_rejected").alias("rejected_trades"),
    )
    return with_total_trades(counts)


def with_total_trades(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "total_trades", F.expr("active_trades + expired_trades + rejected_trades")
    )


def dashboard(book: DataFrame, rejected: DataFrame) -> DataFrame:
    """Unpivot the status counts into one row per status for the dashboard's bar chart."""
    return status_counts(book, rejected).selectExpr(
        """stack(3, 1, 'Active', active_trades, 2, 'Expired', expired_trades, 3, 'Rejected', rejected_trades)
           AS (sort_order, status, trades)""",
        "total_trades",
    )


def count_trades_by_state(book: DataFrame, rejected: DataFrame) -> DataFrame:
    """Count distinct trades by state, unlike the dashboard, which counts each rejected version separately."""
    rejection_counts = rejected.groupBy("trade_id").agg(F.count("*").alias("versions"))
    return (
        book.join(rejection_counts, "trade_id", "full")
        .groupBy(
            F.coalesce("trade_status", F.lit(NEVER_ACCEPTED)).alias("trade_state"),
            F.col("versions").isNotNull().alias("has_rejections"),
        )
        .agg(
            F.count("*").alias("trades"),
            F.coalesce(F.sum("versions"), F.lit(0)).alias("rejected_versions"),
        )
    )


def compute_layer_statistics(layers: Mapping[Table, DataFrame]) -> DataFrame:
    """Return row, distinct trade and batch counts and the last update time per table, including empty tables."""

    def compute_table_stats(table: Table, df: DataFrame) -> DataFrame:
        updated_at = (
            "last_updated_date"
            if "last_updated_date" in table.types
            else "CAST(NULL AS timestamp_ntz)"
        )
        # Two distinct counts in one aggregate would duplicate every row, so aggregate the few batches separately.
        batches = df.groupBy("etl_date").agg(
            F.count("*").alias("rows"), F.max(F.expr(updated_at)).alias("stamp")
        )
        return batches.unionByName(
            df.select("trade_id").distinct(), allowMissingColumns=True
        ).selectExpr(
            f"'{table.name}' AS table_name",
            "coalesce(sum(rows), 0) AS row_count",
            "count(trade_id) AS trade_count",
            "count(etl_date) AS batch_count",
            "min(etl_date) AS first_etl_date",
            "max(etl_date) AS last_etl_date",
            "max(stamp) AS last_updated_date",
        )

    return reduce(
        DataFrame.unionByName,
        (compute_table_stats(table, df) for table, df in layers.items()),
    )


def find_invalid_currencies(layers: Mapping[Table, DataFrame]) -> DataFrame:
    """Return the values that fail the currency check in each typed table, with occurrence counts."""
    labelled_dfs = (
        df.select(
            F.lit(table.name).alias("table_name"),
            "currency",
            "trade_id",
            "counterparty",
            "etl_date",
        )
        for table, df in layers.items()
    )
    return (
        reduce(DataFrame.unionByName, labelled_dfs)
        .filter(~F.col("currency").isin(*ACCEPTED_CURRENCIES))
        .groupBy("table_name", "currency")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("trade_id").alias("trade_count"),
            F.count_distinct("counterparty").alias("counterparty_count"),
            F.min("etl_date").alias("first_etl_date"),
            F.max("etl_date").alias("last_etl_date"),
        )
    )


def find_missing_batches(
    raw: DataFrame, files: DataFrame, start: date, end: date
) -> DataFrame:
    """Return the dates from ``start`` to ``end`` that have no raw rows, with the pending file count for each."""
    loaded_dates = (
        raw.select("etl_date")
        .distinct()
        .agg(F.collect_list("etl_date").alias("loaded"))
    )
    missing_dates = F.array_except(F.sequence(F.lit(start), F.lit(end)), "loaded")
    gaps = loaded_dates.withColumn("batch_date", F.explode(missing_dates)).selectExpr(
        "batch_date",
        "array_max(filter(loaded, day -> day < batch_date)) AS previous_batch",
        "array_min(filter(loaded, day -> day > batch_date)) AS next_batch",
    )
    file_dates = files.select(
        "file_path", F.explode(days_named_in(F.col("file_path"))).alias("batch_date")
    )
    file_counts = file_dates.groupBy("batch_date").agg(
        F.count_distinct("file_path").alias("paths")
    )
    return gaps.join(file_counts, "batch_date", "left").selectExpr(
        "batch_date",
        "coalesce(paths, 0) AS waiting_files",
        "previous_batch",
        "next_batch",
    )


def detect_volume_anomalies(
    book: DataFrame, rejected: DataFrame, start: date, end: date
) -> DataFrame:
    """Compare each day's stored row count with its weekday baseline: LOW if under half, HIGH if over double."""
    stored = (
        book.select("etl_date")
        .union(rejected.select("etl_date"))
        .filter(F.col("etl_date").between(start, end))
    )
    date_spine = build_date_spine(
        book.sparkSession, start, end, "batch_date"
    ).selectExpr("batch_date", "0L AS rows")
    volumes = date_spine.union(stored.selectExpr("etl_date", "1L")).groupBy(
        "batch_date"
    )
    same_weekday = (
        Window.partitionBy(F.dayofweek("batch_date"))
        .orderBy("batch_date")
        .rowsBetween(-BASELINE_WEEKS, -1)
    )
    history = F.sort_array(F.collect_list("row_count").over(same_weekday))
    count = F.col("row_count")
    baseline = F.col("usual_count")
    volume_status = (
        F.when(baseline.isNull(), "NO_BASELINE")
        .when(count * 2 < baseline, "LOW")
        .when(count > baseline * 2, "HIGH")
        .otherwise("NORMAL")
    )
    return (
        volumes.agg(F.sum("rows").alias("row_count"))
        .withColumn(
            "usual_count",
            F.when(
                F.size(history) == BASELINE_WEEKS, F.get(history, BASELINE_WEEKS // 2)
            ),
        )
        .withColumn("verdict", volume_status)
    )
