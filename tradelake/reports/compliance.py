"""Compliance reports on rejected trade versions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.rules import reason_code
from tradelake.operators.hot_keys import salted_join, top_n_per_key
from tradelake.operators.order_statistics import with_rank_by_rate
from tradelake.schema import (
    INVALID_MATURITY_DATE,
    MATURITY_BEFORE_EXECUTION,
    NEVER_ACCEPTED,
    STALE_VERSION,
)
from tradelake.sources.scratch import materialize


def summarize_monthly_rejections(rejected: DataFrame) -> DataFrame:
    """Count rejections by month and reason, with their share of the month and the previous month's count."""
    month = F.trunc("etl_date", "month").alias("batch_month")
    counts = rejected.groupBy(month, reason_code().alias("reason_code")).agg(
        F.count("*").alias("rejections"),
        F.count_distinct("trade_id").alias("trades"),
        F.count_distinct("counterparty").alias("counterparties"),
    )
    month_index = F.year("batch_month") * 12 + F.month("batch_month")
    previous_month_window = (
        Window.partitionBy("reason_code").orderBy(month_index).rangeBetween(-1, -1)
    )
    return counts.withColumns(
        {
            "month_share": F.col("rejections")
            / F.sum("rejections").over(Window.partitionBy("batch_month")),
            "previous_rejections": F.coalesce(
                F.sum("rejections").over(previous_month_window), F.lit(0)
            ),
        }
    )


def get_rejection_resolutions(
    rejected: DataFrame, book: DataFrame, today: date
) -> DataFrame:
    """Return each rejection's resolution status and, unless corrected or superseded, its number of days open."""
    valid_versions = book.select("trade_id", F.col("version").alias("valid_version"))
    valid_version = F.col("valid_version")
    version = F.col("version")
    resolution = (
        F.when(valid_version == version, "CORRECTED")
        .when(valid_version > version, "SUPERSEDED")
        .when(valid_version < version, "OPEN_AMENDMENT")
        .otherwise(NEVER_ACCEPTED)
    )
    is_open = valid_version.isNull() | (valid_version < version)
    rejections = rejected.select(
        "trade_id",
        "version",
        "counterparty",
        "etl_date",
        reason_code().alias("reason_code"),
    )
    return salted_join(
        rejections, valid_versions, ["trade_id"], spread_by="version", how="left"
    ).withColumns(
        {
            "resolution": resolution,
            "days_open": F.when(is_open, F.datediff(F.lit(today), "etl_date")),
        }
    )


def build_counterparty_scorecard(book: DataFrame, rejected: DataFrame) -> DataFrame:
    """Rank counterparties by the share of their records rejected for invalid dates."""
    code = F.col("code")
    rejections = rejected.select("counterparty", reason_code().alias("code"))
    records = rejections.union(book.selectExpr("counterparty", "NULL"))
    counts = records.groupBy("counterparty").agg(
        F.count_if(code.isNull()).alias("valid_rows"),
        F.count(code).alias("rejected_rows"),
        F.count_if(code == INVALID_MATURITY_DATE).alias("invalid_maturity_rows"),
        F.count_if(code == MATURITY_BEFORE_EXECUTION).alias("early_maturity_rows"),
        F.count_if(code == STALE_VERSION).alias("stale_rows"),
    )
    error_rate = F.expr(
        "(invalid_maturity_rows + early_maturity_rows) / (valid_rows + rejected_rows)"
    )
    scorecard = materialize(counts.withColumn("date_fault_rate", error_rate))
    return with_rank_by_rate(
        scorecard, "date_fault_rate", rank="fault_rank", spread_by="counterparty"
    )


def stratified_sample(
    rejected: DataFrame, seed: str, rows_per_stratum: int
) -> DataFrame:
    """Return a sample stratified by reason and currency, reproducible from ``seed``.

    Each stratum keeps the rows with the lowest SHA-256 hash of ``seed|trade_id|version`` (the ``ticket``
    column). The sampling weights sum to the table's row count.
    """
    strata_cols = ["reason_code", "currency"]
    row_hash = F.sha2(
        F.concat_ws("|", F.lit(seed), "trade_id", F.col("version").cast("string")), 256
    )
    population = rejected.select(
        "trade_id",
        "version",
        reason_code().alias("reason_code"),
        "currency",
        "notional",
        row_hash.alias("ticket"),
    )
    sample = top_n_per_key(
        population, strata_cols, ["ticket"], rows_per_stratum, rank="draw_no"
    )
    stratum_sizes = population.groupBy(*strata_cols).agg(
        F.count("*").alias("stratum_rows")
    )
    weight = F.col("stratum_rows") / F.least("stratum_rows", F.lit(rows_per_stratum))
    return sample.join(stratum_sizes, strata_cols).select(
        *sample.columns, "stratum_rows", weight.alias("weight")
    )
