"""Named queries that monitor data quality and volume across the stored layers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tradelake.operators.quality import failing_values, quality_report
from tradelake.queries.snapshot import (
    DUE_RUN,
    FIRST_BOOKED_BATCH,
    FIRST_PENDING_BATCH,
    LAST_BOOKED_BATCH,
    TODAY,
    read_layers,
    read_table,
    read_tables,
)
from tradelake.reports import estimates, layers, reconciliation
from tradelake.runs import Run
from tradelake.schema import LANDING_FILES, RAW, REJECTED, STAGED, VALID


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the results of the nine data quality checks and whether they all passed."""
    return quality_report(read_layers(spark, folder, STAGED, VALID, REJECTED).get)


def failed_check_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the values that fail a data quality check, with a row count for each."""
    return failing_values(read_layers(spark, folder, STAGED, VALID, REJECTED).get)


def dashboard_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the active, expired, rejected and total trade counts."""
    return layers.dashboard(*read_tables(spark, folder, VALID, REJECTED))


def trade_state_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct trades by state, regardless of how many versions of each were rejected."""
    return layers.count_trades_by_state(*read_tables(spark, folder, VALID, REJECTED))


def layer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count, trade count, batch range and last update time for each of the four layers."""
    return layers.compute_layer_statistics(
        read_layers(spark, folder, RAW, STAGED, VALID, REJECTED)
    )


def currency_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find currencies outside the accepted list in each typed layer."""
    return layers.find_invalid_currencies(
        read_layers(spark, folder, STAGED, VALID, REJECTED)
    )


def missing_batches(
    spark: SparkSession,
    folder: str,
    first: date = FIRST_PENDING_BATCH,
    last: date = TODAY,
) -> DataFrame:
    """Find batch dates missing from the raw table, with a count of pending files for each."""
    return layers.find_missing_batches(
        *read_tables(spark, folder, RAW, LANDING_FILES), first, last
    )


def unjudged_batches(spark: SparkSession, folder: str, run: Run = DUE_RUN) -> DataFrame:
    """Find staged batches older than the arrival window that have unprocessed versions and need a backfill."""
    return reconciliation.find_unprocessed_versions(
        *read_tables(spark, folder, STAGED, VALID, REJECTED), run
    )


def batch_volume_anomalies(
    spark: SparkSession,
    folder: str,
    first: date = FIRST_BOOKED_BATCH,
    last: date = LAST_BOOKED_BATCH,
) -> DataFrame:
    """Compare each batch's stored row count with a baseline from the same weekday in previous weeks."""
    return layers.detect_volume_anomalies(
        *read_tables(spark, folder, VALID, REJECTED), first, last
    )


def approx_distinct_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct trade counts per batch, per arrival window and to date."""
    return estimates.estimate_distinct_trades_by_batch(read_table(spark, folder, RAW))


def frequent_trade_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find hot keys: trade IDs that account for at least 0.1% of the raw rows."""
    return estimates.find_hot_trades(read_table(spark, folder, RAW))
