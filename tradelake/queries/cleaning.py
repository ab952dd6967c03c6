"""Named queries on raw records and the effects of cleaning and deduplication."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tradelake.operators import staging
from tradelake.queries.snapshot import RESEND_RUN, TODAY, read_table, read_tables
from tradelake.reports import raw_values, reconciliation
from tradelake.runs import Run
from tradelake.schema import RAW, VALID


def clean_trades(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Convert every raw row to a typed record, applying the standard defaults."""
    return staging.clean_trades(read_table(spark, folder, RAW), today)


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each raw field's missing values, padding, cardinality, length and most frequent value."""
    return raw_values.profile_columns(read_table(spark, folder, RAW))


def defaulted_field_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the raw values that cleaning replaces, per batch and field."""
    return raw_values.count_defaulted_fields(read_table(spark, folder, RAW))


def unreadable_value_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the character patterns of unparseable numbers and dates."""
    return raw_values.summarize_unparseable_patterns(read_table(spark, folder, RAW))


def recover_unreadable_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Recover dates from strings in formats that cleaning does not support."""
    return raw_values.recover_dates(read_table(spark, folder, RAW))


def repaired_raw_trades(
    spark: SparkSession, folder: str, run: Run = RESEND_RUN
) -> DataFrame:
    """Return raw records with recoverable malformed dates, repaired for resending in the run's batch."""
    return raw_values.repair_dates(read_table(spark, folder, RAW), run)


def execution_date_drift(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Find records whose acceptance depends on the day they are staged."""
    return raw_values.find_clock_dependent_records(
        read_table(spark, folder, RAW), today
    )


def trade_id_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find trades split across IDs that differ only in case or whitespace."""
    return raw_values.find_id_variants(*read_tables(spark, folder, RAW, VALID))


def batch_reconciliation(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Reconcile each batch's raw rows against its duplicate, rejected and accepted records."""
    return reconciliation.reconcile_batches(
        *read_tables(spark, folder, RAW, VALID), today
    )


def redelivery_conflicts(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Find trade versions that were delivered with conflicting values."""
    return reconciliation.find_conflicting_deliveries(
        read_table(spark, folder, RAW), today
    )


def unknown_id_losses(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Find records without a trade ID and report which of them staging retains."""
    return reconciliation.find_records_without_id(read_table(spark, folder, RAW), today)
