"""Named queries for trade change history and previews of pending batches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tradelake.plans.upkeep import publish_version_history
from tradelake.queries.snapshot import (
    DUE_RUN,
    FIRST_PENDING_BATCH,
    TODAY,
    read_tables,
    create_scratch_lake,
)
from tradelake.reports import history, previews
from tradelake.runs import Run, scheduled_runs
from tradelake.schema import REJECTED, STAGED, VALID


def book_as_of_date(
    spark: SparkSession, folder: str, day: date = date(2026, 8, 7)
) -> DataFrame:
    """Return a point-in-time view of the live trades as known on ``day``."""
    return history.get_live_trades_as_of(
        *read_tables(spark, folder, STAGED, VALID), day
    )


def trade_version_history(spark: SparkSession, snapshot: str) -> DataFrame:
    """Build the SCD Type 2 history table, with the effective batch date range of each trade version."""
    return publish_version_history(create_scratch_lake(spark, snapshot, STAGED, VALID))


def trade_audit_trail(spark: SparkSession, folder: str) -> DataFrame:
    """Build an ordered audit trail of each trade's staged, rejected and valid rows."""
    return history.build_audit_trail(
        *read_tables(spark, folder, STAGED, VALID, REJECTED)
    )


def amendment_field_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the old and new value of every field changed by an amendment."""
    return history.find_field_changes(*read_tables(spark, folder, STAGED, VALID))


def version_sequence_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Find version gaps and amendments that arrived out of order."""
    return history.find_sequence_errors(*read_tables(spark, folder, STAGED, VALID))


def merge_change_feed(
    spark: SparkSession, folder: str, run: Run = DUE_RUN
) -> DataFrame:
    """Return before and after values for every trade that the run inserts, replaces or expires."""
    return previews.build_change_feed(*read_tables(spark, folder, STAGED, VALID), run)


def exposure_change_by_run(
    spark: SparkSession, folder: str, run: Run = DUE_RUN
) -> DataFrame:
    """Compute the run's change in active notional by counterparty and currency."""
    return previews.compute_exposure_change(
        *read_tables(spark, folder, STAGED, VALID), run
    )


def status_trend_by_run(
    spark: SparkSession,
    folder: str,
    first: date = FIRST_PENDING_BATCH,
    last: date = TODAY,
) -> DataFrame:
    """Return the projected dashboard counts after each daily run over the staged batches."""
    return previews.compute_status_trend(
        *read_tables(spark, folder, STAGED, VALID, REJECTED),
        scheduled_runs(first, last),
    )
