"""Named queries that execute a pipeline run, or a single stage, and return the resulting tables."""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.rules import is_due_to_expire
from tradelake.plans.daily import run_full_refresh, resend_records, run_day
from tradelake.plans.gate import RunFailedError
from tradelake.plans.recovery import backfill, find_missed_batch_dates, rebuild, replay
from tradelake.plans.stages import (
    accept_window,
    expire_matured,
    reject_window,
    stage_window,
)
from tradelake.queries.snapshot import (
    DUE_RUN,
    FIRST_PENDING_BATCH,
    RESEND_RUN,
    TODAY,
    read_landing_archive,
    read_valid_and_rejected,
    create_scratch_lake,
    unpack_landing_archive,
)
from tradelake.reports.raw_values import repair_dates
from tradelake.runs import Run
from tradelake.schema import RAW, REJECTED, STAGED, VALID
from tradelake.sources.scratch import create_scratch_folder

log = logging.getLogger(__name__)


def daily_trade_run(
    spark: SparkSession, snapshot: str, run: Run = DUE_RUN
) -> DataFrame:
    """Run the daily pipeline and return the valid and rejected tables, even if the run is marked as failed."""
    lake = create_scratch_lake(spark, snapshot, RAW, STAGED, VALID, REJECTED)
    try:
        run_day(
            lake,
            unpack_landing_archive(spark, snapshot, [run]),
            run.batch_date,
            run.run_time,
        )
    except RunFailedError as exc:
        log.warning("the run for %s ended as failed: %s", run.batch_date, exc)
    return read_valid_and_rejected(lake)


def resend_repaired_trades(
    spark: SparkSession, snapshot: str, run: Run = RESEND_RUN
) -> DataFrame:
    """Export repaired records, reprocess them in a daily run, and return the valid and rejected tables."""
    lake = create_scratch_lake(spark, snapshot, RAW, STAGED, VALID, REJECTED)
    try:
        resend_records(
            lake,
            repair_dates(lake.read(RAW), run),
            create_scratch_folder(spark, "repairs"),
            run,
        )
    except RunFailedError as exc:
        log.warning("the run for %s ended as failed: %s", run.batch_date, exc)
    return read_valid_and_rejected(lake)


def full_refresh_run(
    spark: SparkSession, snapshot: str, run: Run = DUE_RUN
) -> DataFrame:
    """Rebuild and return the valid and rejected tables using only the files in the run's arrival window."""
    lake = create_scratch_lake(spark, snapshot)
    run_full_refresh(lake, unpack_landing_archive(spark, snapshot, [run]), run)
    return read_valid_and_rejected(lake)


def stage_trades(spark: SparkSession, snapshot: str, run: Run = DUE_RUN) -> DataFrame:
    """Return the staged table after upserting the window's cleaned and deduplicated raw rows."""
    lake = create_scratch_lake(spark, snapshot, RAW, STAGED)
    stage_window(lake, run)
    return lake.read(STAGED)


def accept_trades(spark: SparkSession, snapshot: str, run: Run = DUE_RUN) -> DataFrame:
    """Merge each trade's highest valid version in the window, expire matured trades, and return the book."""
    lake = create_scratch_lake(spark, snapshot, STAGED, VALID)
    accept_window(lake, run)
    return lake.read(VALID)


def reject_trades(spark: SparkSession, snapshot: str, run: Run = DUE_RUN) -> DataFrame:
    """Return the rejected table after upserting the window's versions that are stale or have invalid dates."""
    lake = create_scratch_lake(spark, snapshot, STAGED, VALID, REJECTED)
    reject_window(lake, run)
    return lake.read(REJECTED)


def expire_matured_trades(
    spark: SparkSession, snapshot: str, today: date = TODAY
) -> DataFrame:
    """Expire matured trades and return the book, with ``newly_expired`` flagging the updated rows."""
    lake = create_scratch_lake(spark, snapshot, VALID)
    unchanged = (
        lake.read(VALID)
        .filter(~is_due_to_expire(today))
        .withColumn("newly_expired", F.lit(False))
    )
    return unchanged.unionByName(
        expire_matured(lake, today).withColumn("newly_expired", F.lit(True))
    )


def backfill_late_batches(
    spark: SparkSession, snapshot: str, run_time: datetime = DUE_RUN.run_time
) -> DataFrame:
    """Backfill batch dates whose files missed their arrival window and return the valid and rejected tables."""
    lake = create_scratch_lake(spark, snapshot, RAW, STAGED, VALID, REJECTED)
    dates = find_missed_batch_dates(lake, read_landing_archive(spark, snapshot))
    backfill(
        lake,
        unpack_landing_archive(spark, snapshot, [Run(day, run_time) for day in dates]),
        run_time,
        dates,
    )
    return read_valid_and_rejected(lake)


def rebuild_from_history(
    spark: SparkSession, snapshot: str, run_time: datetime = DUE_RUN.run_time
) -> DataFrame:
    """Rebuild and return the valid and rejected tables from the full raw history."""
    lake = create_scratch_lake(spark, snapshot, RAW)
    rebuild(lake, run_time)
    return read_valid_and_rejected(lake).drop("last_updated_date")


def replay_daily_runs(
    spark: SparkSession,
    snapshot: str,
    first: date = FIRST_PENDING_BATCH,
    last: date = TODAY,
) -> DataFrame:
    """Replay the raw batches as if each had run on schedule and return the valid and rejected tables."""
    lake = create_scratch_lake(spark, snapshot, RAW, VALID, REJECTED)
    replay(lake, first, last)
    return read_valid_and_rejected(lake)
