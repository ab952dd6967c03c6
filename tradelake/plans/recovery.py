"""Recovery jobs for late-arriving files, outages and lost tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from contextlib import nullcontext
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions.file_names import batch_date_of
from tradelake.functions.rules import status_on
from tradelake.operators.acceptance import (
    build_book_changes,
    get_highest_valid_versions,
)
from tradelake.operators.catch_up import (
    flag_final_writes,
    stage_records_by_run,
    get_stored_records_by_run,
)
from tradelake.operators.loading import (
    days_late,
    assign_files_to_runs,
    get_first_deliveries,
    filter_unloaded_files,
)
from tradelake.operators.rejection import refused, with_existing_version
from tradelake.operators.staging import stage_records, with_last_updated
from tradelake.plans.load import load_files
from tradelake.runs import Run, now, scheduled_runs, window_days
from tradelake.schema import (
    LEADING_VERSIONS,
    LOAD_HISTORY,
    RAW,
    REJECTED,
    STAGED,
    VALID,
)
from tradelake.sources.lake import Lake
from tradelake.sources.landing import LandingSource
from tradelake.sources.parquet import repartition_for_write
from tradelake.sources.scratch import materialized

log = logging.getLogger(__name__)


def apply_runs(lake: Lake, raw: DataFrame, runs: Sequence[Run]) -> None:
    """Stage, accept and reject as if the runs, given in ascending order, ran sequentially, then commit once.

    ``raw`` has a ``visible_from`` column: the first run that sees the row, or null for all runs.
    """
    maybe_materialized = materialized if lake.state_of(STAGED) else nullcontext
    with (
        lake.transaction(),
        materialized(stage_records_by_run(raw, runs)) as newly_staged,
        maybe_materialized(
            get_stored_records_by_run(lake.read(STAGED), newly_staged, runs)
        ) as stored,
        materialized(
            flag_final_writes(newly_staged, stored, lake.read(VALID))
        ) as writes,
    ):
        accepted = writes.filter("in_book")
        lake.add_together(
            {
                STAGED: writes.filter("in_staged"),
                VALID: build_book_changes(
                    accepted, accepted, lake.read(VALID), runs[-1].today
                ),
                REJECTED: refused(writes.filter("in_rejected")),
            }
        )


def replay(
    lake: Lake,
    start_date: date,
    end_date: date,
    again: bool = False,
    days_per_step: int = 31,
) -> None:
    """Replay loaded batches, producing the same tables as on-schedule runs from ``start_date`` to ``end_date``.

    Each step commits a checkpoint, and a repeated call resumes from it. This is needed for correctness:
    validating old batches against the final book would reject versions that were current at the time.
    ``again`` ignores the checkpoint and restarts from ``start_date``.
    """
    checkpoint_key = f"replay from {start_date} done through"
    with lake.lock.held():
        checkpoint = None if again else lake.mark(checkpoint_key)
        runs = [
            run
            for run in scheduled_runs(start_date, end_date)
            if not checkpoint or str(run.batch_date) > checkpoint
        ]
        for offset in range(0, len(runs), days_per_step):
            step_runs = runs[offset : offset + days_per_step]
            log.info(
                "replaying batches %s to %s",
                step_runs[0].batch_date,
                step_runs[-1].batch_date,
            )
            with lake.transaction():
                apply_runs(lake, _mark_visible_to_all_runs(lake.read(RAW)), step_runs)
                lake.set_mark(checkpoint_key, str(step_runs[-1].batch_date))


def backfill(
    lake: Lake,
    landing: LandingSource,
    run_time: datetime | None = None,
    batch_dates: Sequence[date] | None = None,
) -> list[date]:
    """Reprocess past batch dates as of ``run_time`` (default: now), and return those dates.

    The dates default to ``find_missed_batch_dates``. All files and rows in each window are included. Everything
    is committed atomically, so an interrupted backfill restarts cleanly and a completed one finds nothing to do.
    """
    run_time = run_time or now(lake.spark)
    with lake.transaction():
        dates = sorted(
            set(
                find_missed_batch_dates(lake, landing)
                if batch_dates is None
                else batch_dates
            )
        )
        log.info("backfilling %d batch dates", len(dates))
        if dates:
            runs = [Run(batch_date, run_time) for batch_date in dates]
            stored = _mark_visible_to_all_runs(lake.read(RAW))
            files = get_first_deliveries(landing.files(window_days(runs)))
            loaded = load_files(lake, landing, assign_files_to_runs(files, runs)).rows
            apply_runs(
                lake,
                stored.unionByName(
                    loaded.withColumn("visible_from", F.col("run_date"))
                ),
                runs,
            )
        return dates


def rebuild(
    lake: Lake, run_time: datetime | None = None, since: date | None = None
) -> None:
    """Rebuild the staged, valid and rejected tables by processing the raw history as a single window.

    With no book to join, the valid and rejected tables are written directly from staging, without scratch space.
    ``since`` excludes earlier batches, so it also clears the replay and streaming checkpoints.
    """
    run_time = run_time or now(lake.spark)
    with lake.transaction():
        raw = (
            lake.read(RAW)
            if since is None
            else lake.read(RAW).filter(F.col("etl_date") >= since)
        )
        lake.clear(VALID, REJECTED, LEADING_VERSIONS)
        if since is not None:
            lake.clear_marks()
        records = with_last_updated(stage_records(raw, run_time.date()), run_time)
        staged = lake.replace(STAGED, repartition_for_write(records, STAGED))
        lake.add_together(
            {
                VALID: get_highest_valid_versions(staged).withColumn(
                    "trade_status", status_on(run_time.date())
                ),
                REJECTED: refused(with_existing_version(staged, lake.read(VALID))),
            }
        )


def find_missed_batch_dates(lake: Lake, landing: LandingSource) -> list[date]:
    """Return the batch dates with a file that missed its arrival window and has not been loaded."""
    missed = filter_unloaded_files(
        get_first_deliveries(landing.files()).filter(days_late() >= 2),
        lake.read(LOAD_HISTORY),
    )
    return [
        row[0]
        for row in missed.select(batch_date_of(F.col("file_path"))).distinct().collect()
    ]


def _mark_visible_to_all_runs(raw: DataFrame) -> DataFrame:
    return raw.withColumn("visible_from", F.lit(None).cast("date"))
