"""Streaming ingestion from the landing folder.

Each stream row represents a new file. File contents use the same load path as a daily run, so corrupt or
misnamed files do not fail the stream, and empty files are recorded like any other.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradelake.operators.loading import (
    assign_files_to_runs,
    filter_batch_files,
    get_first_deliveries,
    filter_unloaded_files,
)
from tradelake.plans.gate import RunFailedError
from tradelake.plans.load import load_files
from tradelake.plans.recovery import apply_runs
from tradelake.runs import Run, scheduled_runs, window_days
from tradelake.schema import LOAD_FAILURES, LOAD_HISTORY, RAW
from tradelake.sources.lake import Lake
from tradelake.sources.landing import LandingFolder
from tradelake.streaming.options import StreamOptions, start
from tradelake.streaming.records import expire_matured_trades_daily, run_micro_batch

CLOSED_THROUGH = "daily stream closed through"

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def start_ingestion_stream(
    landing: LandingFolder,
    lake: Lake,
    options: StreamOptions = StreamOptions(),
    into_book: bool = False,
) -> StreamingQuery:
    """Append trade files to the raw table as they arrive, no matter how late.

    The stream shares its load history with the batch load, so each path is loaded only once across both.
    With ``into_book``, records are also staged and validated immediately instead of by a daily run.
    """
    call_counter = count()

    def process_batch(new_files_df: DataFrame | None = None) -> None:
        files_df = _get_candidate_files(
            get_first_deliveries(landing.files()),
            new_files_df,
            lake,
            is_starting=next(call_counter) == 0,
        )
        raw_df = load_files(lake, landing, filter_batch_files(files_df)).rows
        if into_book and raw_df.isEmpty():
            expire_matured_trades_daily(lake, options.clock(lake.spark))
        elif into_book:
            run_micro_batch(lake, raw_df, options.clock(lake.spark))

    return start(
        "loading",
        _arrivals(landing, options),
        lake,
        process_batch,
        options,
        when_idle=process_batch,
    )


def run_daily_stream(
    landing: LandingFolder,
    lake: Lake,
    first: date,
    last: date,
    options: StreamOptions = StreamOptions(),
) -> None:
    """Execute the daily runs for batch dates ``first`` to ``last`` from the stream of landing files.

    Each file is loaded on arrival and assigned to the earliest eligible pending run. Runs execute as they
    become due, even when no files arrive. Blocks until the stream terminates, then raises ``RunFailedError``
    if a due run is still waiting for a file.
    """
    blocking_path, call_counter = None, count()

    def process_batch(new_files_df: DataFrame | None = None) -> None:
        nonlocal blocking_path
        runs = _get_pending_runs(lake, first, last)
        assigned_files_df = assign_files_to_runs(
            get_first_deliveries(landing.files(window_days(runs))),
            runs,
            only_if_arrived=True,
        )
        load_files(
            lake,
            landing,
            _get_candidate_files(
                assigned_files_df,
                new_files_df,
                lake,
                is_starting=next(call_counter) == 0,
            ),
        )
        blocking_path = _execute_due_runs(
            lake, assigned_files_df, runs, options.clock(lake.spark)
        )

    query = start(
        "daily_runs",
        _arrivals(landing, options),
        lake,
        process_batch,
        options,
        when_idle=process_batch,
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if blocking_path:
        raise RunFailedError(
            f"a day that is due stays open, because the stream has not met {blocking_path}"
        )


def _execute_due_runs(
    lake: Lake, assigned_files_df: DataFrame, runs: Sequence[Run], as_of: datetime
) -> str | None:
    """Execute runs due by ``as_of``, stopping at the first blocked by an unloaded file. Return its path, if any.

    Unreadable files do not block a run. Their replacements are treated as late files and require a backfill.
    """
    due_runs = [run for run in runs if run.run_time <= as_of]
    if not due_runs:
        return None
    unloaded_df = filter_unloaded_files(
        assigned_files_df.filter(F.col("run_date") <= due_runs[-1].batch_date),
        lake.read(LOAD_HISTORY),
    )
    unattempted_df = unloaded_df.join(
        lake.read(LOAD_FAILURES), "delivery_id", "left_anti"
    )
    blocking_file = unattempted_df.orderBy("run_date", "file_path").first()
    if due_runs := [
        run
        for run in due_runs
        if not blocking_file or run.batch_date < blocking_file.run_date
    ]:
        apply_runs(
            lake, lake.read(RAW).withColumn("visible_from", F.col("run_date")), due_runs
        )
        lake.set_mark(CLOSED_THROUGH, str(due_runs[-1].batch_date))
    return blocking_file and blocking_file.file_path


def _get_pending_runs(lake: Lake, first: date, last: date) -> Sequence[Run]:
    if closed_through := lake.mark(CLOSED_THROUGH):
        first = max(first, date.fromisoformat(closed_through) + timedelta(days=1))
    return scheduled_runs(first, last)


def _arrivals(landing: LandingFolder, options: StreamOptions) -> DataFrame:
    reader = (
        options.reader(landing.spark)
        .format("binaryFile")
        .schema(_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
    )
    relative_path = F.substr("path", F.lit(len(str(landing.root)) + 2))
    return reader.load(landing.root.pattern()).select(
        relative_path.alias("stored_path")
    )


def _get_candidate_files(
    files_df: DataFrame, new_files_df: DataFrame | None, lake: Lake, is_starting: bool
) -> DataFrame:
    """Return newly arrived files, plus those that Spark's file source never reports.

    Spark skips empty files, hidden paths such as ``_emea``, and replacements for files that failed to load.
    On startup, every failed file is retried, since the cause may have been a transient storage error.
    """
    failures_df = lake.read(LOAD_FAILURES).selectExpr(
        "file_path", "delivery_id AS failed_id"
    )
    retry_predicate = "true" if is_starting else "failed_id != delivery_id"
    predicate = f"IF(failed_id IS NULL, size = 0 OR stored_path RLIKE '(^|/)[_.]', {retry_predicate})"
    joined_df = files_df.join(failures_df, "file_path", "left")
    if new_files_df is not None:
        joined_df = joined_df.join(
            new_files_df.withColumn("is_new", F.lit(True)), "stored_path", "left"
        )
        predicate += " OR is_new"
    return joined_df.filter(predicate).select(*files_df.columns)
