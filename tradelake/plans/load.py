"""Jobs that ingest delivered files into the raw table. Source files are never moved or deleted."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions.file_names import batch_date_of
from tradelake.operators.loading import (
    assign_files_to_runs,
    filter_batch_files,
    get_first_deliveries,
    build_load_history,
    build_load_outcomes,
    filter_unloaded_files,
    raw_rows,
)
from tradelake.runs import Run, window_days
from tradelake.schema import LOAD_FAILURES, LOAD_HISTORY, RAW
from tradelake.sources.lake import Lake
from tradelake.sources.landing import LandingSource
from tradelake.sources.parquet import empty_table

log = logging.getLogger(__name__)


class LoadResult(NamedTuple):
    """The raw rows that a load appended, and the outcome for each file. See ``build_load_outcomes``."""

    rows: DataFrame
    outcomes: DataFrame


def load_files(lake: Lake, landing: LandingSource, files: DataFrame) -> LoadResult:
    """Append the given files to the raw table, skipping those already loaded.

    Rows and history entries are committed atomically, so an interruption cannot lose or duplicate a file. A file that
    cannot be fully read adds no rows. It is logged, recorded in the failures table, and retried by the next load.
    """
    dated_files = files.withColumn("etl_date", batch_date_of(F.col("file_path")))
    with lake.transaction():
        opened = landing.open(
            filter_unloaded_files(dated_files, lake.read(LOAD_HISTORY))
        )
        readable = opened.files.filter("error_text IS NULL")
        failed = opened.files.filter("error_text IS NOT NULL")
        rows, loaded = empty_table(lake.spark, RAW), empty_table(
            lake.spark, LOAD_HISTORY
        )
        if not readable.select("delivery_id").isEmpty():
            rows = lake.add(RAW, raw_rows(opened.lines))
            loaded = lake.add(LOAD_HISTORY, build_load_history(readable, rows))
        if log_unreadable_files(failed):
            lake.add(LOAD_FAILURES, failed)
    return LoadResult(rows, build_load_outcomes(files, loaded, failed))


def log_unreadable_files(files: DataFrame) -> int:
    """Log the opened files that have a read error, and return their count."""
    failures = (
        files.filter("error_text IS NOT NULL")
        .select("file_path", "error_text")
        .collect()
    )
    for file_path, error_text in failures:
        log.error(
            "%s cannot be read and is left for a later run: %s", file_path, error_text
        )
    return len(failures)


def load_window(lake: Lake, landing: LandingSource, run: Run) -> LoadResult:
    """Load the new files whose file name date is in the run's arrival window."""
    return load_files(
        lake,
        landing,
        assign_files_to_runs(get_first_deliveries(landing.files(run.window)), [run]),
    )


def load_day_by_day(
    lake: Lake, landing: LandingSource, runs: Sequence[Run]
) -> LoadResult:
    """Load files as a series of runs would, assigning each to the first run after its arrival whose window covers it."""
    files = get_first_deliveries(landing.files(window_days(runs)))
    return load_files(
        lake, landing, assign_files_to_runs(files, runs, only_if_arrived=True)
    )


def load_all(lake: Lake, landing: LandingSource) -> LoadResult:
    """Load all new trade files, regardless of date."""
    return load_files(
        lake, landing, filter_batch_files(get_first_deliveries(landing.files()))
    )


def reload_archive(lake: Lake, landing: LandingSource) -> LoadResult:
    """Rebuild the raw table and the load history from all landed trade files, regardless of date."""
    with lake.transaction():
        lake.clear(RAW, LOAD_HISTORY, LOAD_FAILURES)
        return load_all(lake, landing)
