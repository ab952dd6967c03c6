"""Named queries for landing files and their ingestion into the raw table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tradelake.plans.deliveries import quarantine_lines, upload
from tradelake.plans.load import load_day_by_day, load_window, reload_archive
from tradelake.queries.snapshot import (
    DUE_RUN,
    FIRST_PENDING_BATCH,
    read_landing_archive,
    read_table,
    read_tables,
    create_scratch_lake,
    unpack_landing_archive,
)
from tradelake.reports.deliveries import (
    build_delivery_manifest,
    find_duplicate_deliveries,
)
from tradelake.reports.lineage import trace_line_outcomes
from tradelake.runs import Run, scheduled_runs
from tradelake.schema import (
    LANDING_FILES,
    LANDING_LINES,
    LOAD_HISTORY,
    RAW,
    RECORD_COLUMNS,
    STAGED,
    VALID,
)
from tradelake.sources.batch_files import read_batch_files, write_batch_files
from tradelake.sources.scratch import create_scratch_folder


def upload_landing_files(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compress and upload the landing files to an empty folder, and return each file's upload status."""
    return upload(
        read_landing_archive(spark, snapshot), create_scratch_folder(spark, "upload")
    )


def load_raw_trades(
    spark: SparkSession, snapshot: str, run: Run = DUE_RUN
) -> DataFrame:
    """Load the CSV files in the run's arrival window and return the updated raw table."""
    lake = create_scratch_lake(spark, snapshot, RAW)
    load_window(lake, unpack_landing_archive(spark, snapshot, [run]), run)
    return lake.read(RAW).select(*RECORD_COLUMNS)


def reload_raw_archive(spark: SparkSession, snapshot: str) -> DataFrame:
    """Rebuild the raw table from all archived trade files, with each row's source file and line number."""
    lake = create_scratch_lake(spark, snapshot)
    reload_archive(lake, read_landing_archive(spark, snapshot))
    return lake.read(RAW).select("file_path", "line_no", *RECORD_COLUMNS)


def raw_load_history(
    spark: SparkSession,
    snapshot: str,
    first: date = FIRST_PENDING_BATCH,
    last: date = DUE_RUN.batch_date,
) -> DataFrame:
    """Replay the runs from ``first`` to ``last`` as scheduled, and return each file's run date and row counts."""
    lake = create_scratch_lake(spark, snapshot)
    load_day_by_day(
        lake, read_landing_archive(spark, snapshot), scheduled_runs(first, last)
    )
    return lake.read(LOAD_HISTORY).drop("compression")


def quarantine_bad_lines(spark: SparkSession, snapshot: str) -> DataFrame:
    """Build the quarantine table of lines that the load would skip, pad, truncate or misread as data."""
    return quarantine_lines(
        create_scratch_lake(spark, snapshot, LANDING_FILES, LANDING_LINES)
    )


def landing_file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """List each delivery's batch date, line count and whether it arrived on time."""
    return build_delivery_manifest(
        *read_tables(spark, folder, LANDING_FILES, LANDING_LINES)
    )


def duplicate_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find deliveries that duplicate an earlier file's content, which deduplication by file name misses."""
    return find_duplicate_deliveries(
        *read_tables(spark, folder, LANDING_FILES, LANDING_LINES)
    )


def export_batch_files(spark: SparkSession, snapshot: str) -> DataFrame:
    """Export the raw table to daily CSV files and read them back."""
    export_folder = create_scratch_folder(spark, "export")
    write_batch_files(read_table(spark, snapshot, RAW), export_folder)
    return read_batch_files(export_folder)


def trace_delivered_lines(
    spark: SparkSession, folder: str, run: Run = DUE_RUN
) -> DataFrame:
    """Return the processing outcome of every delivered line in the daily run, from not loaded to accepted."""
    return trace_line_outcomes(
        *read_tables(spark, folder, LANDING_FILES, LANDING_LINES, RAW, STAGED, VALID),
        run,
    )
