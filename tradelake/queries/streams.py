"""Named queries that run a streaming job to completion over a snapshot and return its sink table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tradelake.functions.rules import reason_code
from tradelake.queries.snapshot import (
    DUE_RUN,
    FIRST_PENDING_BATCH,
    read_valid_and_rejected,
    table_path,
    create_scratch_lake,
    unpack_landing_archive,
)
from tradelake.schema import (
    BATCH_TOTALS,
    RAW,
    RECORD_COLUMNS,
    REJECTED,
    STAGED,
    STATUS_COUNTS,
    VALID,
    Table,
)
from tradelake.streaming import files, records, totals
from tradelake.streaming.options import StreamOptions, read_table_stream

DRAIN = StreamOptions(run_time=DUE_RUN.run_time)


def stream_load_landing_files(
    spark: SparkSession, snapshot: str, options: StreamOptions = DRAIN
) -> DataFrame:
    """Stream all trade files into a new raw table, loading each path once, and return the table."""
    lake = create_scratch_lake(spark, snapshot)
    files.start_ingestion_stream(
        unpack_landing_archive(spark, snapshot), lake, options
    ).awaitTermination()
    return lake.read(RAW).select("file_path", *RECORD_COLUMNS)


def stream_daily_runs(
    spark: SparkSession,
    snapshot: str,
    options: StreamOptions = DRAIN,
    first: date = FIRST_PENDING_BATCH,
    last: date = DUE_RUN.batch_date,
) -> DataFrame:
    """Stream the landing files, finalize each batch date in order, and return the valid and rejected tables."""
    lake = create_scratch_lake(spark, snapshot, VALID, REJECTED)
    files.run_daily_stream(
        unpack_landing_archive(spark, snapshot), lake, first, last, options
    )
    return read_valid_and_rejected(lake)


def stream_stage_trades(
    spark: SparkSession, snapshot: str, options: StreamOptions = DRAIN
) -> DataFrame:
    """Stream the raw records into a new staged table and return it."""
    lake = create_scratch_lake(spark, snapshot)
    records.start_staging(
        _stream(spark, snapshot, RAW, options), lake, options
    ).awaitTermination()
    return lake.read(STAGED).drop("last_updated_date")


def stream_accept_trades(
    spark: SparkSession, snapshot: str, options: StreamOptions = DRAIN
) -> DataFrame:
    """Merge the stream of staged versions into the book and return the result."""
    lake = create_scratch_lake(spark, snapshot, VALID)
    records.start_accepting(
        _stream(spark, snapshot, STAGED, options), lake, options
    ).awaitTermination()
    return lake.read(VALID).drop("last_updated_date")


def stream_reject_trades(
    spark: SparkSession, snapshot: str, options: StreamOptions = DRAIN
) -> DataFrame:
    """Validate the stream of staged versions against the initial book and return a new rejected table."""
    lake = create_scratch_lake(spark, snapshot, VALID)
    records.start_rejecting(
        _stream(spark, snapshot, STAGED, options), lake, options
    ).awaitTermination()
    return lake.read(REJECTED).select(
        *RECORD_COLUMNS, reason_code().alias("reason_code")
    )


def stream_dashboard_counts(
    spark: SparkSession, snapshot: str, options: StreamOptions = DRAIN
) -> DataFrame:
    """Stream the staged versions and return the latest published dashboard counts."""
    lake = create_scratch_lake(spark, snapshot, VALID, REJECTED)
    records.start_dashboard(
        _stream(spark, snapshot, STAGED, options), lake, options
    ).awaitTermination()
    return lake.read(STATUS_COUNTS)


def stream_batch_totals(
    spark: SparkSession, snapshot: str, options: StreamOptions = DRAIN
) -> DataFrame:
    """Return control totals per batch and currency over the raw stream, counting exact duplicates once."""
    lake = create_scratch_lake(spark, snapshot)
    totals.start_batch_totals(
        _stream(spark, snapshot, RAW, options), lake, options
    ).awaitTermination()
    return lake.read(BATCH_TOTALS)


def stream_micro_batch_runs(
    spark: SparkSession, snapshot: str, options: StreamOptions = DRAIN
) -> DataFrame:
    """Run staging, acceptance and rejection on each raw micro-batch and return the valid and rejected tables."""
    lake = create_scratch_lake(spark, snapshot, STAGED, VALID, REJECTED)
    records.start_micro_batch_runs(
        _stream(spark, snapshot, RAW, options), lake, options
    ).awaitTermination()
    return read_valid_and_rejected(lake)


def _stream(
    spark: SparkSession, snapshot: str, table: Table, options: StreamOptions
) -> DataFrame:
    return read_table_stream(spark, table_path(snapshot, table), table, options)
