"""Helpers for snapshots, the input to the named queries: folders that store each table as ``<name>.parquet``.

Snapshots are read-only. A query that runs a job does a dry run in a scratch lake initialized from the
snapshot. All queries except the record streams also accept the root folder of a lake.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.operators.loading import assign_files_to_runs
from tradelake.runs import Run
from tradelake.schema import (
    LANDING_FILES,
    LANDING_LINES,
    REJECTED,
    TRADE_FIELDS,
    VALID,
    Table,
)
from tradelake.sources.archive import LandingArchive
from tradelake.sources.lake import Lake
from tradelake.sources.landing import LandingFolder
from tradelake.sources.parquet import read_parquet
from tradelake.sources.scratch import create_scratch_folder

# Default dates for the named queries: the run that is due, the first pending batch, and the date range
# of the batches already merged into the book.
DUE_RUN = Run.on_schedule(date(2026, 8, 14))
TODAY = DUE_RUN.today
# Repaired records are resent in the batch that follows the last delivered one.
RESEND_RUN = Run.on_schedule(date(2026, 8, 16))
FIRST_PENDING_BATCH = date(2026, 8, 1)
FIRST_BOOKED_BATCH = date(2024, 8, 1)
LAST_BOOKED_BATCH = date(2026, 7, 31)


def table_path(snapshot: str, table: Table) -> str:
    return f"{snapshot}/{table.name}.parquet"


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read tables from a snapshot, or from a lake at a single consistent point in time."""
    lake = Lake(spark, folder)
    if lake.exists():
        return lake.read_together(*tables)
    return [read_parquet(spark, table, table_path(folder, table)) for table in tables]


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    return read_tables(spark, folder, table)[0]


def read_layers(
    spark: SparkSession, folder: str, *tables: Table
) -> dict[Table, DataFrame]:
    return dict(zip(tables, read_tables(spark, folder, *tables)))


def read_landing_archive(spark: SparkSession, snapshot: str) -> LandingArchive:
    return LandingArchive(*read_tables(spark, snapshot, LANDING_FILES, LANDING_LINES))


def unpack_landing_archive(
    spark: SparkSession, snapshot: str, runs: Sequence[Run] | None = None
) -> LandingFolder:
    """Unpack deliveries, including redeliveries, to a scratch folder, limited to the windows of ``runs`` if given."""
    archive = read_landing_archive(spark, snapshot)
    files = archive.files()
    return archive.unpack(
        files if runs is None else assign_files_to_runs(files, runs),
        create_scratch_folder(spark, "landing"),
    )


def create_scratch_lake(spark: SparkSession, snapshot: str, *tables: Table) -> Lake:
    """Create a scratch lake with zero-copy clones of the given snapshot tables."""
    lake = Lake(spark, create_scratch_folder(spark, "lake"))
    source_lake = Lake(spark, snapshot)
    if source_lake.exists():
        lake.start_from(source_lake, *tables)
        return lake
    with lake.transaction():
        for table in tables:
            lake.adopt(table, table_path(snapshot, table))
    return lake


def read_valid_and_rejected(lake: Lake) -> DataFrame:
    """Union the valid and rejected tables, tagging each row with its ``layer``. A trade version may be in both."""
    book, rejected = lake.read_together(VALID, REJECTED)
    return (
        book.withColumn("layer", F.lit("valid"))
        .unionByName(
            rejected.withColumn("layer", F.lit("rejected")), allowMissingColumns=True
        )
        .select(
            "layer",
            *TRADE_FIELDS,
            "trade_status",
            "etl_date",
            "rejection_reason",
            "last_updated_date",
        )
    )
