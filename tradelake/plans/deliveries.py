"""Jobs that upload and archive delivered files and quarantine their bad lines."""

from __future__ import annotations

from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.file_names import is_uploadable
from tradelake.operators.loading import get_first_deliveries
from tradelake.plans.load import log_unreadable_files
from tradelake.reports.deliveries import find_bad_lines
from tradelake.schema import LANDING_FILES, LANDING_LINES, QUARANTINE
from tradelake.sources.lake import Lake
from tradelake.sources.landing import LandingSource, LandingFolder
from tradelake.sources.location import Location
from tradelake.sources.parquet import repartition_for_write
from tradelake.sources.scratch import materialize


def upload_landing_folder(
    spark: SparkSession, landing_folder: str | PathLike, upload_folder: str | PathLike
) -> DataFrame:
    """Upload the trade files of a landing folder byte for byte. See ``upload``."""
    return upload(LandingFolder(spark, landing_folder), Location(spark, upload_folder))


def upload(landing: LandingSource, folder: Location) -> DataFrame:
    """Copy each top-level ``trades_*.csv`` to the folder as one gzip file ``<name>.gz``, unless it already exists.

    Each file is written atomically, so a retry completes an interrupted upload. Returns every delivery with
    its outcome: UPLOADED, SKIPPED if the target already exists, or IGNORED if it is not a trade file.
    """
    files = landing.files()
    candidates = get_first_deliveries(files.filter(is_uploadable(F.col("file_path"))))
    existing = (
        LandingFolder(folder.spark, folder)
        .files()
        .selectExpr("substring_index(stored_path, '/', 1) AS target")
    )
    new_files = materialize(
        candidates.selectExpr("*", "file_path || '.gz' AS target").join(
            existing, "target", "left_anti"
        )
    )
    uploaded = new_files.join(
        landing.compress(new_files, folder), "delivery_id"
    ).selectExpr("delivery_id", "target AS uploaded_name", "lines AS uploaded_lines")
    outcome = (
        F.when(F.col("uploaded_name").isNotNull(), "UPLOADED")
        .when(is_uploadable(F.col("file_path")), "SKIPPED")
        .otherwise("IGNORED")
    )
    return files.join(uploaded, "delivery_id", "left").select(
        "delivery_id",
        "file_path",
        outcome.alias("outcome"),
        "uploaded_name",
        "uploaded_lines",
    )


def archive_deliveries(lake: Lake, landing: LandingSource) -> DataFrame:
    """Append new deliveries and their lines to the archive tables, and return those deliveries.

    A redelivery overwrites the file in a landing folder. The archive retains both for the delivery reports.
    """
    with lake.transaction():
        opened = landing.open(
            landing.files().join(lake.read(LANDING_FILES), "delivery_id", "left_anti")
        )
        log_unreadable_files(opened.files)
        readable = opened.files.filter("error_text IS NULL")
        return lake.add_together(
            {LANDING_FILES: readable, LANDING_LINES: opened.lines}
        )[LANDING_FILES]


def quarantine_lines(lake: Lake) -> DataFrame:
    """Overwrite the quarantine table with the archived lines that senders should fix, and return it."""
    with lake.transaction():
        bad_lines = find_bad_lines(lake.read(LANDING_FILES), lake.read(LANDING_LINES))
        return lake.replace(QUARANTINE, repartition_for_write(bad_lines, QUARANTINE))
