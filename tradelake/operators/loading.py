"""Select the delivered files each run loads and parse their lines into raw rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.functions.calendar import explode_covering_run_dates, lookup_run_time
from tradelake.functions.csv_lines import (
    extract_field,
    is_data_line,
    is_well_formed,
    split_fields,
)
from tradelake.functions.file_names import (
    batch_date_of,
    days_named_in,
    contains_batch_name,
)
from tradelake.operators.hot_keys import first_per_key
from tradelake.runs import Run
from tradelake.schema import LOAD_HISTORY, TRADE_FIELDS

ARRIVAL_ORDER = ("arrived_at", "delivery_id")


def days_late() -> Column:
    """Return the calendar days from a file's batch date to its arrival. Regular runs miss files 2 or more days late."""
    return F.datediff(
        F.col("arrived_at").cast("date"), batch_date_of(F.col("file_path"))
    )


def get_first_deliveries(files: DataFrame) -> DataFrame:
    """Return the earliest delivery of each path. Redeliveries are never loaded, regardless of content."""
    return first_per_key(files, ["file_path"], ARRIVAL_ORDER)


def assign_files_to_runs(
    files: DataFrame, runs: Sequence[Run], only_if_arrived: bool = False
) -> DataFrame:
    """Return the files whose path contains a date in a run's window, with the earliest such run as ``run_date``.

    With ``only_if_arrived``, a run only matches files that arrived before its run time. Use this for
    runs executed later than scheduled.
    """
    run_time = lookup_run_time(F.col("run_date"), runs)
    candidates = (
        files.withColumn("named_day", F.explode(days_named_in(F.col("file_path"))))
        .withColumn("run_date", explode_covering_run_dates(F.col("named_day")))
        .filter(
            F.col("arrived_at") < run_time if only_if_arrived else run_time.isNotNull()
        )
    )
    return candidates.groupBy(*files.columns).agg(F.min("run_date").alias("run_date"))


def filter_batch_files(files: DataFrame) -> DataFrame:
    """Return the files whose path contains a batch name, regardless of age, with a null ``run_date``."""
    return files.filter(contains_batch_name(F.col("file_path"))).withColumn(
        "run_date", F.lit(None).cast("date")
    )


def filter_unloaded_files(files: DataFrame, history: DataFrame) -> DataFrame:
    """Return the files whose path is not in the load history."""
    return files.join(history, "file_path", "left_anti")


def raw_rows(lines: DataFrame) -> DataFrame:
    """Parse each well-formed data line into seven untrimmed string fields. Other lines are skipped.

    Missing fields are padded with nulls and extra fields are dropped, so no record is lost before cleaning.
    """
    line = F.col("line_text")
    parsed = lines.filter(is_data_line() & is_well_formed(line)).withColumn(
        "fields", split_fields(line)
    )
    field_cols = {
        name: extract_field(F.col("fields"), position)
        for position, name in enumerate(TRADE_FIELDS)
    }
    return parsed.withColumns(field_cols).drop("fields", "line_text")


def build_load_history(files: DataFrame, raw: DataFrame) -> DataFrame:
    """Build one load history row per opened file, including empty files, from the raw rows that were stored."""
    return (
        files.join(
            raw.groupBy("file_path").agg(F.count("*").alias("rows_loaded")),
            "file_path",
            "left",
        )
        .fillna(0, "rows_loaded")
        .withColumns(
            {
                "rows_parsed": F.col("data_lines"),
                "errors_seen": F.col("data_lines") - F.col("rows_loaded"),
            }
        )
        .select(*LOAD_HISTORY.columns)
        .hint("rebalance")
    )


def build_load_outcomes(
    files: DataFrame, loaded: DataFrame, failed: DataFrame
) -> DataFrame:
    """Label each file LOADED (with compression and row count), FAILED (with the error) or SKIPPED (already loaded)."""
    return (
        files.select("file_path")
        .join(
            loaded.select("file_path", "compression", "rows_loaded"),
            "file_path",
            "left",
        )
        .join(failed.select("file_path", "error_text"), "file_path", "left")
        .selectExpr(
            "file_path",
            "CASE WHEN rows_loaded >= 0 THEN 'LOADED' WHEN error_text IS NULL THEN 'SKIPPED' ELSE 'FAILED' END outcome",
            "compression",
            "coalesce(rows_loaded, 0) AS rows_loaded",
            "error_text",
        )
    )
