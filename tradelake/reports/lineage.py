"""Line-level lineage: the outcome of each delivered line in a daily run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions.calendar import in_arrival_window
from tradelake.functions.csv_lines import is_data_line, is_well_formed
from tradelake.functions.file_names import batch_date_of
from tradelake.functions.rules import reason_code, rejection_reason
from tradelake.operators.hot_keys import first_per_key, join_lookup_table
from tradelake.operators.loading import (
    assign_files_to_runs,
    get_first_deliveries,
    raw_rows,
)
from tradelake.operators.rejection import with_existing_version
from tradelake.operators.staging import build_cleaned_columns, latest_first_order
from tradelake.runs import Run
from tradelake.schema import RECORD_COLUMNS, VERSION_KEY
from tradelake.sources.scratch import materialize

_LINE_KEY = ["delivery_id", "line_no"]


def trace_line_outcomes(
    files: DataFrame,
    lines: DataFrame,
    raw: DataFrame,
    staged: DataFrame,
    book: DataFrame,
    run: Run,
) -> DataFrame:
    """Return one row per line, with the first matching outcome in ``fate``.

    NOT_LOADED: the run does not load its file. SKIPPED: a header or blank line. MALFORMED: invalid quoting.
    OUTSIDE_WINDOW: its batch date is outside the arrival window. DUPLICATE: dropped by deduplication in staging.
    REJECTED: see ``reason_code``. Otherwise ACCEPTED: the line is upserted into the book.
    Only lines within the arrival window are shuffled.
    """
    assigned = assign_files_to_runs(get_first_deliveries(files), [run]).selectExpr(
        "delivery_id", "true AS is_taken"
    )
    deliveries = files.join(assigned, "delivery_id", "left").withColumn(
        "etl_date", batch_date_of(F.col("file_path"))
    )
    load_outcome = (
        F.when(F.col("is_taken").isNull(), "NOT_LOADED")
        .when(~is_data_line(), "SKIPPED")
        .when(~is_well_formed(F.col("line_text")), "MALFORMED")
    )
    enriched = join_lookup_table(
        lines, materialize(deliveries), ["delivery_id"], spread_by="line_no", how="left"
    )
    unloaded = enriched.select(
        *_LINE_KEY, "file_path", load_outcome.alias("fate")
    ).filter("fate IS NOT NULL")
    records = raw_rows(enriched.filter("is_taken")).withColumns(
        build_cleaned_columns(run.today)
    )

    record_outcome = F.coalesce(
        "fate", F.when(in_arrival_window(run), "DUPLICATE").otherwise("OUTSIDE_WINDOW")
    )
    return (
        records.join(
            _classify_staged_lines(records, raw, staged, book, run), _LINE_KEY, "left"
        )
        .select(
            *_LINE_KEY,
            "file_path",
            record_outcome.alias("fate"),
            *VERSION_KEY,
            "reason_code",
        )
        .unionByName(unloaded, allowMissingColumns=True)
    )


def _classify_staged_lines(
    records: DataFrame, raw: DataFrame, staged: DataFrame, book: DataFrame, run: Run
) -> DataFrame:
    """Return ``fate`` and ``reason_code`` for the lines that remain after deduplication in staging.

    Stored rows have a null line key, so they take precedence in a tie.
    """
    stored = raw.withColumns(build_cleaned_columns(run.today)).select(*RECORD_COLUMNS)
    candidates = records.select(*RECORD_COLUMNS, *_LINE_KEY).unionByName(
        stored, allowMissingColumns=True
    )
    order = [*latest_first_order(), *map(F.asc_nulls_first, _LINE_KEY)]
    deduplicated = materialize(
        first_per_key(candidates.filter(in_arrival_window(run)), VERSION_KEY, order)
    )
    unchanged = staged.filter(in_arrival_window(run)).join(
        deduplicated, list(VERSION_KEY), "left_anti"
    )
    window_records = deduplicated.unionByName(
        materialize(unchanged.select(*RECORD_COLUMNS)), allowMissingColumns=True
    )
    return (
        with_existing_version(window_records, book)
        .filter("line_no IS NOT NULL")
        .withColumn("rejection_reason", rejection_reason(F.col("existing_version")))
        .withColumn("reason_code", reason_code())
        .selectExpr(
            *_LINE_KEY,
            "IF(reason_code IS NULL, 'ACCEPTED', 'REJECTED') AS fate",
            "reason_code",
        )
    )
