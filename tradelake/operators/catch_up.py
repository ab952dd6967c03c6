"""Backfill many consecutive runs in a single pass.

Running each day sequentially would scan the book once per day. Instead, each record is replicated to the
runs whose window contains it (at most two). A trade's version after any run is then a running maximum,
and each table applies last-write-wins per key. The resulting tables are identical to those produced by
executing the runs in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.calendar import (
    explode_covering_run_dates,
    in_arrival_window,
    lookup_run_time,
)
from tradelake.operators.rejection import SALTED_KEY, is_refused, with_existing_version
from tradelake.operators.staging import build_cleaned_columns, deduplicate_versions
from tradelake.runs import Run
from tradelake.schema import STAGED


def explode_by_run(df: DataFrame, runs: Sequence[Run]) -> DataFrame:
    """Replicate each row for every run whose window contains it, adding that run's ``run_date`` and timestamp."""
    return (
        df.filter(in_arrival_window(*runs))
        .withColumn("run_date", explode_covering_run_dates(F.col("etl_date")))
        .filter(F.col("run_date").isin([run.batch_date for run in runs]))
        .withColumn("last_updated_date", lookup_run_time(F.col("run_date"), runs))
    )


def stage_records_by_run(raw: DataFrame, runs: Sequence[Run]) -> DataFrame:
    """Return the records each run stages. A raw row is visible from run ``visible_from`` onwards, or always if null.

    Raw text is parsed once. Only the fallback for an unparseable execution date varies by run.
    """
    exploded = explode_by_run(raw.withColumns(build_cleaned_columns(today=None)), runs)
    visible = exploded.filter(
        F.col("visible_from").isNull() | (F.col("visible_from") <= F.col("run_date"))
    )
    filled = visible.withColumn(
        "execution_date",
        F.coalesce("execution_date", F.col("last_updated_date").cast("date")),
    )
    return deduplicate_versions(filled.select(*STAGED.columns, "run_date"), "run_date")


def get_stored_records_by_run(
    stored: DataFrame, newly_staged: DataFrame, runs: Sequence[Run]
) -> DataFrame:
    """Return the stored rows each run revalidates: those in its window not replaced by it or an earlier run."""
    replacements = newly_staged.selectExpr(
        "trade_id AS new_id", "version AS new_version", "run_date AS replaced_on"
    )
    is_replaced = F.expr(
        "trade_id = new_id AND version = new_version AND run_date >= replaced_on"
    )
    return explode_by_run(stored, runs).join(replacements, is_replaced, "left_anti")


def flag_final_writes(
    newly_staged: DataFrame, stored: DataFrame, book: DataFrame
) -> DataFrame:
    """Validate all runs' records and keep the final writes, flagged ``in_staged``, ``in_book`` and ``in_rejected``."""
    records = newly_staged.withColumn("is_new", F.lit(True)).unionByName(
        stored.withColumn("is_new", F.lit(False))
    )
    version_window = Window.partitionBy(*SALTED_KEY, "version")

    def is_last_write(is_written: Column) -> Column:
        return is_written & (
            F.col("run_date")
            == F.max(F.when(is_written, F.col("run_date"))).over(version_window)
        )

    flags = {
        "in_staged": is_last_write(F.col("is_new")),
        "in_book": is_last_write(
            ~is_refused() & (F.col("version") == F.col("final_version"))
        ),
        "in_rejected": is_last_write(is_refused()),
    }
    return (
        with_existing_version(records, book, by_run=True)
        .withColumns(flags)
        .filter(" OR ".join(flags))
    )
