"""Column expressions for dates and run times."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.runs import Run, window_days


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal that is independent of the session and system time zones."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def explode_date_range(start_date: date, end_date: date) -> Column:
    """Generate one row per calendar day from ``start_date`` to ``end_date``, inclusive."""
    return F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))


def build_date_spine(
    spark: SparkSession, start_date: date, end_date: date, column_name: str
) -> DataFrame:
    """Return one row per day, so reports can include dates with no activity."""
    return spark.range(1, numPartitions=1).select(
        explode_date_range(start_date, end_date).alias(column_name)
    )


def in_batch_dates(batch_dates: Iterable[date]) -> Column:
    """Check whether ``etl_date`` is in ``batch_dates``. Supports partition pruning on that column."""
    return F.col("etl_date").isin(
        [F.expr(f"DATE'{batch_date}'") for batch_date in batch_dates]
    )


def in_arrival_window(*runs: Run) -> Column:
    return in_batch_dates(window_days(runs))


def explode_covering_run_dates(date_col: Column) -> Column:
    """Generate a row for each of the two batch dates whose arrival window includes the given date."""
    return F.explode(F.array(date_col, F.date_add(date_col, 1)))


def lookup_run_time(run_date: Column, runs: Sequence[Run]) -> Column:
    """Return the run time for a batch date, or null if no run matches that date."""
    entries = ", ".join(
        f"DATE'{run.batch_date}', TIMESTAMP_NTZ'{run.run_time}'" for run in runs
    )
    return F.try_element_at(
        F.expr(f"CAST(map({entries}) AS map<date, timestamp_ntz>)"), run_date
    )
