"""Validate trade versions and assign rejection reasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.rules import has_valid_dates, rejection_reason
from tradelake.operators.acceptance import get_book_versions
from tradelake.operators.hot_keys import HotKeys

# ``with_existing_version`` partitions its output by these columns, so windows that include them need no extra shuffle.
SALTED_KEY = ("trade_id", "salt")


def with_existing_version(
    staged: DataFrame,
    book: DataFrame,
    by_run: bool = False,
    book_rows: int | None = None,
    has_buckets: bool = True,
) -> DataFrame:
    """Add ``existing_version``: the trade's version in the book after these records have been through acceptance.

    A version is therefore stale even if its successor is in the same batch, and ``book`` can be a snapshot from
    before or after acceptance. With ``by_run``, records have a ``run_date`` and are compared only against runs
    up to and including their own, and ``final_version`` is the version in the book after all runs.

    The records are shuffled once. Hot trade ids are salted by version, and each salt gets a helper row with a
    null ``version`` that carries the trade's highest valid incoming version. Pass ``book_rows`` if the book's
    approximate size is known, and ``has_buckets`` if its layout is known. Either can save a join and a scan of
    the records, and neither changes the result.
    """
    hot_keys = HotKeys(staged, ["trade_id"])
    records = staged.withColumn("offer", F.when(has_valid_dates(), F.col("version")))
    hot_trades = (
        hot_keys.marked(records)
        .filter("is_hot")
        .groupBy("trade_id", *(["run_date"] if by_run else []))
    )
    max_version_rows = hot_keys.copied(hot_trades.agg(F.max("offer").alias("offer")))
    book_versions = hot_keys.copied(
        get_book_versions(book, staged, hot_keys.row_count, book_rows, has_buckets)
    )

    salted_window = Window.partitionBy(*SALTED_KEY)
    windows = {"existing_version": salted_window}
    if by_run:
        cumulative_window = salted_window.orderBy("run_date")
        unbounded_window = cumulative_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        windows = {
            "existing_version": cumulative_window,
            "final_version": unbounded_window,
        }
    return (
        hot_keys.spread(records, by="version")
        .unionByName(max_version_rows, allowMissingColumns=True)
        .join(book_versions, list(SALTED_KEY), "left")
        .withColumns(
            {
                name: F.greatest(F.max("offer").over(window), "book_version")
                for name, window in windows.items()
            }
        )
        .filter("version IS NOT NULL")
        .drop("offer", "book_version")
    )


def is_refused() -> Column:
    """Return whether a record has invalid dates or a version below ``existing_version``. Otherwise it is accepted."""
    return ~has_valid_dates() | (F.col("version") < F.col("existing_version"))


def refused(records: DataFrame) -> DataFrame:
    """Return the records with invalid dates or a version below ``existing_version``, adding ``rejection_reason``."""
    return records.filter(is_refused()).withColumn(
        "rejection_reason", rejection_reason(F.col("existing_version"))
    )
