"""Maintain the book, which holds each trade's highest version with valid dates. Trades are active until maturity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.functions.rules import is_due_to_expire, has_valid_dates, status_on
from tradelake.operators.hot_keys import first_per_key
from tradelake.operators.upsert import prefilter_by_batch_trades
from tradelake.schema import EXPIRED, VALID


def get_highest_valid_versions(staged: DataFrame, *tie_breakers: Column) -> DataFrame:
    """Return each trade's highest valid version. Dates are checked first, so an invalid one cannot mask a lower one."""
    return first_per_key(
        staged.filter(has_valid_dates()),
        ["trade_id"],
        [F.desc("version"), *tie_breakers],
    )


def select_accepted_records(
    staged: DataFrame, book: DataFrame, *tie_breakers: Column, rows: int | None = None
) -> DataFrame:
    """Return the records accepted into the book. An equal version replaces the stored one; a lower one does not.

    Pass the row count of ``staged`` as ``rows`` if it is already known.
    """
    rows = staged.count() if rows is None else rows
    book_versions = get_book_versions(book, staged, rows).withColumnRenamed(
        "trade_id", "held_id"
    )
    is_stale = F.expr("trade_id = held_id AND version < book_version")
    return get_highest_valid_versions(staged, *tie_breakers).join(
        book_versions, is_stale, "left_anti"
    )


def get_book_versions(
    book: DataFrame,
    batch: DataFrame,
    batch_rows: int,
    book_rows: int | None = None,
    has_buckets: bool = True,
) -> DataFrame:
    """Return ``trade_id`` and ``book_version`` for the batch's trades. The result may include other trades."""
    prefiltered = prefilter_by_batch_trades(
        book, batch, batch_rows, book_rows, has_buckets
    )
    return prefiltered.select("trade_id", F.col("version").alias("book_version"))


def get_newly_expired_trades(book: DataFrame, today: date) -> DataFrame:
    """Return the stored rows that expire today, marked as expired. Expiry is irreversible and keeps the timestamp.

    Every file of the book contributes a few rows, so the result is rebalanced to avoid writing many small files.
    """
    return (
        book.filter(is_due_to_expire(today))
        .withColumn("trade_status", F.lit(EXPIRED))
        .hint("rebalance")
    )


def build_book_changes(
    accepted: DataFrame, incoming: DataFrame, book: DataFrame, today: date
) -> DataFrame:
    """Build the rows to upsert into the book: the ``accepted`` subset of ``incoming``, plus other expiring trades."""
    valid_by_trade = incoming.filter(has_valid_dates()).groupBy(
        F.col("trade_id").alias("offered_id")
    )
    is_replaced = F.expr("trade_id = offered_id AND version <= offered_version")
    max_versions = valid_by_trade.agg(F.max("version").alias("offered_version"))
    expired = get_newly_expired_trades(book, today).join(
        max_versions, is_replaced, "left_anti"
    )
    return (
        accepted.withColumn("trade_status", status_on(today))
        .selectExpr(*VALID.columns)
        .unionByName(expired)
    )
