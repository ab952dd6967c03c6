"""Reports on trades that pass the acceptance rules but may need manual review."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.amounts import float_ratio
from tradelake.functions.rules import has_matured
from tradelake.operators.hot_keys import first_per_key, join_lookup_table, salted_join
from tradelake.operators.order_statistics import compute_median_notionals
from tradelake.schema import ACCEPTED_CURRENCIES, EXPIRED, TERM_COLUMNS, UNKNOWN
from tradelake.sources.scratch import materialize


def find_suspect_trades(book: DataFrame, today: date) -> DataFrame:
    """Return one row per accepted trade and finding: a defaulted value, or a suspect value that no rule validates."""
    checks = {
        "UNKNOWN_ID": F.col("trade_id") == UNKNOWN,
        "UNKNOWN_COUNTERPARTY": F.col("counterparty") == UNKNOWN,
        "VERSION_NOT_POSITIVE": F.col("version") <= 0,
        "NOTIONAL_NOT_POSITIVE": F.col("notional") <= 0,
        "CURRENCY_NOT_ACCEPTED": ~F.col("currency").isin(*ACCEPTED_CURRENCIES),
        "EXECUTED_AFTER_BATCH": F.col("execution_date") > F.col("etl_date"),
        "EXPIRED_EARLY": (F.col("trade_status") == EXPIRED) & ~has_matured(today),
    }
    labels = [F.when(condition, finding) for finding, condition in checks.items()]
    return (
        book.filter(F.coalesce(*labels).isNotNull())
        .withColumn("finding", F.explode(F.array(*labels)))
        .filter("finding IS NOT NULL")
        .select(
            "trade_id",
            "finding",
            "version",
            "counterparty",
            "notional",
            "currency",
            "etl_date",
        )
    )


def find_duplicate_bookings(book: DataFrame) -> DataFrame:
    """Find trades with identical terms, marking the earliest in each group as the original.

    Hashes of the terms are counted first, so that only the few potential duplicates are grouped.
    """
    trades = book.filter((F.col("counterparty") != UNKNOWN) & (F.col("notional") != 0))
    hashed = trades.select(
        "trade_id",
        *TERM_COLUMNS,
        "etl_date",
        F.xxhash64(*TERM_COLUMNS).alias("terms_hash"),
    )
    dup_hashes = materialize(
        hashed.groupBy("terms_hash").count().filter("count > 1").drop("count")
    )
    candidates = materialize(
        join_lookup_table(
            hashed, dup_hashes, ["terms_hash"], spread_by="trade_id"
        ).drop("terms_hash")
    )
    groups = candidates.groupBy(*TERM_COLUMNS).agg(
        F.count("*").alias("group_size"),
        F.min(F.struct("etl_date", "trade_id"))["trade_id"].alias("original_trade_id"),
    )
    return salted_join(
        candidates, groups.filter("group_size > 1"), TERM_COLUMNS, spread_by="trade_id"
    ).selectExpr(
        "trade_id",
        *TERM_COLUMNS,
        "group_size",
        "original_trade_id",
        "trade_id = original_trade_id AS is_original",
    )


def compute_booking_lags(staged: DataFrame, book: DataFrame) -> DataFrame:
    """Summarize the execution-to-delivery lag of new trades per counterparty. A lag over one day is late.

    Lags are whole days, so exact percentiles can be computed from a small histogram.
    """
    columns = (
        "trade_id",
        "counterparty",
        "etl_date",
        "datediff(etl_date, execution_date) AS lag",
    )
    book_lags = book.filter("version = 1").selectExpr(*columns, "false AS is_staged")
    staged_lags = staged.filter("version = 1").selectExpr(*columns, "true AS is_staged")
    bookings = first_per_key(
        book_lags.union(staged_lags), ["trade_id"], ["etl_date", "is_staged"]
    )
    window = Window.partitionBy("counterparty")
    lag_histogram = bookings.groupBy("counterparty", "lag").count()
    cumulative = lag_histogram.withColumns(
        {
            "up_to_here": F.sum("count").over(window.orderBy("lag")),
            "total": F.sum("count").over(window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("up_to_here") * 100 >= F.col("total") * percent, F.col("lag"))
        )

    return cumulative.groupBy("counterparty").agg(
        F.sum("count").alias("bookings"),
        F.expr("sum(IF(lag > 1, count, 0))").alias("late_bookings"),
        F.expr("sum(lag * count) / sum(count)").alias("mean_lag"),
        percentile(50).alias("median_lag"),
        percentile(95).alias("p95_lag"),
        F.max("lag").alias("max_lag"),
    )


def find_notional_outliers(
    staged: DataFrame, book: DataFrame, factor: int = 20, min_history: int = 5
) -> DataFrame:
    """Find staged notionals over ``factor`` times larger or smaller than their counterparty and currency's median."""
    group_keys = ["counterparty", "currency"]
    baselines = compute_median_notionals(
        book.filter("notional > 0"), group_keys
    ).filter(F.col("group_size") >= min_history)
    notional = F.col("notional")
    median = F.col("median_notional")
    direction = F.when(notional > median * factor, "HIGH").when(
        notional * factor < median, "LOW"
    )
    return (
        join_lookup_table(
            staged.filter("notional > 0"), baselines, group_keys, spread_by="notional"
        )
        .filter(direction.isNotNull())
        .select(
            "trade_id",
            "version",
            *group_keys,
            notional,
            median,
            F.col("group_size").alias("history_trades"),
            direction.alias("direction"),
            float_ratio(notional, median).alias("ratio"),
        )
    )
