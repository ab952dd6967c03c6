"""Exposure reports on the trade book. There is no FX conversion, so nothing is aggregated across currencies."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.amounts import float_ratio, sum_notional
from tradelake.functions.calendar import explode_date_range
from tradelake.functions.rules import is_active_on
from tradelake.operators.hot_keys import top_n_per_key

# Inclusive upper bounds of the maturity ladder buckets: a week, a month, a quarter, a year and five years.
LADDER_DAYS = (7, 30, 90, 365, 1825)


def compute_exposure_totals(book: DataFrame) -> DataFrame:
    """Roll up trades and notional by currency, counterparty and status (depth 3), with subtotals at depths 2 and 1."""
    levels = ["currency", "counterparty", "trade_status"]
    # Pre-aggregate at the finest grain, since grouping sets would otherwise expand every trade into three rows.
    base_totals = book.groupBy(*levels).agg(
        F.count("*").alias("trades"),
        F.count_if(F.col("version") > 1).alias("amended"),
        sum_notional(F.col("notional")).alias("total"),
        F.max("notional").alias("largest"),
    )
    totals = base_totals.groupingSets([levels[:1], levels[:2], levels], *levels).agg(
        (len(levels) - F.bit_count(F.grouping_id())).alias("depth"),
        F.sum("trades").alias("trades"),
        F.sum("amended").alias("amended_trades"),
        F.sum("total").alias("total_notional"),
        F.max("largest").alias("max_notional"),
    )
    return totals.select(
        "depth", *levels, "trades", "amended_trades", "total_notional", "max_notional"
    )


def build_maturity_ladder(book: DataFrame, today: date) -> DataFrame:
    """Aggregate active notional by currency and time-to-maturity bucket, including empty buckets."""
    days_to_maturity = F.datediff("maturity_date", F.lit(today))
    bucket_no = sum(
        ((days_to_maturity > upper_bound).cast("int") for upper_bound in LADDER_DAYS),
        F.lit(1),
    )
    bucket_totals = (
        book.filter(is_active_on(today))
        .groupBy("currency", bucket_no.alias("filled_no"))
        .agg(
            F.count("*").alias("count"), sum_notional(F.col("notional")).alias("total")
        )
    )
    all_buckets = F.explode(F.sequence(F.lit(1), F.lit(len(LADDER_DAYS) + 1)))
    return (
        bucket_totals.withColumn("bucket_no", all_buckets)
        .groupBy("currency", "bucket_no")
        .agg(
            F.expr("sum(IF(filled_no = bucket_no, count, 0))").alias("trades"),
            sum_notional(F.expr("IF(filled_no = bucket_no, total, NULL)")).alias(
                "total_notional"
            ),
            sum_notional(F.expr("IF(filled_no <= bucket_no, total, NULL)")).alias(
                "cumulative_notional"
            ),
        )
    )


def compute_daily_outstanding(book: DataFrame, first: date, last: date) -> DataFrame:
    """Compute live and maturing trade counts and notional per currency and day from ``first`` to ``last``.

    Each trade emits a start and a maturity event rather than one row per day; running sums give the live totals.
    """
    start = F.greatest("execution_date", F.lit(first))
    maturity = F.col("maturity_date")
    is_ever_live = (start <= maturity) & (start <= F.lit(last))
    # A trade that is never live in the range emits events with a null date, which keep its currency in the report.
    event_dates = F.array(
        F.when(is_ever_live, start),
        F.when(is_ever_live & (maturity <= F.lit(last)), maturity),
    )
    events = (
        book.select(
            "currency", "notional", F.posexplode(event_dates).alias("event_no", "day")
        )
        .groupBy("currency", "day", "event_no")
        .agg(
            F.count("*").alias("count"), sum_notional(F.col("notional")).alias("total")
        )
    )
    date_spine = (
        events.select("currency")
        .distinct()
        .withColumn("day", explode_date_range(first, last))
    )
    is_start_event = F.col("event_no") == 0
    is_maturity_event = F.col("event_no") == 1
    daily_totals = (
        events.filter("day IS NOT NULL")
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("currency", F.col("day").alias("book_date"))
        .agg(
            F.sum(F.when(is_start_event, F.col("count")).otherwise(0)).alias(
                "new_trades"
            ),
            sum_notional(F.when(is_start_event, F.col("total"))).alias("new_notional"),
            F.sum(F.when(is_maturity_event, F.col("count")).otherwise(0)).alias(
                "maturing_trades"
            ),
            sum_notional(F.when(is_maturity_event, F.col("total"))).alias(
                "maturing_notional"
            ),
        )
    )
    window = Window.partitionBy("currency").orderBy("book_date")
    measures = ("trades", "notional")
    net = {
        f"net_{name}": F.col(f"new_{name}")
        - F.lag(f"maturing_{name}", 1, 0).over(window)
        for name in measures
    }
    live = (
        F.sum(f"net_{name}").over(window).alias(f"live_{name}") for name in measures
    )
    return daily_totals.withColumns(net).select(
        "currency", "book_date", *live, "maturing_trades", "maturing_notional"
    )


def get_largest_trades(book: DataFrame, today: date, top_n: int) -> DataFrame:
    """Return the ``top_n`` largest active trades per counterparty and currency, with their share of that exposure."""
    group_cols = ["counterparty", "currency"]
    active = book.filter(is_active_on(today) & (F.col("notional") > 0))
    largest = top_n_per_key(
        active, group_cols, [F.desc("notional"), "trade_id"], top_n, rank="size_rank"
    )
    exposures = active.groupBy(*group_cols).agg(
        sum_notional(F.col("notional")).alias("pair_notional")
    )
    share = float_ratio(F.col("notional"), F.col("pair_notional"))
    return largest.join(exposures, group_cols).select(
        *group_cols,
        "size_rank",
        "trade_id",
        "notional",
        "maturity_date",
        "pair_notional",
        share.alias("pair_share"),
    )
