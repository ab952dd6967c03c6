"""Forecast executed trades per day and currency, for capacity planning of the daily run.

Volume has weekly seasonality and a slow trend, so the forecast is recent level * weekday share * trend.
Seasonality and trend are pooled across currencies, because a low-volume currency has too few trades
to estimate them. The model is averaged with a same-weekday mean baseline, which limits the error for
currencies with their own seasonality.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.calendar import build_date_spine
from tradelake.schema import ACCEPTED_CURRENCIES
from tradelake.sources.scratch import materialize

RECENT_WEEKS = 8
# Seasonality is estimated from all weeks, with weights that decay exponentially at this half-life.
HALF_LIFE_WEEKS = 26
# The trend is the median growth between weeks this far apart, which makes it robust to spikes and outages.
TREND_WEEKS = 13


def compute_daily_volumes(
    book: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count the ``trades`` executed per ``day`` and accepted currency, filling gaps with zero."""
    executed = book.selectExpr(
        "execution_date AS day", "currency", "1L AS trades"
    ).filter(
        F.col("day").between(start_date, end_date)
        & F.col("currency").isin(*ACCEPTED_CURRENCIES)
    )
    all_currencies = F.explode(F.lit(list(ACCEPTED_CURRENCIES)))
    zeros = build_date_spine(book.sparkSession, start_date, end_date, "day").select(
        "day", all_currencies, F.lit(0)
    )
    return (
        executed.union(zeros)
        .groupBy("currency", "day")
        .agg(F.sum("trades").alias("trades"))
    )


def forecast_volumes(
    book: DataFrame, train_start: date, train_end: date, days_ahead: int = 28
) -> DataFrame:
    """Train on ``train_start`` through ``train_end`` and return the forecast alongside the baseline and actuals."""
    volumes = materialize(
        compute_daily_volumes(book, train_start, train_end + timedelta(days=days_ahead))
    ).withColumns(
        {
            "weekday": F.dayofweek("day"),
            "weeks_ago": F.floor(F.datediff(F.lit(train_end), "day") / 7),
        }
    )
    history = volumes.filter("weeks_ago >= 0")
    recent = history.filter(F.col("weeks_ago") < RECENT_WEEKS)
    baselines = recent.groupBy("currency", "weekday").agg(
        F.avg("trades").alias("baseline_trades")
    )
    weight = F.pow(F.lit(0.5), F.col("weeks_ago") / HALF_LIFE_WEEKS)
    seasonality = history.groupBy("weekday").agg(
        (F.sum(weight * F.col("trades")) / F.sum(weight)).alias("weekday_trades")
    )

    currency_window = Window.partitionBy("currency")
    weekday_share = F.try_divide(
        "weekday_trades", F.sum("weekday_trades").over(currency_window)
    )
    smoothed = F.coalesce(
        F.sum("baseline_trades").over(currency_window) * weekday_share, F.lit(0.0)
    )
    levels = baselines.join(seasonality, "weekday").withColumn(
        "level", (smoothed + F.col("baseline_trades")) / 2
    )

    weeks_since_baseline = (RECENT_WEEKS - 1) / 2 - F.col("weeks_ago")
    forecast = F.col("level") * F.pow(
        F.lit(_estimate_weekly_growth(history)), weeks_since_baseline
    )
    return (
        volumes.filter("weeks_ago < 0")
        .join(levels, ["currency", "weekday"], "left")
        .fillna(0.0, ["baseline_trades", "level"])
        .select(
            "currency",
            F.col("day").alias("forecast_date"),
            F.col("trades").alias("actual_trades"),
            "baseline_trades",
            forecast.alias("forecast_trades"),
        )
    )


def _estimate_weekly_growth(history: DataFrame) -> float:
    weekly_totals = history.groupBy("weeks_ago").agg(F.sum("trades").alias("trades"))
    trend_window = Window.partitionBy(F.col("weeks_ago") % TREND_WEEKS).orderBy(
        "weeks_ago"
    )
    growth_ratios = weekly_totals.select(
        F.try_divide("trades", F.lead("trades").over(trend_window)).alias("growth")
    )
    (median_growth,) = (
        growth_ratios.filter("growth > 0").agg(F.median("growth")).first()
    )
    return (median_growth or 1.0) ** (1 / TREND_WEEKS)
