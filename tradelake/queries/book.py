"""Named queries on the size, composition and growth of the trade book."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tradelake.models.segments import segment_counterparties
from tradelake.models.volume_forecast import forecast_volumes
from tradelake.queries.snapshot import FIRST_BOOKED_BATCH, TODAY, read_table
from tradelake.reports import estimates, exposure
from tradelake.schema import VALID


def exposure_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate trade counts and notional by currency, counterparty and status, with subtotals."""
    return exposure.compute_exposure_totals(read_table(spark, folder, VALID))


def maturity_ladder(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Aggregate active notional by currency and maturity bucket."""
    return exposure.build_maturity_ladder(read_table(spark, folder, VALID), today)


def outstanding_notional_by_day(
    spark: SparkSession,
    folder: str,
    first: date = FIRST_BOOKED_BATCH,
    last: date = date(2031, 7, 31),
) -> DataFrame:
    """Return outstanding trade counts and notional per day and currency."""
    return exposure.compute_daily_outstanding(
        read_table(spark, folder, VALID), first, last
    )


def largest_active_trades(
    spark: SparkSession, folder: str, today: date = TODAY, count: int = 10
) -> DataFrame:
    """Return the largest active trades per counterparty and currency, with their share of that exposure."""
    return exposure.get_largest_trades(read_table(spark, folder, VALID), today, count)


def approx_notional_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate notional percentiles per currency and status."""
    return estimates.estimate_notional_quantiles(read_table(spark, folder, VALID))


def counterparty_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Segment counterparties into four peer groups by typical trade size and tenor."""
    return segment_counterparties(read_table(spark, folder, VALID))


def daily_volume_forecast(
    spark: SparkSession,
    folder: str,
    first: date = FIRST_BOOKED_BATCH,
    learn_through: date = date(2026, 7, 3),
) -> DataFrame:
    """Forecast executed trade counts per currency four weeks ahead, alongside the actuals."""
    return forecast_volumes(read_table(spark, folder, VALID), first, learn_through)
