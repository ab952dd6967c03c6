"""Named queries for rejected trade versions and accepted trades that need review."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tradelake.models.rejection_risk import score_later_batches
from tradelake.queries.snapshot import TODAY, read_table, read_tables
from tradelake.reports import compliance, review
from tradelake.schema import REJECTED, STAGED, VALID


def rejection_reason_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count rejected versions and trades by month and rejection reason."""
    return compliance.summarize_monthly_rejections(read_table(spark, folder, REJECTED))


def rejection_resolution(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Classify each rejection as corrected, superseded or still open."""
    return compliance.get_rejection_resolutions(
        *read_tables(spark, folder, REJECTED, VALID), today
    )


def counterparty_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank counterparties by their date validation failure rate."""
    return compliance.build_counterparty_scorecard(
        *read_tables(spark, folder, VALID, REJECTED)
    )


def audit_sample(
    spark: SparkSession, folder: str, seed: str = "audit-2026", per_stratum: int = 50
) -> DataFrame:
    """Return a reproducible audit sample of rejections, stratified by reason and currency."""
    return compliance.stratified_sample(
        read_table(spark, folder, REJECTED), seed, per_stratum
    )


def suspect_valid_trades(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Find accepted trades with defaulted fields or anomalies that validation does not cover."""
    return review.find_suspect_trades(read_table(spark, folder, VALID), today)


def duplicate_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Find accepted trades with identical terms but different trade IDs."""
    return review.find_duplicate_bookings(read_table(spark, folder, VALID))


def late_booking_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the execution-to-delivery lag of new trades by counterparty."""
    return review.compute_booking_lags(*read_tables(spark, folder, STAGED, VALID))


def notional_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find staged records whose notional is far from the median for their counterparty and currency."""
    return review.find_notional_outliers(*read_tables(spark, folder, STAGED, VALID))


def rejection_risk_scores(
    spark: SparkSession, folder: str, learn_through: date = date(2026, 8, 12)
) -> DataFrame:
    """Predict the probability that each staged record after the training cutoff fails date validation."""
    return score_later_batches(read_table(spark, folder, STAGED), learn_through)
