"""Cluster counterparties by typical trade size and term.

Uses k-means, initialized from the four quadrants of small/large size and short/long term. Fixed
initialization keeps the segments and their labels stable across runs, whereas random initialization
depends on partitioning. Each iteration can only improve on the initial quadrants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tradelake.functions.rules import has_valid_dates
from tradelake.sources.scratch import materialize

FEATURES = ("log_size", "log_term")
MAX_ITERATIONS = 20
# Stop when an iteration improves the explained variance ratio by less than this.
TOLERANCE = 1e-3
# Round means to this precision so that cluster assignments do not depend on summation order.
_DECIMAL_PLACES = 10


def build_trading_profiles(book: DataFrame, min_trades: int = 5) -> DataFrame:
    """Compute mean log notional and log days to maturity per counterparty with at least ``min_trades`` valid trades."""
    profiles = (
        book.filter((F.col("notional") > 0) & has_valid_dates())
        .groupBy("counterparty")
        .agg(
            F.count("*").alias("trades"),
            F.avg(F.log("notional")).alias("log_size"),
            F.avg(F.log1p(F.datediff("maturity_date", "execution_date"))).alias(
                "log_term"
            ),
        )
    )
    return profiles.filter(F.col("trades") >= min_trades)


def segment_counterparties(book: DataFrame) -> DataFrame:
    """Return the trading profiles with a ``segment_no`` cluster label from 0 to 3."""
    profiles = materialize(build_trading_profiles(book))
    points = _standardize_features(profiles)
    segment_no = F.expr("2 * int(x > 0) + int(y > 0)")
    explained_ratio = 0.0
    for _ in range(MAX_ITERATIONS):
        centroids = _compute_centroids(points, segment_no)
        if not centroids:
            break
        segment_no = _nearest_centroid(centroids)
        previous_ratio = explained_ratio
        explained_ratio = _explained_variance_ratio(centroids)
        if explained_ratio - previous_ratio < TOLERANCE:
            break
    return points.select(*profiles.columns, segment_no.alias("segment_no"))


def _standardize_features(profiles: DataFrame) -> DataFrame:
    """Add the features' z-scores as ``x`` and ``y``. A constant feature becomes 0."""
    moments = profiles.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    ).first()

    def standardize(name: str, mean: float | None, stddev: float | None) -> Column:
        has_variance = round(stddev or 0, _DECIMAL_PLACES) > 0
        return (
            F.round((F.col(name) - mean) / stddev, _DECIMAL_PLACES)
            if has_variance
            else F.lit(0.0)
        )

    return profiles.withColumns(
        {
            axis: standardize(name, *stats)
            for axis, name, stats in zip("xy", FEATURES, moments)
        }
    )


def _compute_centroids(points: DataFrame, segment_no: Column) -> list[Row]:
    means = (F.round(F.avg(axis), _DECIMAL_PLACES).alias(axis) for axis in "xy")
    return sorted(
        points.groupBy(segment_no.alias("segment_no"))
        .agg(F.count("*").alias("members"), *means)
        .collect()
    )


def _nearest_centroid(centroids: list[Row]) -> Column:
    distances = (
        f"struct(hypot(x - {c.x}D, y - {c.y}D) AS distance, {c.segment_no} AS segment_no)"
        for c in centroids
    )
    return F.expr(f"array_min(array({', '.join(distances)})).segment_no")


def _explained_variance_ratio(centroids: list[Row]) -> float:
    between_sum_of_squares = sum(
        centroid.members * (centroid.x**2 + centroid.y**2) for centroid in centroids
    )
    return between_sum_of_squares / (
        len(FEATURES) * sum(centroid.members for centroid in centroids)
    )
