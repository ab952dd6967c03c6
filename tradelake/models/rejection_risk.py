"""Estimate the probability that a record fails date validation from its counterparty's history.

Invalid dates originate in the sender's systems, so counterparty is the predictive feature. The model is
beta-binomial: each counterparty's failure rate is shrunk towards the overall rate. Shrinkage is stronger
when the counterparty has few records and when the variance between counterparties is low.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.functions.rules import has_valid_dates
from tradelake.operators.hot_keys import join_lookup_table
from tradelake.sources.scratch import materialize

# Minimum and maximum weight of the prior (the overall rate), as a pseudo-count of records.
PRIOR_WEIGHT_BOUNDS = (0.1, 10.0)


@dataclass(frozen=True)
class RiskModel:
    """Fitted beta-binomial model. ``history`` holds the ``records`` and ``faults`` counts per counterparty."""

    history: DataFrame
    overall_rate: float
    prior_records: float

    def score(self, records: DataFrame) -> DataFrame:
        """Add a ``risk`` column. Unseen counterparties default to the overall rate."""
        joined = join_lookup_table(
            records, self.history, ["counterparty"], spread_by="notional", how="left"
        )
        posterior = (F.col("faults") + self.overall_rate * self.prior_records) / (
            F.col("records") + self.prior_records
        )
        return joined.select(
            *records.columns,
            F.coalesce(posterior, F.lit(self.overall_rate)).alias("risk"),
        )


def fit_risk_model(staged: DataFrame) -> RiskModel:
    """Count validation failures per counterparty and estimate the prior weight by the method of moments."""
    counts = staged.groupBy("counterparty").agg(
        F.count("*").alias("records"), F.count_if(_is_faulty()).alias("faults")
    )
    history = materialize(counts)
    # Sum as decimals so that scores do not depend on summation order.
    sum_of_squares_expr = F.sum(
        (F.pow("faults", 2) / F.col("records")).cast("decimal(28,9)")
    )
    totals = history.agg(
        F.count("*"), F.sum("records"), F.sum("faults"), sum_of_squares_expr
    )
    num_counterparties, num_records, num_faults, sum_of_squares = totals.first()
    min_weight, max_weight = PRIOR_WEIGHT_BOUNDS
    if not num_counterparties:
        return RiskModel(history, 0.5, max_weight)

    rate = num_faults / num_records
    sampling_var = rate * (1 - rate)
    between_var = (
        float(sum_of_squares)
        - num_faults * rate
        - (num_counterparties - 1) * sampling_var
    ) / num_records
    prior_records = sampling_var / between_var - 1 if between_var > 0 else max_weight
    return RiskModel(history, rate, min(max(prior_records, min_weight), max_weight))


def score_later_batches(staged: DataFrame, train_end: date) -> DataFrame:
    """Train on batches through ``train_end`` and return each later record's ``risk`` score and ``faulty`` label."""
    model = fit_risk_model(staged.filter(F.col("etl_date") <= train_end))
    scored = model.score(staged.filter(F.col("etl_date") > train_end))
    return scored.select("trade_id", "version", _is_faulty().alias("faulty"), "risk")


def _is_faulty() -> Column:
    return ~has_valid_dates()
