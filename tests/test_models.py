"""Tests that models roughly match or beat simple baselines on holdout data, without data leakage."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, sql, collect_tuples
from tradelake.models.rejection_risk import score_later_batches
from tradelake.models.segments import segment_counterparties
from tradelake.models.volume_forecast import forecast_volumes
from tradelake.queries.book import counterparty_segments, daily_volume_forecast
from tradelake.queries.compliance import rejection_risk_scores
from tradelake.queries.snapshot import FIRST_BOOKED_BATCH, read_table
from tradelake.schema import STAGED, VALID


def area_under_roc(labels, scores):
    labels = np.array(labels)
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def within_cluster_sum_of_squares(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(0)) ** 2).sum()
        for label in set(labels)
    )


def test_risk_auc_is_comparable_to_fault_rate_baseline(spark, sample):
    baseline_sql = """
        WITH rows AS (SELECT *, coalesce(maturity_date < execution_date, true) AS faulty FROM stg_trades),
        past AS (FROM rows WHERE etl_date <= '2026-08-12')
        SELECT trade_id, version, faulty, coalesce(rate, (SELECT avg(faulty::INT) FROM past))
        FROM rows LEFT JOIN (SELECT counterparty, avg(faulty::INT) AS rate FROM past GROUP BY ALL) USING (counterparty)
        WHERE etl_date > '2026-08-12'"""
    *expected_keys, expected_labels, baseline_rates = zip(
        *sorted(sql(sample, baseline_sql).fetchall())
    )
    *keys, labels, scores = zip(
        *sorted(collect_tuples(rejection_risk_scores(spark, sample)))
    )
    assert (keys, labels) == (expected_keys, expected_labels)
    assert 0 <= min(scores) <= max(scores) <= 1
    assert (
        area_under_roc(expected_labels, scores)
        >= area_under_roc(expected_labels, baseline_rates) - 0.03
    )
    assert np.mean(scores) == pytest.approx(np.mean(baseline_rates), abs=0.03)


def test_risk_has_no_label_leakage_and_defaults_to_half_without_history(spark, odd):
    staged_df = read_table(spark, odd, STAGED)
    cutoff_date = date(2026, 8, 12)
    masked_maturity = F.when(F.col("etl_date") <= cutoff_date, F.col("maturity_date"))
    masked_df = staged_df.withColumn("maturity_date", masked_maturity).repartition(5)
    original_scores, masked_scores = (
        collect_tuples(score_later_batches(df, cutoff_date).drop("faulty"))
        for df in (staged_df, masked_df)
    )
    assert sorted(original_scores) == sorted(masked_scores)
    assert set(
        collect_tuples(score_later_batches(staged_df, date(2000, 1, 1)), "risk")
    ) == {(0.5,)}


@pytest.mark.parametrize("snapshot", ["odd", "sample"])
def test_segmentation_is_deterministic_and_no_worse_than_quadrant_baseline(
    request, spark, snapshot
):
    snapshot_path = request.getfixturevalue(snapshot)
    profiles_sql = """
        SELECT counterparty, count(*), avg(ln(notional::DOUBLE)), avg(ln(1 + (maturity_date - execution_date)))
        FROM valid_trades WHERE notional > 0 AND maturity_date >= execution_date GROUP BY ALL HAVING count(*) >= 5"""
    rows = collect_tuples(counterparty_segments(spark, snapshot_path))
    assert_same_rows(
        [row[:4] for row in rows], sql(snapshot_path, profiles_sql).fetchall()
    )

    points = np.array([row[2:4] for row in rows])
    segments = np.array([row[4] for row in rows])
    points = (points - points.mean(0)) / points.std(0)
    assert set(segments) <= {0, 1, 2, 3}
    assert (
        within_cluster_sum_of_squares(points, segments)
        <= within_cluster_sum_of_squares(points, (points > 0) @ [2, 1]) + 1e-9
    )
    assert_same_rows(
        collect_tuples(
            segment_counterparties(
                read_table(spark, snapshot_path, VALID).repartition(7)
            )
        ),
        rows,
    )


def test_segmentation_handles_single_counterparty_and_empty_input(spark, odd, empty):
    single_counterparty_df = read_table(spark, odd, VALID).where(
        "counterparty = 'CP_001'"
    )
    assert collect_tuples(
        segment_counterparties(single_counterparty_df), "segment_no"
    ) == [(0,)]
    assert collect_tuples(counterparty_segments(spark, empty)) == []


def test_forecast_is_comparable_to_weekday_mean_without_lookahead(spark, sample):
    rows = collect_tuples(daily_volume_forecast(spark, sample))
    volumes = sql(
        sample,
        "SELECT currency, execution_date, count(*) FROM valid_trades GROUP BY ALL",
    ).fetchall()
    cutoff_date = date(2026, 7, 3)
    assert len({row[:2] for row in rows}) == len(rows) == 196
    for currency, day, actual, baseline, forecast in rows:
        weekday_volumes = {
            trade_date: count
            for ccy, trade_date, count in volumes
            if ccy == currency and trade_date.weekday() == day.weekday()
        }
        assert actual == weekday_volumes.get(day, 0) and forecast >= 0
        assert (
            baseline
            == sum(
                count
                for trade_date, count in weekday_volumes.items()
                if 0 <= (cutoff_date - trade_date).days < 56
            )
            / 8
        )
    actual, baseline, forecast = np.array([row[2:] for row in rows]).T
    assert abs(forecast - actual).sum() <= 1.2 * abs(baseline - actual).sum() + 20

    train_df = read_table(spark, sample, VALID).where(
        F.col("execution_date") <= cutoff_date
    )
    train_only_forecast = collect_tuples(
        forecast_volumes(train_df, FIRST_BOOKED_BATCH, cutoff_date),
        "currency",
        "forecast_date",
        "forecast_trades",
    )
    assert_same_rows(train_only_forecast, [(*row[:2], row[4]) for row in rows])


def test_forecast_is_zero_for_empty_input(spark, empty):
    assert (
        collect_tuples(daily_volume_forecast(spark, empty), "forecast_trades")
        == [(0.0,)] * 196
    )
