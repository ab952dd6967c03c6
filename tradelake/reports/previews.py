"""Dry-run previews of how upcoming runs would change the book."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.amounts import sum_notional
from tradelake.functions.calendar import build_date_spine, in_arrival_window
from tradelake.functions.rules import has_valid_dates
from tradelake.operators.acceptance import get_highest_valid_versions
from tradelake.operators.catch_up import explode_by_run
from tradelake.operators.rejection import is_refused, with_existing_version
from tradelake.reports.layers import with_total_trades
from tradelake.runs import Run
from tradelake.schema import ACTIVE, EXPIRED, VERSION_KEY

_COMPARED_COLUMNS = ("version", "counterparty", "notional", "currency", "maturity_date")


def build_change_feed(staged: DataFrame, book: DataFrame, run: Run) -> DataFrame:
    """Return the before and after values of each trade that the run inserts, amends, replaces or expires."""
    should_expire = (F.col("old_maturity_date") < run.today) & (
        F.col("old_status") != EXPIRED
    )
    change_type = (
        F.when(~F.col("wins"), "EXPIRE")
        .when(F.col("old_version").isNull(), "INSERT")
        .when(F.col("new_version") > F.col("old_version"), "AMEND")
        .otherwise("REPLACE")
    )
    value_columns = []
    for name in ("version", "notional", "maturity_date"):
        value_columns += [
            f"old_{name}",
            F.expr(f"IF(wins, new_{name}, old_{name}) AS new_{name}"),
        ]
    return (
        _join_stored_and_candidates(staged, book, run)
        .filter(F.col("wins") | should_expire)
        .select(
            "trade_id", change_type.alias("change_type"), *value_columns, "old_status"
        )
        .withColumn(
            "new_status",
            F.when(F.col("new_maturity_date") < run.today, EXPIRED).otherwise(ACTIVE),
        )
    )


def compute_exposure_change(staged: DataFrame, book: DataFrame, run: Run) -> DataFrame:
    """Break down the run's change from opening to closing active notional by counterparty and currency.

    An amendment can change a trade's counterparty or currency, so its old and new values are aggregated separately.
    """

    def build_movement(prefix: str, movement: Column) -> Column:
        fields = (
            F.col(f"{prefix}_{name}").alias(name)
            for name in ("counterparty", "currency", "notional")
        )
        return F.struct(*fields, movement.alias("movement"))

    def sum_movements(*movements: str) -> Column:
        return sum_notional(F.when(F.col("movement").isin(*movements), F.col("amount")))

    outcome = (
        F.when(F.col("wins"), "replaced")
        .when(F.col("old_maturity_date") < run.today, "expired")
        .otherwise("kept")
    )
    opening = F.when(F.col("old_status") == ACTIVE, build_movement("old", outcome))
    added = F.when(
        F.col("wins") & (F.col("new_maturity_date") >= run.today),
        build_movement("new", F.lit("added")),
    )
    return (
        _join_stored_and_candidates(staged, book, run)
        .select(F.inline(F.array(opening, added)))
        .filter("movement IS NOT NULL")
        .groupBy("counterparty", "currency", "movement")
        .agg(sum_notional(F.col("notional")).alias("amount"))
        .groupBy("counterparty", "currency")
        .agg(
            sum_movements("kept", "replaced", "expired").alias("opening_notional"),
            sum_movements("replaced").alias("replaced_notional"),
            sum_movements("expired").alias("expired_notional"),
            sum_movements("added").alias("added_notional"),
            sum_movements("kept", "added").alias("closing_notional"),
        )
    )


def compute_status_trend(
    staged: DataFrame, book: DataFrame, rejected: DataFrame, runs: Sequence[Run]
) -> DataFrame:
    """Return the dashboard counts after each of a series of consecutive, on-schedule runs.

    The book is read once rather than once per run: each count delta is tagged with the date of the run
    that causes it, and the deltas are summed cumulatively.
    """
    start_date = runs[0].batch_date
    end_date = runs[-1].batch_date
    run_rejections = with_existing_version(
        explode_by_run(staged, runs), book, by_run=True
    ).filter(is_refused())
    first_rejections = run_rejections.groupBy(*VERSION_KEY).agg(
        F.min("run_date").alias("run_date")
    )
    new_rejections = first_rejections.join(
        rejected, list(VERSION_KEY), "left_anti"
    ).select("run_date")
    all_rejections = new_rejections.union(rejected.select(F.lit(start_date)))
    deltas = (
        _compute_status_deltas(staged, book, runs)
        .unionByName(
            all_rejections.selectExpr("run_date", "1L AS rejected"),
            allowMissingColumns=True,
        )
        .unionByName(
            build_date_spine(book.sparkSession, start_date, start_date, "run_date"),
            allowMissingColumns=True,
        )
    )
    count_columns = ("active", "expired", "rejected")
    deltas_by_run = deltas.groupBy("run_date").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    return with_total_trades(
        deltas_by_run.withColumn(
            "batch_date", F.explode(F.sequence("run_date", F.lit(end_date)))
        )
        .groupBy("batch_date")
        .agg(
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(f"{name}_trades")
                for name in count_columns
            )
        )
    )


def _join_stored_and_candidates(
    staged: DataFrame, book: DataFrame, run: Run
) -> DataFrame:
    """Full outer join each trade's stored row (``old_*``) to its highest valid candidate version (``new_*``).

    ``wins`` is true if the candidate would be upserted into the book.
    """
    highest_versions = get_highest_valid_versions(staged.filter(in_arrival_window(run)))
    stored = book.selectExpr(
        "trade_id",
        *(f"{name} AS old_{name}" for name in _COMPARED_COLUMNS),
        "trade_status AS old_status",
    )
    candidates = highest_versions.selectExpr(
        "trade_id", *(f"{name} AS new_{name}" for name in _COMPARED_COLUMNS)
    )
    should_upsert = F.expr(
        "new_version IS NOT NULL AND (old_version IS NULL OR new_version >= old_version)"
    )
    return stored.join(candidates, "trade_id", "full").withColumn("wins", should_upsert)


def _compute_status_deltas(
    staged: DataFrame, book: DataFrame, runs: Sequence[Run]
) -> DataFrame:
    """Return the changes to the ``active`` and ``expired`` counts by ``run_date``."""
    start_date = runs[0].batch_date
    end_date = runs[-1].batch_date
    # A record that is not accepted by the first run to validate it is not accepted by the second either.
    candidates = (
        staged.filter(in_arrival_window(*runs) & has_valid_dates())
        .groupBy("trade_id", F.greatest("etl_date", F.lit(start_date)).alias("enters"))
        .agg(
            F.max("version").alias("version"),
            F.max_by("maturity_date", "version").alias("maturity_date"),
        )
        .withColumn("trade_status", F.lit(ACTIVE))
    )
    stored = book.select("trade_id", "version", "maturity_date", "trade_status")
    trade_window = Window.partitionBy("trade_id").orderBy(F.asc_nulls_first("enters"))
    end_exclusive = F.date_add(F.lit(end_date), 1)
    # The run for a batch date expires trades that mature on or before that date.
    validity_periods = (
        candidates.unionByName(stored, allowMissingColumns=True)
        .withColumn("highest_yet", F.max("version").over(trade_window))
        .filter("version = highest_yet")
        .withColumn(
            "leaves", F.coalesce(F.lead("enters").over(trade_window), end_exclusive)
        )
        .withColumn("enters", F.coalesce("enters", F.lit(start_date)))
        .withColumn("expires", F.least(F.greatest("maturity_date", "enters"), "leaves"))
        .groupBy("trade_status", "enters", "expires", "leaves")
        .count()
    )
    period_counts = validity_periods.selectExpr(
        "*",
        f"IF(trade_status = '{ACTIVE}', count, 0) AS live",
        f"IF(trade_status = '{EXPIRED}', count, 0) AS ended",
    )
    return period_counts.selectExpr(
        """stack(3, enters, live, ended, expires, -live, count - ended, leaves, 0L, -count)
           AS (run_date, active, expired)"""
    ).filter(F.col("run_date") < end_exclusive)
