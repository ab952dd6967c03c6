"""Reconciliation reports for records that are silently dropped between layers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.rules import (
    has_no_maturity,
    has_valid_dates,
    matures_before_execution,
)
from tradelake.operators.hot_keys import HotKeys, salted_join
from tradelake.operators.staging import (
    clean_batches,
    build_cleaned_columns,
    deduplicate_versions,
    stage_records,
)
from tradelake.runs import Run
from tradelake.schema import RECORD_COLUMNS, TERM_COLUMNS, UNKNOWN, VERSION_KEY


def reconcile_batches(raw: DataFrame, book: DataFrame, today: date) -> DataFrame:
    """Count each batch's rows by outcome, validating all batches together. The five outcomes sum to ``raw_rows``.

    Only a trade's highest version with valid dates can be accepted, so its other versions can be classified
    as stale without a join.
    """
    staged = stage_records(raw, today)
    valid_version = F.when(has_valid_dates(), F.col("version"))
    highest_versions = staged.groupBy(F.col("trade_id").alias("offered_id")).agg(
        F.max(valid_version).alias("offered_version"),
        F.max_by("etl_date", valid_version).alias("etl_date"),
    )
    accepted = highest_versions.filter("offered_version IS NOT NULL").join(
        book.select(*VERSION_KEY),
        F.expr("trade_id = offered_id AND version > offered_version"),
        "left_anti",
    )
    date_status = (
        F.when(has_no_maturity(), "undated")
        .when(matures_before_execution(), "early")
        .otherwise("sound")
    )
    labelled = (
        raw.filter("etl_date IS NOT NULL")
        .select("etl_date", F.lit("received").alias("tally"))
        .union(staged.select("etl_date", date_status))
        .union(accepted.select("etl_date", F.lit("accepted")))
    )
    labels = ("received", "undated", "early", "sound", "accepted")
    counts = labelled.groupBy("etl_date").agg(
        *(F.count_if(F.col("tally") == label).alias(label) for label in labels)
    )
    return counts.selectExpr(
        "etl_date",
        "received AS raw_rows",
        "received - undated - early - sound AS duplicate_rows",
        "undated AS invalid_maturity_rows",
        "early AS early_maturity_rows",
        "sound - accepted AS stale_rows",
        "accepted AS accepted_rows",
    )


def find_unprocessed_versions(
    staged: DataFrame, book: DataFrame, rejected: DataFrame, run: Run
) -> DataFrame:
    """Count unprocessed staged versions per batch before the arrival window. No regular run will pick them up.

    A delivery counts as processed only if there is a stored row from the same or a later batch: either a
    rejection of that version or, if its dates are valid, a book row with the same or a higher version.
    """
    before_window = staged.filter(F.col("etl_date") < run.window[0])
    versions = before_window.select(
        *VERSION_KEY, "etl_date", has_valid_dates().alias("is_sound")
    )
    book_versions = book.selectExpr(
        "trade_id", "version AS book_version", "etl_date AS booked_from"
    )
    rejections = rejected.selectExpr(
        "trade_id AS refused_id",
        "version AS refused_version",
        "etl_date AS refused_from",
    )
    matches_rejection = F.expr(
        "trade_id = refused_id AND version = refused_version AND refused_from >= etl_date"
    )
    unprocessed = (
        salted_join(
            versions, book_versions, ["trade_id"], spread_by="version", how="left"
        )
        .filter(
            "(is_sound AND book_version >= version AND booked_from >= etl_date) IS NOT TRUE"
        )
        .join(rejections, matches_rejection, "left_anti")
    )
    return unprocessed.groupBy("etl_date").agg(
        F.count("*").alias("unjudged_versions"),
        F.expr("count_if(is_sound AND book_version IS NULL)").alias(
            "unbooked_versions"
        ),
        F.expr("count_if(is_sound AND book_version <= version)").alias(
            "unapplied_amendments"
        ),
        F.expr("count_if(NOT is_sound OR book_version > version)").alias(
            "unrecorded_rejections"
        ),
    )


def find_conflicting_deliveries(raw: DataFrame, today: date) -> DataFrame:
    """Find trade versions delivered with conflicting terms. ``undecided`` flags a conflict in their latest batch."""
    # Split hot and non-hot rows on the cleaned key alone, so that each row's terms are cleaned only once.
    key_columns = {
        f"cleaned_{name}": build_cleaned_columns(today)[name] for name in VERSION_KEY
    }
    keyed = raw.filter("etl_date IS NOT NULL").withColumns(key_columns)
    flagged = HotKeys(keyed, list(key_columns)).marked(keyed)
    non_hot_conflicts = _ordinary_conflicts(
        clean_batches(flagged.filter("NOT is_hot"), today)
    )
    return non_hot_conflicts.unionByName(
        _aggregate_hot_key_conflicts(clean_batches(flagged.filter("is_hot"), today))
    )


def _ordinary_conflicts(records: DataFrame) -> DataFrame:
    """Find conflicts for non-hot keys with a single shuffle on the version key.

    Most versions are delivered only once, so pre-aggregating would save little.
    """
    terms_window = Window.partitionBy(*VERSION_KEY).orderBy(*TERM_COLUMNS)
    version_window = terms_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    redelivered = records.withColumns(
        {
            "variant_no": F.dense_rank().over(terms_window),
            "deliveries": F.count("*").over(version_window),
            "last_sent": F.max("etl_date").over(version_window),
        }
    ).filter("deliveries > 1")
    latest_variant = F.when(
        F.col("etl_date") == F.col("last_sent"), F.col("variant_no")
    )
    versions = redelivered.groupBy(*VERSION_KEY, "deliveries").agg(
        F.max("variant_no").cast("bigint").alias("variants"),
        F.min("etl_date").alias("first_etl_date"),
        F.max("etl_date").alias("last_etl_date"),
        F.min("notional").alias("min_notional"),
        F.max("notional").alias("max_notional"),
        (F.min(latest_variant) < F.max(latest_variant)).alias("undecided"),
    )
    return versions.filter("variants > 1")


def _aggregate_hot_key_conflicts(records: DataFrame) -> DataFrame:
    """Find conflicts for hot keys, using multi-stage aggregation to avoid skew.

    No task receives all of a version's records, whether they are duplicates or all distinct.
    """
    variants = records.groupBy(*VERSION_KEY, *TERM_COLUMNS).agg(
        F.count("*").alias("copies"),
        F.min("etl_date").alias("first_sent"),
        F.max("etl_date").alias("last_sent"),
    )
    by_last_batch = variants.groupBy(*VERSION_KEY, "last_sent").agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("last_seen_here"),
        F.min("first_sent").alias("first_sent"),
        F.min("notional").alias("least"),
        F.max("notional").alias("greatest"),
    )
    versions = by_last_batch.groupBy(*VERSION_KEY).agg(
        F.sum("copies").alias("deliveries"),
        F.sum("last_seen_here").alias("variants"),
        F.min("first_sent").alias("first_etl_date"),
        F.max("last_sent").alias("last_etl_date"),
        F.min("least").alias("min_notional"),
        F.max("greatest").alias("max_notional"),
        (F.max_by("last_seen_here", "last_sent") > 1).alias("undecided"),
    )
    return versions.filter("variants > 1")


def find_records_without_id(raw: DataFrame, today: date) -> DataFrame:
    """Return the distinct records whose cleaned trade ID is UNKNOWN, flagging those that deduplication keeps."""
    missing_id = clean_batches(raw, today).filter(F.col("trade_id") == UNKNOWN)
    records = missing_id.groupBy(*RECORD_COLUMNS).agg(F.count("*").alias("copies"))
    flagged = records.withColumn("kept", F.lit(False)).union(
        deduplicate_versions(records).withColumn("kept", F.lit(True))
    )
    return (
        flagged.groupBy(*records.columns)
        .agg(F.bool_or("kept").alias("survives"))
        .drop("trade_id")
    )
