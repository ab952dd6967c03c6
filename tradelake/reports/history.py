"""Trade history reports: versions, amendments, sequence gaps and point-in-time views of the book."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.rules import has_valid_dates
from tradelake.operators.acceptance import get_highest_valid_versions
from tradelake.operators.hot_keys import HotKeys, first_per_key
from tradelake.operators.sequences import (
    number_by_arrival,
    with_prior_max_versions,
    with_previous_version,
)
from tradelake.schema import RECORD_COLUMNS, STAGED, TERM_COLUMNS, TRADE_FIELDS, VALID

# Layer order for audit trail entries with the same version and batch date.
AUDIT_TRAIL_LAYERS = ("staged", "rejected", "valid")


def get_live_trades_as_of(
    staged: DataFrame, book: DataFrame, as_of_date: date
) -> DataFrame:
    """Return the trades that were live on ``as_of_date``, each at the highest valid version delivered by then."""
    delivered = _union_staged_and_book(staged, book).filter(
        F.col("etl_date") <= as_of_date
    )
    was_live = F.lit(as_of_date).between(
        F.col("execution_date"), F.col("maturity_date")
    )
    source_table = F.when(F.col("is_staged"), STAGED.name).otherwise(VALID.name)
    live_trades = get_highest_valid_versions(delivered, _staged_first_order()).filter(
        was_live
    )
    return live_trades.select(*RECORD_COLUMNS, source_table.alias("source_table"))


def build_version_history(staged: DataFrame, book: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of trade versions, each effective for batch dates in ``[valid_from, valid_to)``.

    Hot trade IDs are first deduplicated to one record per batch to keep their window partitions small.
    """
    records = _union_staged_and_book(staged.filter(has_valid_dates()), book)
    flagged = HotKeys(records, ["trade_id"]).marked(records)
    priority_order = [F.desc("version"), _staged_first_order()]
    deduplicated_hot = first_per_key(
        flagged.filter("is_hot"), ["trade_id", "etl_date"], priority_order
    )
    candidates = flagged.filter("NOT is_hot").union(deduplicated_hot)

    trade_window = Window.partitionBy("trade_id").orderBy("etl_date", *priority_order)
    is_first_in_batch = (
        ~F.lag("etl_date").over(trade_window).eqNullSafe(F.col("etl_date"))
    )
    return (
        candidates.withColumn(
            "takes_effect",
            is_first_in_batch
            & (F.col("version") == F.max("version").over(trade_window)),
        )
        .filter("takes_effect")
        .withColumn("valid_to", F.lead("etl_date").over(trade_window))
        .selectExpr(
            *TRADE_FIELDS,
            "etl_date AS valid_from",
            "valid_to",
            "valid_to IS NULL AS is_current",
        )
    )


def build_audit_trail(
    staged: DataFrame, book: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Combine each trade's staged, rejected and valid records into a numbered audit trail."""
    audit_cols = ("version", "counterparty", "notional", "currency", "etl_date")

    def build_entries(df: DataFrame, layer: str, detail: Column) -> DataFrame:
        layer_no = F.lit(AUDIT_TRAIL_LAYERS.index(layer))
        return df.select(
            "trade_id", layer_no.alias("layer_no"), *audit_cols, detail.alias("detail")
        )

    audit_trail = (
        build_entries(staged, "staged", F.lit(None).cast("string"))
        .union(build_entries(rejected, "rejected", F.col("rejection_reason")))
        .union(build_entries(book, "valid", F.col("trade_status")))
    )
    return number_by_arrival(audit_trail, tie_break=F.col("layer_no")).select(
        "trade_id",
        "entry_no",
        "entry_count",
        F.get(F.lit(list(AUDIT_TRAIL_LAYERS)), "layer_no").alias("layer"),
        *audit_cols,
        "detail",
        F.datediff("etl_date", "previous_date").alias("days_since_previous"),
    )


def find_field_changes(staged: DataFrame, book: DataFrame) -> DataFrame:
    """Return the old and new values, as strings, of each field that changed between consecutive trade versions."""
    versions = with_previous_version(
        _union_staged_and_book(staged, book).drop("etl_date"),
        TERM_COLUMNS,
        _staged_first_order(),
    )

    def diff_field(name: str) -> Column:
        old, new = F.col(f"previous.{name}"), F.col(name)
        value_cols = (
            old.cast("string").alias("old_value"),
            new.cast("string").alias("new_value"),
        )
        return F.when(
            ~old.eqNullSafe(new), F.struct(F.lit(name).alias("field_name"), *value_cols)
        )

    return (
        versions.filter("previous IS NOT NULL")
        .withColumn("change", F.explode(F.array(*map(diff_field, TERM_COLUMNS))))
        .filter("change IS NOT NULL")
        .select(
            "trade_id",
            "version",
            F.col("previous.version").alias("previous_version"),
            "change.*",
        )
    )


def find_sequence_errors(staged: DataFrame, book: DataFrame) -> DataFrame:
    """Find staged versions that follow a sequence gap or arrived out of order, suggesting lost or delayed messages."""
    versions = (
        _union_staged_and_book(staged, book)
        .filter("version >= 1")
        .select("trade_id", "version", "etl_date", "is_staged")
    )
    return (
        with_prior_max_versions(versions)
        .filter("is_staged")
        .selectExpr(
            "trade_id",
            "version",
            "etl_date",
            "previous_version",
            "coalesce(bigint(version - previous_version - 1), 0) AS missing_versions",
            "IF(earlier_version > version, earlier_version, NULL) AS overtaken_by",
        )
        .filter("missing_versions > 0 OR overtaken_by IS NOT NULL")
    )


def _union_staged_and_book(staged: DataFrame, book: DataFrame) -> DataFrame:
    return staged.selectExpr(*RECORD_COLUMNS, "true AS is_staged").union(
        book.selectExpr(*RECORD_COLUMNS, "false")
    )


def _staged_first_order() -> Column:
    """Break version ties in favor of the staged record, since it would overwrite the one in the book."""
    return F.desc("is_staged")
