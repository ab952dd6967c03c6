"""Data quality reports on raw field values and the changes that cleaning silently makes to them."""

from __future__ import annotations

import string
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.functions.parsing import (
    to_character_mask,
    detect_extra_date_format,
    is_blank,
    parse_extra_format_date,
)
from tradelake.operators.hot_keys import first_per_key, salted_join
from tradelake.operators.staging import (
    DATE_FIELDS,
    TYPED_FIELDS,
    build_cleaned_columns,
    latest_first_order,
    parse_field,
)
from tradelake.runs import Run
from tradelake.schema import TRADE_FIELDS, VERSION_KEY
from tradelake.sources.scratch import materialize

# Whitespace that may appear in an ID: space, tab, carriage return, line feed and no-break space.
ID_WHITE_SPACE = " \t\r\n\N{NO-BREAK SPACE}"


def profile_columns(raw: DataFrame) -> DataFrame:
    """Profile each of the seven trade fields: missing values, padding, cardinality, maximum length and mode."""
    values = raw.select(F.posexplode(F.array(*TRADE_FIELDS)).alias("field_no", "value"))
    # Add a zero-count row per field so that every field is profiled even when the table is empty.
    placeholders = raw.sparkSession.range(
        len(TRADE_FIELDS), numPartitions=1
    ).selectExpr("int(id)", "NULL", "0L")
    frequencies = values.groupBy("field_no", "value").count().union(placeholders)
    value, count = F.col("value"), F.col("count")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, count).otherwise(0))

    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-count).alias("negated_count"), value))
    )
    profile = frequencies.groupBy("field_no").agg(
        F.sum(count).alias("row_count"),
        count_rows_where(value.isNull()).alias("null_count"),
        count_rows_where(F.trim(value) == "").alias("blank_count"),
        count_rows_where((F.trim(value) != "") & (F.trim(value) != value)).alias(
            "padded_count"
        ),
        F.count(value).alias("distinct_count"),
        F.max(F.length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        F.coalesce(-most_frequent["negated_count"], F.lit(0)).alias("top_count"),
    )
    return profile.select(
        F.get(F.lit(list(TRADE_FIELDS)), "field_no").alias("column_name"),
        *profile.columns[1:],
    )


def count_defaulted_fields(raw: DataFrame) -> DataFrame:
    """Count the values that cleaning replaces with a default or null, per batch and field."""
    counts = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(is_blank(F.col(name))).alias("missing_count"),
            F.count_if(
                _is_unparseable(name) if name in TYPED_FIELDS else F.lit(False)
            ).alias("unreadable_count"),
        )
        for name in TRADE_FIELDS
    )
    return (
        raw.groupBy("etl_date")
        .agg(F.array(*counts).alias("fields"))
        .select("etl_date", F.inline("fields"))
        .withColumn(
            "defaulted_share", F.expr("(missing_count + unreadable_count) / row_count")
        )
    )


def summarize_unparseable_patterns(raw: DataFrame) -> DataFrame:
    """Group unparseable numbers and dates by character mask to show the formats used upstream."""
    return (
        _count_unparseable_values(raw, TYPED_FIELDS)
        .groupBy("column_name", to_character_mask(F.col("raw_text")).alias("shape"))
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("*").alias("distinct_values"),
            F.min("raw_text").alias("example"),
        )
    )


def recover_dates(raw: DataFrame) -> DataFrame:
    """Return each date string that cleaning cannot parse, with its parsed date if it matches an extra format."""
    parsed_date = parse_extra_format_date(F.col("raw_text"))
    date_format = F.when(
        parsed_date.isNotNull(), detect_extra_date_format(F.col("raw_text"))
    )
    return _count_unparseable_values(raw, DATE_FIELDS).withColumns(
        {"layout": date_format, "recovered_date": parsed_date}
    )


def repair_dates(raw: DataFrame, run: Run) -> DataFrame:
    """Return raw rows with a date in an extra format, normalized to yyyy-MM-dd and assigned to the run's batch.

    A repaired row becomes the latest delivery and takes precedence in staging. To avoid overwriting a later
    correction, only the row that deduplication currently keeps for each version is repaired. Ties prefer a row
    that needs no repair.
    """
    recovered = {
        name: parse_extra_format_date(F.trim(name)).cast("string")
        for name in DATE_FIELDS
    }
    repaired_row = F.struct(
        *(
            F.coalesce(recovered.get(name, F.lit(None)), name).alias(name)
            for name in TRADE_FIELDS
        )
    )
    candidates = raw.withColumn(
        "repair", F.when(F.coalesce(*recovered.values()).isNotNull(), repaired_row)
    )
    order = [*latest_first_order(), F.asc_nulls_first("repair")]
    deduplicated = first_per_key(
        candidates.withColumns(build_cleaned_columns(run.today)), VERSION_KEY, order
    )
    return deduplicated.filter("repair IS NOT NULL").select(
        "repair.*", F.lit(run.batch_date).alias("etl_date")
    )


def find_clock_dependent_records(raw: DataFrame, today: date) -> DataFrame:
    """Find records whose execution date defaults to ``today``, so their validity depends on when they are staged."""
    cleaned = build_cleaned_columns(today)
    missing_execution_date = raw.filter(
        F.col("etl_date").isNotNull() & parse_field("execution_date").isNull()
    )
    records = missing_execution_date.select(
        cleaned["trade_id"].alias("trade_id"),
        cleaned["version"].alias("version"),
        "etl_date",
        cleaned["maturity_date"].alias("maturity_date"),
        F.col("execution_date").alias("execution_text"),
    )
    valid_at_batch = F.col("maturity_date") >= F.col("etl_date")
    valid_today = F.col("maturity_date") >= F.lit(today)
    return records.filter("maturity_date IS NOT NULL").withColumns(
        {
            "valid_on_batch_date": valid_at_batch,
            "valid_today": valid_today,
            "flips": valid_at_batch != valid_today,
            "drift_days": F.datediff(F.lit(today), "etl_date"),
        }
    )


def find_id_variants(raw: DataFrame, book: DataFrame) -> DataFrame:
    """Find trade ID variants that differ only in case or in whitespace that cleaning preserves.

    Each group of variants has at least one non-canonical ID, so the search starts from that small set.
    """
    canonical_id = F.translate(
        "trade_id", string.ascii_lowercase + ID_WHITE_SPACE, string.ascii_uppercase
    )
    raw_ids = raw.selectExpr("trim(trade_id) AS trade_id", "false AS in_book")
    all_ids = raw_ids.union(book.selectExpr("trade_id", "true"))
    id_stats = all_ids.groupBy("trade_id").agg(
        F.count_if(~F.col("in_book")).alias("raw_rows"),
        F.bool_or("in_book").alias("in_book"),
    )
    non_canonical = id_stats.filter(
        F.col("trade_id").rlike(f"[a-z{ID_WHITE_SPACE}]") & (canonical_id != "")
    )
    canonical = id_stats.join(
        non_canonical.select(canonical_id.alias("trade_id")).distinct(), "trade_id"
    )
    variants = materialize(
        non_canonical.unionByName(canonical).withColumn("normal_id", canonical_id)
    )
    split_trades = (
        variants.groupBy("normal_id")
        .agg(F.count("*").alias("spelling_count"))
        .filter("spelling_count > 1")
    )
    return salted_join(
        variants, split_trades, ["normal_id"], spread_by="trade_id"
    ).select("trade_id", "normal_id", "spelling_count", "raw_rows", "in_book")


def _is_unparseable(name: str) -> Column:
    return parse_field(name).isNull() & ~is_blank(F.col(name))


def _count_unparseable_values(raw: DataFrame, fields: Sequence[str]) -> DataFrame:
    unparseable = raw.select(
        *(F.when(_is_unparseable(name), F.trim(name)).alias(name) for name in fields)
    )
    unpivoted = unparseable.unpivot([], list(fields), "column_name", "raw_text").filter(
        "raw_text IS NOT NULL"
    )
    return unpivoted.groupBy("column_name", "raw_text").agg(
        F.count("*").alias("row_count")
    )
