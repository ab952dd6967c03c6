"""Parse raw text into typed records and deduplicate them by trade version."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.calendar import timestamp_ntz_literal
from tradelake.functions.parsing import read_date, parse_number, trim_or_default
from tradelake.operators.hot_keys import first_per_key
from tradelake.schema import (
    DEFAULT_CURRENCY,
    RECORD_COLUMNS,
    TRADE_FIELDS,
    UNKNOWN,
    VERSION_KEY,
)

# Fields that must be parsed as a number or a date.
TYPED_FIELDS = tuple(
    name for name, data_type in TRADE_FIELDS.items() if data_type != "string"
)
DATE_FIELDS = tuple(
    name for name, data_type in TRADE_FIELDS.items() if data_type == "date"
)

# Deduplication keeps the latest delivery of a version. The other columns only break ties deterministically.
DELIVERY_PRECEDENCE = (
    "etl_date",
    "notional",
    "counterparty",
    "currency",
    "maturity_date",
    "execution_date",
)


def parse_field(name: str) -> Column:
    """Parse a raw number or date field, returning null if it is missing or unparseable."""
    data_type = TRADE_FIELDS[name]
    return (
        read_date(F.col(name))
        if data_type == "date"
        else parse_number(F.col(name), data_type)
    )


def build_cleaned_columns(today: date | Column | None) -> dict[str, Column]:
    """Map each field to its typed value or default. Only maturity date has no default: the reject stage handles it."""

    def parse_or_default(name: str, default: int | date | Column | None) -> Column:
        return F.coalesce(parse_field(name), F.lit(default).cast(TRADE_FIELDS[name]))

    return {
        "trade_id": trim_or_default(F.col("trade_id"), UNKNOWN),
        "version": parse_or_default("version", 0),
        "counterparty": trim_or_default(F.col("counterparty"), UNKNOWN),
        "notional": parse_or_default("notional", 0),
        "currency": trim_or_default(F.col("currency"), DEFAULT_CURRENCY),
        "maturity_date": parse_field("maturity_date"),
        "execution_date": parse_or_default("execution_date", today),
    }


def clean_trades(raw: DataFrame, today: date) -> DataFrame:
    """Convert each raw row to a typed record, without dropping rows or failing on malformed values."""
    return raw.withColumns(build_cleaned_columns(today)).select(*RECORD_COLUMNS)


def clean_batches(raw: DataFrame, today: date) -> DataFrame:
    """Clean the rows that have a batch date. Rows without one fall outside every run's window."""
    return clean_trades(raw.filter(F.col("etl_date").isNotNull()), today)


def latest_first_order() -> list[Column]:
    """Return the sort order that puts the latest delivery of a version first."""
    return [F.desc_nulls_last(name) for name in DELIVERY_PRECEDENCE]


def deduplicate_versions(records: DataFrame, *extra_keys: str) -> DataFrame:
    """Keep the latest record for each combination of trade version and any ``extra_keys`` columns."""
    return first_per_key(records, [*VERSION_KEY, *extra_keys], latest_first_order())


def stage_records(raw: DataFrame, today: date) -> DataFrame:
    """Clean raw rows and keep the latest delivery of every trade version."""
    return deduplicate_versions(clean_batches(raw, today))


def filter_newer_than_stored(
    records: DataFrame, staged: DataFrame, fallback_to_stored: bool = False
) -> DataFrame:
    """Return the records that are new or supersede the staged row for their version.

    With ``fallback_to_stored``, other records are replaced by the staged row, so every version has its latest delivery.
    """

    def precedence(prefix: str = "") -> Column:
        return F.struct(
            *(F.col(prefix + name).alias(name) for name in DELIVERY_PRECEDENCE)
        )

    stored = staged.toDF(*(f"stored_{name}" for name in staged.columns))
    same_version = F.expr("trade_id = stored_trade_id AND version = stored_version")
    if not fallback_to_stored:
        return records.join(
            stored, same_version & (precedence() <= precedence("stored_")), "left_anti"
        )
    # Imported data may contain duplicate rows for a version. They are all kept or all replaced.
    max_precedence = F.max(precedence("stored_")).over(
        Window.partitionBy("stored_trade_id", "stored_version")
    )
    is_not_newer = same_version & (precedence() <= F.col("latest_stored"))
    exprs = (
        f"IF(stored_trade_id IS NULL, {name}, stored_{name}) AS {name}"
        for name in records.columns
    )
    return records.join(
        stored.withColumn("latest_stored", max_precedence), is_not_newer, "left"
    ).selectExpr(*exprs)


def with_last_updated(records: DataFrame, run_time: datetime) -> DataFrame:
    """Set ``last_updated_date`` to the time of the run that writes the records."""
    return records.withColumn("last_updated_date", timestamp_ntz_literal(run_time))
