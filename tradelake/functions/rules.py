"""Business rules as column expressions over typed trade records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradelake.schema import (
    ACTIVE,
    EXPIRED,
    INVALID_MATURITY_DATE,
    MATURITY_BEFORE_EXECUTION,
    STALE_VERSION,
)


def has_no_maturity() -> Column:
    return F.col("maturity_date").isNull()


def matures_before_execution() -> Column:
    return F.col("maturity_date") < F.col("execution_date")


def has_valid_dates() -> Column:
    """Check whether a record passes both date rules. Maturing on the execution date is allowed."""
    return ~(has_no_maturity() | matures_before_execution())


def has_matured(today: date | Column) -> Column:
    """Check whether the maturity date has passed. A trade is still active on its maturity date."""
    return F.col("maturity_date") < F.lit(today)


def status_on(today: date) -> Column:
    return F.when(has_matured(today), EXPIRED).otherwise(ACTIVE)


def is_due_to_expire(today: date) -> Column:
    """Check whether a trade in the book has matured but is not yet marked as expired."""
    return has_matured(today) & (F.col("trade_status") != EXPIRED)


def is_active_on(today: date) -> Column:
    """Check whether a trade in the book is marked as active and has not matured as of ``today``."""
    return (F.col("trade_status") == ACTIVE) & ~has_matured(today)


def rejection_reason(existing_version: Column) -> Column:
    """Return the code and details of the first rule a record violates, or null if it passes all rules."""

    def format_value(label: str, value: Column) -> Column:
        return F.concat(F.lit(f"{label} ("), value.cast("string"), F.lit(")"))

    early_maturity_reason = F.concat(
        format_value(
            f"{MATURITY_BEFORE_EXECUTION}: maturity_date", F.col("maturity_date")
        ),
        format_value(" < execution_date", F.col("execution_date")),
    )
    stale_version_reason = F.concat(
        format_value(f"{STALE_VERSION}: incoming version", F.col("version")),
        format_value(" < existing version", existing_version),
    )
    return (
        F.when(has_no_maturity(), f"{INVALID_MATURITY_DATE}: NULL or unparseable date")
        .when(matures_before_execution(), early_maturity_reason)
        .when(F.col("version") < existing_version, stale_version_reason)
    )


def reason_code() -> Column:
    """Extract the code from ``rejection_reason``, dropping the details."""
    return F.substring_index("rejection_reason", ":", 1)
