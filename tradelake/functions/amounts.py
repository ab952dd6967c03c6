"""Exact arithmetic on notionals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradelake.schema import NOTIONAL_TYPE, TOTAL_TYPE


def sum_notional(notional: Column) -> Column:
    """Return the exact sum as a 38-digit decimal, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(notional.cast(TOTAL_TYPE)), F.lit(0).cast(TOTAL_TYPE))


def to_cents(notional: Column) -> Column:
    return (notional * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    return (cents.cast("decimal(20,0)") / 100).cast(NOTIONAL_TYPE)


def float_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, since dividing high-precision decimals would keep only six decimal places."""
    return numerator.cast("double") / denominator.cast("double")
