"""Parse landing file paths. ``trades_yyyy-MM-dd`` anywhere in a path identifies a batch."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradelake.functions.parsing import read_date

_BATCH_NAME_PATTERN = r"trades_(\d{4}-\d{2}-\d{2})"


def batch_file_name(batch_date: date | str) -> str:
    """Return the name of the main file for a batch date."""
    return f"trades_{batch_date}.csv"


def contains_batch_name(path: Column) -> Column:
    """Check whether the path contains the batch name pattern, without validating the date."""
    return path.rlike(_BATCH_NAME_PATTERN)


def batch_date_of(path: Column) -> Column:
    """Return the date in the path's first batch name, or null if it is missing or invalid."""
    return read_date(F.regexp_extract(path, _BATCH_NAME_PATTERN, 1))


def days_named_in(path: Column) -> Column:
    """Return the distinct valid batch dates in the path. A run picks up the file if any of them matches."""
    date_strings = F.regexp_extract_all(path, F.lit(_BATCH_NAME_PATTERN), 1)
    return F.array_distinct(F.array_compact(F.transform(date_strings, read_date)))


def is_uploadable(path: Column) -> Column:
    """Check whether the path is a ``trades_*.csv`` file at the top level of the landing folder."""
    return ~path.contains("/") & path.startswith("trades_") & path.endswith(".csv")
