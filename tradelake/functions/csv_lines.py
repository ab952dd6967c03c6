"""Parse and validate landing file lines: a header followed by one RFC 4180 record per line.

Spark's CSV reader silently repairs malformed quoting, so a truncated line would load as an incorrect record.
Lines are instead read as text and validated here, which also lets the load step count and quarantine them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradelake.schema import TRADE_FIELDS

HEADER_FIELDS = [name.upper() for name in TRADE_FIELDS]
HEADER_LINE = ",".join(HEADER_FIELDS)
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Field values that are parsed as null.
NULL_MARKERS = ["", "\\N"]

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"\r\n]++|"")*+"|[^",\r\n]*+)'


def is_data_line() -> Column:
    """Check that a line is neither the header nor blank, using ``line_no`` and ``line_text``."""
    return (F.col("line_no") != 1) & (F.trim("line_text") != "")


def is_well_formed(line: Column) -> Column:
    """Check that a line has no line breaks and that quotes only enclose whole fields or are doubled inside them."""
    is_plain = ~(line.contains('"') | line.contains("\r") | line.contains("\n"))
    return is_plain | line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")


def split_fields(line: Column) -> Column:
    """Split a well-formed line into fields, preserving their quotes."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ","))


def extract_field(fields: Column, index: int) -> Column:
    """Return the unquoted field at a zero-based index, or null if it is missing or a null marker."""
    field = F.get(fields, index)
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    null_markers = NULL_MARKERS + [f'"{marker}"' for marker in NULL_MARKERS]
    return (
        F.when(field.isin(null_markers), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
