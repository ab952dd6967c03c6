"""Strict parsers for raw string fields. Each returns null for invalid input instead of raising an error.

Spark's casts are more lenient than the feed's format: they parse '2024' as a date and accept non-ASCII
digits. Values are therefore validated with a regex, and the cast is only used for conversion.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS = r"(?:\d++\.?+\d*+|\.\d++)"
_PLAIN_NUMBER = rf"\A\s*+[+-]?+{_DIGITS}\s*+\z"
_EXPONENT_NUMBER = rf"\A\s*+[+-]?+{_DIGITS}[eE][+-]?+0*\d{{1,5}}\s*+\z"
# Matches zero with any exponent, or an exponent so negative that rescaling would exhaust the task's resources.
_ZERO_OR_UNDERFLOW_NUMBER = rf"\A\s*+[+-]?+(?:(?:0++\.?+0*+|\.0++)[eE][+-]?+\d++|{_DIGITS}[eE]-0*+\d{{6,}}+)\s*+\z"
_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"\A{_YEAR}-\d\d?-\d\d?\z"

# Date formats that senders use by mistake, each mapped to a regex and a replacement that yields an ISO date.
EXTRA_DATE_FORMATS = {
    "MM/dd/yyyy": (rf"\A(\d\d)/(\d\d)/({_YEAR})\z", "$3-$1-$2"),
    "yyyyMMdd": (rf"\A({_YEAR})(\d\d)(\d\d)\z", "$1-$2-$3"),
    "timestamp": (
        rf"\A({_YEAR}-\d\d-\d\d)[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z",
        "$1",
    ),
}


def is_blank(text: Column) -> Column:
    """Check whether a value is null, empty or only spaces."""
    return text.isNull() | (F.trim(text) == "")


def trim_or_default(text: Column, default: str) -> Column:
    """Return the trimmed text, or the default if it is blank."""
    return F.when(is_blank(text), default).otherwise(F.trim(text))


def parse_number(text: Column, decimal_type: str) -> Column:
    """Parse decimal or scientific notation, rounding half away from zero. Return null on overflow."""
    number = text.try_cast(decimal_type)
    return (
        F.when(text.rlike(_PLAIN_NUMBER), number)
        .when(text.rlike(_ZERO_OR_UNDERFLOW_NUMBER), F.lit(0).cast(decimal_type))
        .when(text.rlike(_EXPONENT_NUMBER), number)
    )


def read_date(text: Column) -> Column:
    """Parse a yyyy-M-d date, ignoring surrounding spaces. Return null if it is invalid."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_ISO_DATE), trimmed.try_cast("date"))


def detect_extra_date_format(text: Column) -> Column:
    """Return the name of the matching format in ``EXTRA_DATE_FORMATS``, without validating the date."""
    return F.coalesce(
        *(
            F.when(text.rlike(pattern), name)
            for name, (pattern, _) in EXTRA_DATE_FORMATS.items()
        )
    )


def parse_extra_format_date(text: Column) -> Column:
    """Parse a date in one of the ``EXTRA_DATE_FORMATS``. Return null if it is invalid."""
    iso_candidates = (
        F.when(text.rlike(pattern), F.regexp_replace(text, pattern, replacement))
        for pattern, replacement in EXTRA_DATE_FORMATS.values()
    )
    return F.coalesce(*iso_candidates).try_cast("date")


def to_character_mask(text: Column) -> Column:
    """Replace every ASCII digit with 9 and every ASCII letter with A."""
    mask_chars = "9" * len(string.digits) + "A" * len(string.ascii_letters)
    return F.translate(text, string.digits + string.ascii_letters, mask_chars)
