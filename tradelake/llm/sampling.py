"""Deterministic, size-bounded sampling for training small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudo-random number in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - _MANTISSA_BITS) / float(
        2**_MANTISSA_BITS
    )


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample ``max_rows`` rows, or all if there are fewer. A pre-filter limits the shuffle to about twice that many."""
    sample_key = deterministic_uniform(*df.columns)
    return (
        df.filter(sample_key * df.count() < 2 * max_rows)
        .orderBy(sample_key, *df.columns)
        .limit(max_rows)
    )


def in_fold(key_col: str, folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the key as a string, modulo ``folds``, equals ``fold``. Null keys are in no fold."""
    return (F.crc32(F.col(key_col).cast("string").cast("binary")) % folds).eqNullSafe(
        fold
    )
