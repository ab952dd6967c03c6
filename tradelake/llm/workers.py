"""Helpers for processing whole texts in Arrow UDFs on the executors, in size-bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.sources.executors import ship_library

# Peak memory scales with this value or with the longest single text, whichever is larger.
SLICE_BYTES = 4 * 1024 * 1024


def map_texts(
    text: Column | str,
    func: Callable[..., pa.Array],
    return_type: str,
    *extra_cols: Column,
) -> Column:
    """Apply ``func`` to row slices of ``text`` and ``extra_cols``, returning a column of ``return_type``.

    Texts are passed whole as UTF-8 bytes, with nulls replaced by empty strings.
    """
    ship_library(SparkSession.active())

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[row_slice] for column in columns))
                for row_slice in slices(columns[0])
            ]
        )

    return F.arrow_udf(apply_in_slices, return_type)(as_bytes(text), *extra_cols)


def as_bytes(text: Column | str) -> Column:
    return F.coalesce(text, F.lit("")).cast("binary")


def slices(texts: pa.Array) -> Iterator[slice]:
    """Split rows into contiguous slices whose first and last texts start at most ``SLICE_BYTES`` apart."""
    starts = flatten_bytes(texts)[1][:-1]
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(starts // SLICE_BYTES)) + 1).tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets: each start offset, then the final end offset."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    large_binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = large_binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(
        starts - (ends - lengths), lengths
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name
