"""Per-key operations that stay parallel under heavy data skew.

A heavily repeated trade id, a dominant counterparty or a very large delivery would otherwise land in one
task. Adaptive query execution (AQE) does not handle these cases: it cannot split a window partition or
a join against an aggregate on the same key.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY_BUCKETS = 65_536
# A bucket with fewer rows than this is never worth splitting.
MIN_SLICE_ROWS = 20_000
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

_HOT_KEYS = pa.schema({"key_hash": pa.int64(), "slices": pa.int64()})


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in the column named by ``rank``.

    Spark also applies the limit in each task before the shuffle, so few rows of a hot key are shuffled.
    """
    ranked = rows.withColumn(
        rank, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col(rank) <= n)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key according to ``order``."""
    return top_n_per_key(rows, keys, order, 1, "rank_in_key").drop("rank_in_key")


class HotKeys:
    """Detect keys with too many rows for one task and split them by salting.

    Detection needs very little shuffle at any key cardinality: rows are counted per hash bucket, then per key
    only in buckets over twice the average size. A hot key has at least that many rows, so fewer than
    ``KEY_BUCKETS`` pairs of numbers are ever collected or broadcast.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._hash = F.xxhash64(*keys)
        hashes = rows.select(self._hash.alias("key_hash")).selectExpr(
            "*", f"pmod(key_hash, {KEY_BUCKETS}) AS bucket"
        )
        large_buckets_expr = (
            f"collect_list(IF(count > {MIN_SLICE_ROWS}, struct(bucket, count), NULL))"
        )
        self.row_count, buckets = (
            hashes.groupBy("bucket")
            .count()
            .selectExpr("coalesce(sum(count), 0)", large_buckets_expr)
            .first()
        )
        slice_rows = max(MIN_SLICE_ROWS, 2 * self.row_count // KEY_BUCKETS)

        hot_keys = []
        if skewed_buckets := [
            str(bucket) for bucket, size in buckets if size > slice_rows
        ]:
            counts = (
                hashes.filter(f"bucket IN ({', '.join(skewed_buckets)})")
                .groupBy("key_hash")
                .count()
            )
            hot_keys = (
                counts.selectExpr("key_hash", f"ceil(count / {slice_rows}) AS slices")
                .filter("slices > 1")
                .collect()
            )
        self._hot = rows.sparkSession.createDataFrame(
            pa.Table.from_pylist([key.asDict() for key in hot_keys], _HOT_KEYS)
        )

    def marked(self, rows: DataFrame) -> DataFrame:
        """Add an ``is_hot`` column that flags rows with a hot key."""
        return self._extended(rows, "slices IS NOT NULL AS is_hot")

    def spread(self, rows: DataFrame, by: str) -> DataFrame:
        """Add a ``salt`` column. It is a hash of ``by`` rather than random, so task retries are deterministic."""
        return self._extended(
            rows, f"coalesce(pmod(xxhash64({by}), slices), 0) AS salt"
        )

    def copied(self, rows: DataFrame) -> DataFrame:
        """Replicate each row for every ``salt`` value of its key. Non-hot keys have a single salt value."""
        return self._extended(
            rows, "explode(sequence(0, coalesce(slices, 1) - 1)) AS salt"
        )

    def _extended(self, rows: DataFrame, expression: str) -> DataFrame:
        with_slices = rows.join(
            F.broadcast(self._hot), self._hash == F.col("key_hash"), "left"
        )
        return with_slices.selectExpr("* EXCEPT (key_hash, slices)", expression)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join skewed ``rows`` to ``table`` by salting hot keys. The table can be any size, with few rows per key."""
    hot_keys = HotKeys(rows, keys)
    return (
        hot_keys.spread(rows, spread_by)
        .join(hot_keys.copied(table), [*keys, "salt"], how)
        .drop("salt")
    )


def join_lookup_table(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table, using a broadcast join if it fits the size limit and a salted join otherwise.

    The size check evaluates the table an extra time, so materialize it first if it is expensive to compute.
    """
    (size_bytes,) = table.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()
    if size_bytes <= BROADCAST_LIMIT_BYTES:
        return rows.join(F.broadcast(table), list(keys), how)
    return salted_join(rows, table, keys, spread_by, how)
