"""Key-based prefiltering and upserts of a batch against a stored table.

An upsert is an anti-join plus a union, so filters on other columns can still be pushed down to the scans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SMALL_BATCH_ROWS = 1_000_000


def is_small_batch(batch_row_count: int) -> bool:
    """Return whether a batch, such as a low-volume day or a micro-batch, is small enough for ``prefilter_by_keys``."""
    return batch_row_count <= SMALL_BATCH_ROWS


def prefilter_by_keys(
    stored: DataFrame, small_batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return a superset of the stored rows whose key is in the batch, filtering at the scan to avoid a full shuffle.

    Only key hashes are broadcast: eight bytes per row, regardless of key length.
    """
    key_hashes = F.broadcast(small_batch.select(F.xxhash64(*key).alias("wanted")))
    return stored.join(key_hashes, F.xxhash64(*key) == F.col("wanted"), "left_semi")


def prefilter_by_batch_trades(
    stored: DataFrame,
    batch: DataFrame,
    batch_row_count: int,
    stored_row_count: int | None = None,
    has_buckets: bool = True,
) -> DataFrame:
    """Return a superset of the stored rows for the trades in a batch of any size. Bucketed tables can avoid a shuffle.

    For a large batch, a table known to be no larger is returned as is: filtering would shuffle more rows than it drops.
    The same applies to a table known to be unbucketed, since filtering it would require a full shuffle.
    """
    if is_small_batch(batch_row_count):
        return prefilter_by_keys(stored, batch, ["trade_id"])
    if not has_buckets or (
        stored_row_count is not None and stored_row_count <= batch_row_count
    ):
        return stored
    return stored.join(batch.select("trade_id").distinct(), "trade_id", "left_semi")


def upsert(stored: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert the changes into the stored rows, inserting new keys and replacing matched rows in full."""
    unchanged = stored.join(changes.select(*key), list(key), "left_anti")
    return unchanged.unionByName(changes).select(*stored.columns)


def upsert_in_order(
    stored: DataFrame, changes: DataFrame, key: Sequence[str], order: str
) -> DataFrame:
    """Upsert several change sets at once. The ``order`` column identifies each set; the highest per key is kept."""
    change_keys = changes.select(
        *(F.col(name).alias(f"later_{name}") for name in (*key, order))
    )
    same_key = [F.col(name) == F.col(f"later_{name}") for name in key]
    unchanged = stored.join(change_keys, same_key, "left_anti")
    latest_changes = changes.join(
        change_keys, [*same_key, F.col(order) < F.col(f"later_{order}")], "left_anti"
    )
    return unchanged.unionByName(latest_changes.drop(order))
