"""Near-duplicate document detection with SimHash (Charikar, 2002).

The search reads each text once and never shuffles it. Fingerprints are deduplicated first, neighbors are found by
exact search in vantage-point trees, and each connected component forms one group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.llm.components import connected_components
from tradelake.llm.shingles import shingle_hashes
from tradelake.llm.vantage_trees import find_spanning_edges
from tradelake.llm.workers import map_texts, unique_column_name
from tradelake.operators.hot_keys import salted_join, top_n_per_key
from tradelake.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

# Small enough that a batch's per-bit counts fit in uint16.
_HASH_BATCH_SIZE = 1 << 15


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a bigint SimHash from the bits set in over half of the shingle hashes; 0 for null or no words."""

    def compute_fingerprint(content: bytes) -> bytes:
        hashes = shingle_hashes(content, shingle_words)
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _HASH_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes)).tobytes()

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(map(compute_fingerprint, texts.to_pylist())), np.int64
            )
        )

    return map_texts(text, fingerprint_batch, "bigint")


def near_duplicate_groups(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Texts with no words share
    fingerprint 0 and are matched like any others. Duplicate rows are preserved, and ``component_id`` is null if
    every id in the group is null.
    """
    hashes_df = materialize(
        docs_df.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    roots_df = materialize(_roots(hashes_df, "doc_id", max_distance))
    component_ids_df = roots_df.groupBy("root").agg(
        F.min("first").alias("component_id")
    )
    components_df = salted_join(
        roots_df, component_ids_df, ["root"], spread_by="fingerprint"
    )
    grouped_df = salted_join(
        hashes_df, components_df, ["fingerprint"], spread_by="doc_id"
    )
    return grouped_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` (nulls last) in each near-duplicate group, with all its columns.

    Rows with the same id but different text are separate documents. Rows with the same id and text are deduplicated.
    """
    key_col = unique_column_name(docs_df, "key")
    rank_col = unique_column_name(docs_df, "rank")
    doc_key = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )
    hashes_df = materialize(
        docs_df.select(
            doc_key.alias("key"), simhash("text", shingle_words).alias("fingerprint")
        )
    )
    min_keys_df = (
        _roots(hashes_df, "key", max_distance)
        .groupBy("root")
        .agg(F.min("first").cast("string").alias(key_col))
    )
    # Prune duplicate rows before the only shuffle of the texts, whose partitioning the join then reuses. This needs
    # a string join key: a struct read back from Parquet has nullable fields, forcing a cast and another shuffle.
    keyed_df = docs_df.withColumn(key_col, doc_key.cast("string"))
    deduped_df = top_n_per_key(
        keyed_df, [key_col], [F.xxhash64(F.to_json(F.struct("*")))], 1, rank_col
    )
    return deduped_df.join(min_keys_df, key_col, "left_semi").drop(key_col, rank_col)


def _roots(hashes_df: DataFrame, key_col: str, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its smallest key (``first``) and its group's ``root`` fingerprint."""
    distinct_df = materialize(
        hashes_df.groupBy("fingerprint").agg(F.min(key_col).alias("first"))
    )
    parents_df = connected_components(
        find_spanning_edges(distinct_df.select("fingerprint"), max_distance)
    )
    joined_df = distinct_df.join(
        parents_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined_df.selectExpr(
        "fingerprint", "first", "coalesce(parent, fingerprint) AS root"
    )
