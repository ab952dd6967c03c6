"""Document fingerprinting with FracMinHash sketches (Irber et al., 2022).

A sketch keeps every shingle hash in a fixed lowest fraction of the hash range. Whether a shingle is sampled is
independent of its document, so sketches can be merged by union and can estimate containment between texts of very
different sizes. A sketch is a sorted ``array<bigint>``, and everything except the hashing runs in Spark SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.llm.shingles import shingle_hashes
from tradelake.llm.workers import map_texts
from tradelake.operators.hot_keys import salted_join
from tradelake.sources.scratch import materialize

SHINGLE_WORDS = 5
SAMPLE_FRACTION = 1 / 8

# Hashes are shifted right by one bit so that signed and unsigned sort orders agree.
_MAX_HASH = 2**63 - 1


def sketch(
    text: Column | str,
    fraction: float = SAMPLE_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> Column:
    """Return the full text's distinct shingle hashes that fall in the lowest ``fraction`` of the hash range.

    If no hash qualifies, the minimum hash is kept so that short texts remain distinguishable.
    The sketch is empty only if the text is null or has no words.
    """
    threshold = _hash_threshold(fraction)

    def compute_sketch(content: bytes) -> np.ndarray:
        hashes = (shingle_hashes(content, shingle_words) >> 1).view(np.int64)
        return np.unique(
            hashes[hashes <= max(threshold, hashes.min(initial=_MAX_HASH))]
        )

    def sketch_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_sketch(content) for content in texts.to_pylist()],
            pa.list_(pa.int64()),
        )

    return map_texts(text, sketch_batch, "array<bigint>")


def merge(
    left: Column | str, right: Column | str, fraction: float = SAMPLE_FRACTION
) -> Column:
    """Merge two sketches by union. A ``fraction`` smaller than that of the inputs also downsamples the result."""
    union = F.sort_array(F.array_union(left, right))
    sampled = F.filter(union, lambda value: value <= _hash_threshold(fraction))
    return F.when(F.size(sampled) > 0, sampled).otherwise(F.slice(union, 1, 1))


def merge_groups(
    df: DataFrame,
    keys: Sequence[str],
    sketch_col: str,
    fraction: float = SAMPLE_FRACTION,
) -> DataFrame:
    """Merge the sketches in each group, returning one row per group and ``hash``.

    The result is exploded because the sketch of an entire source would not fit in one array value. Only hashes
    within ``fraction`` are returned, so a group's row count divided by it estimates its distinct shingle count.
    """
    hashes_df = df.select(*keys, F.explode(sketch_col).alias("hash"))
    return hashes_df.filter(F.col("hash") <= _hash_threshold(fraction)).distinct()


def containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of ``query``'s shingles that occur in ``reference``.

    An empty ``query`` scores 1 if ``reference`` is also empty, and 0 otherwise.
    """
    ratio = F.try_divide(F.size(F.array_intersect(query, reference)), F.size(query))
    return F.coalesce(ratio, (F.size(reference) == 0).cast("double"))


def estimate_containment_in_merged(
    df: DataFrame,
    key_col: str,
    sketch_col: str,
    merged_df: DataFrame,
    fraction: float = SAMPLE_FRACTION,
) -> DataFrame:
    """Estimate the containment of each key's text in a ``merge_groups`` result, such as that of a previous crawl.

    Returns the key column, the number of ``hashes`` used for the estimate, and ``containment``, which is null if
    there are none. Rows with the same key, including null, count as one text. The join is salted to handle skew
    from common shingles.
    """
    sampled = F.filter(sketch_col, lambda value: value <= _hash_threshold(fraction))
    hashes_df = materialize(
        df.select(F.col(key_col).alias("key"), F.explode_outer(sampled).alias("hash"))
    )
    reference_df = merged_df.select("hash").distinct().withColumn("known", F.lit(True))
    joined_df = salted_join(
        hashes_df, reference_df, ["hash"], spread_by="key", how="left"
    ).distinct()
    counts_df = joined_df.groupBy("key").agg(
        F.count("hash").alias("hashes"), F.count("known").alias("known")
    )
    return counts_df.select(
        F.col("key").alias(key_col),
        "hashes",
        F.try_divide("known", "hashes").alias("containment"),
    )


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches; 1 if both are empty."""
    overlap = F.size(F.array_intersect(left, right))
    return F.coalesce(
        F.try_divide(overlap, F.size(left) + F.size(right) - overlap), F.lit(1.0)
    )


def serialize_sketch(sketch_col: str) -> Column:
    """Serialize a sketch as comma-separated decimal hashes."""
    return F.array_join(F.col(sketch_col).cast("array<string>"), ",")


def deserialize_sketch(text: Column | str) -> Column:
    """Parse a string produced by ``serialize_sketch`` back into a sketch."""
    return F.array_remove(F.split(text, ","), "").cast("array<bigint>")


def _hash_threshold(fraction: float) -> int:
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be above 0 and at most 1")
    return int(fraction * (_MAX_HASH + 1)) - 1
