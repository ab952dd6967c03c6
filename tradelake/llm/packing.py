"""Pack tokenized documents into fixed-capacity sequences, splitting only documents that exceed the capacity.

Pieces of equal length are interchangeable, so the corpus reduces to one bin-packing problem over a histogram of at
most ``capacity`` lengths. The plan reserves numbered slots for each length. Spark numbers the pieces within each
length and derives each piece's sequence from its number. Packing efficiency is independent of the executor count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import groupby
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.llm.bin_patterns import Pattern, plan_bins
from tradelake.llm.vocabulary import Vocabulary, pretokenize, memoize_words
from tradelake.llm.workers import (
    as_bytes,
    to_binary_array,
    flatten_bytes,
    concat_ranges,
    slices,
)
from tradelake.sources.executors import ship_library
from tradelake.sources.parallel import get_shuffle_partitions
from tradelake.sources.scratch import materialize

CAPACITY = 1024

_ID_BYTES = 4
_PIECE_KEY = ("doc_id", "piece", "ids_crc32")
_SLOT_COLUMNS = (
    "length",
    "first_number",
    "end_number",
    "per_sequence",
    "first_sequence",
    "first_offset",
)
_SLICES_PER_PARTITION = 4


def split_documents(
    docs: DataFrame, vocabulary: Vocabulary, eos_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id`` and split into ``capacity``-token pieces; the first may be shorter.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length``, ``ids_crc32`` and ``ids`` (little-endian
    uint32). Null or empty text yields only the EOS token. Every row is treated as a document, including duplicates.
    """
    ship_library(docs.sparkSession)
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(_Encoder(vocabulary))

    def split_batch(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        ids, offsets = broadcast_encoder.value.encode(texts)
        ids = np.insert(ids, offsets[1:], eos_id)
        doc_lengths = np.diff(offsets) + 1
        piece_counts = (doc_lengths + capacity - 1) // capacity
        row_idx = np.repeat(np.arange(len(texts)), piece_counts)
        piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        ends = doc_lengths[row_idx] - (piece_counts[row_idx] - 1 - piece_idx) * capacity
        lengths = np.minimum(ends, capacity)
        token_bytes = to_binary_array(
            ids.view(np.uint8), _ID_BYTES * np.concatenate([[0], np.cumsum(lengths)])
        )
        columns = [
            doc_ids.take(row_idx),
            piece_idx.astype(np.int32),
            ends - lengths,
            lengths,
            token_bytes,
        ]
        return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            split_batch(*batch[row_slice].columns)
            for batch in batches
            for row_slice in slices(batch["text"])
        )

    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), as_bytes("text").alias("text")
    )
    pieces_df = texts_df.mapInArrow(
        split_partition,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )
    return pieces_df.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32", "ids")


def pack_pieces(pieces_df: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of ``split_documents``. Both are zero-based with no gaps.

    If only the layout is needed, drop ``ids`` first to avoid storing and shuffling tokens.
    """
    pieces_df = materialize(pieces_df)
    histogram = dict(pieces_df.groupBy("length").count().limit(capacity + 1).collect())
    if not all(length in range(1, capacity + 1) for length in histogram):
        raise ValueError(f"every piece must hold 1 to {capacity} tokens")
    # A plan has a few patterns per possible length, so this table does not grow with the corpus.
    slots_df = pieces_df.sparkSession.createDataFrame(
        _slots(plan_bins(histogram, capacity))
    )
    joined_df = _number_within_length(pieces_df, histogram).join(
        F.broadcast(slots_df), "length"
    )
    return joined_df.filter(
        "number >= first_number AND number < end_number"
    ).selectExpr(
        *pieces_df.columns,
        "first_sequence + (number - first_number) DIV per_sequence AS sequence_id",
        "first_offset + (number - first_number) % per_sequence * length AS offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with unpadded ``ids`` and per-piece ``doc_ids`` and ``offsets`` for masking."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (ids, more) -> concat(ids, more)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _number_within_length(pieces_df: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Add a zero-based row ``number`` within each length, salting frequent lengths to avoid skew.

    The salt bucket count is at most one per length plus a few per shuffle partition, which bounds both broadcasts.
    """
    spark = pieces_df.sparkSession
    counts = np.array(list(histogram.values()), np.int64)
    target_buckets = _SLICES_PER_PARTITION * get_shuffle_partitions(spark)
    bucket_counts = {
        "length": np.array(list(histogram), np.int64),
        "slices": 1 + counts * target_buckets // max(counts.sum(), 1),
    }
    salted_df = pieces_df.join(
        F.broadcast(spark.createDataFrame(pa.table(bucket_counts))), "length"
    )
    salted_df = salted_df.withColumn("slice", F.pmod(F.xxhash64(*_PIECE_KEY), "slices"))

    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("slice"))
    offsets_df = (
        salted_df.groupBy("length", "slice")
        .count()
        .withColumn("earlier", running_total - F.col("count"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "slice").orderBy(*_PIECE_KEY)
    )
    return salted_df.join(F.broadcast(offsets_df), ["length", "slice"]).withColumn(
        "number", F.col("earlier") + row_number - 1
    )


def _slots(plan: Counter[Pattern]) -> pa.Table:
    """Return the piece number range, first sequence and offset for each run of equal lengths in each pattern."""
    rows = []
    assigned_counts = Counter()
    sequence_id = 0
    for pattern, num_sequences in plan.items():
        offset = 0
        for length, run in groupby(pattern):
            per_sequence = len(list(run))
            first_number = assigned_counts[length]
            assigned_counts[length] += per_sequence * num_sequences
            rows.append(
                (
                    length,
                    first_number,
                    assigned_counts[length],
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            offset += per_sequence * length
        sequence_id += num_sequences
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T), _SLOT_COLUMNS
    )


class _Encoder:
    """Text encoder that builds its tokenizer lazily, so only the vocabulary is broadcast."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and per-text offsets. The final offset is the total token count."""
        words = pretokenize(texts)
        data, offsets = flatten_bytes(
            pa.array(self._encode_words(words.distinct), pa.large_binary()).take(
                words.numbers
            )
        )
        return data.view("<u4"), offsets[words.starts] // _ID_BYTES

    @cached_property
    def _encode_words(self) -> Callable[[list[bytes]], list[bytes]]:
        encode = self._vocabulary.tokenizer.encode

        def encode_word(word: bytes) -> bytes:
            ids = encode(word.decode(errors="replace"), add_special_tokens=False).ids
            return pack(f"<{len(ids)}I", *ids)

        return memoize_words(encode_word)
