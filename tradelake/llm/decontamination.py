"""Detect benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards and builds a word-level suffix array per shard. Every suffix of every
benchmark item is binary-searched in every shard to find its longest exact matches and all their positions.
Benchmark suffixes are sorted once, so suffixes with a common prefix share search work.
Documents are never shuffled, so duplicates and common passages cost no more than other text.

Words are runs of digits, ASCII letters and non-ASCII characters, with A-Z lowercased. A match must span at least
``WINDOW_WORDS`` words, or the entire item if the item is shorter.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.suffix_arrays import (
    PATTERN_END,
    SHARD_BREAK,
    SuffixArray,
    sort_suffixes,
)
from tradelake.llm.workers import (
    as_bytes,
    to_binary_array,
    flatten_bytes,
    map_texts,
    concat_ranges,
    unique_column_name,
)

WINDOW_WORDS = 10
# Larger benchmarks are split into blocks of this size. Each block requires one pass over the documents.
BLOCK_BYTES = 16 * 1024 * 1024

_FINDINGS = (
    "n_words bigint, item_ids array<string>,"
    " matches array<struct<start: bigint, length: bigint, item_id: string, item_start: bigint>>"
)
_MATCH = pa.struct(
    {
        "start": pa.int64(),
        "length": pa.int64(),
        "item_id": pa.string(),
        "item_start": pa.int64(),
    }
)
# Translation table that lowercases word bytes and maps separators to 0.
_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``item_ids``, ``matches`` and ``n_hit`` for each row of ``docs``.

    ``item_ids`` lists all matching items, sorted as strings, and ``n_hit`` counts the words covered by any match.
    ``matches`` lists the maximal matches in order: ``start`` and ``length`` in words, plus the ``item_id`` and
    ``item_start`` of the first item containing the match. Null texts have no words, and items without words never
    match. Null item IDs are treated as empty strings. Items are deduplicated; duplicate documents are preserved.
    """
    findings_df = _with_contamination(
        docs.select("doc_id", "text"), benchmark, window, "found"
    ).select("doc_id", "found.*")
    covered_words_sql = """aggregate(
        matches,
        named_struct('words', 0L, 'reach', 0L),
        (sum, m) -> named_struct('words', sum.words + least(m.length, m.start + m.length - sum.reach),
                                 'reach', m.start + m.length)
    ).words"""
    return findings_df.withColumn("n_hit", F.expr(covered_words_sql))


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows whose ``text`` has a match according to ``find_contamination``, preserving all columns."""
    findings_col = unique_column_name(docs, "found")
    return (
        _with_contamination(docs, benchmark, window, findings_col)
        .filter(F.size(f"{findings_col}.item_ids") == 0)
        .drop(findings_col)
    )


def _with_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int, name: str
) -> DataFrame:
    """Add the findings as column ``name``. The first block is searched inline; only additional blocks need a join."""
    first_search, *extra_searches = (
        _build_search_column(_BenchmarkBlock(items, window))
        for items in _iter_benchmark_blocks(benchmark)
    )
    searched_df = docs.withColumn(name, first_search)
    if not extra_searches:
        return searched_df

    key_col = unique_column_name(searched_df, "key")
    extra_col = unique_column_name(searched_df, "more")
    join_key = F.struct("doc_id", F.xxhash64("text"))
    block_dfs = (
        docs.select(join_key.alias(key_col), search.alias(extra_col))
        for search in extra_searches
    )
    extra_findings_df = (
        reduce(DataFrame.union, block_dfs)
        .filter(F.size(f"{extra_col}.item_ids") > 0)
        .distinct()
    )
    per_doc_df = extra_findings_df.groupBy(key_col).agg(
        F.collect_list(extra_col).alias(extra_col)
    )
    joined_df = searched_df.withColumn(key_col, join_key).join(
        per_doc_df, key_col, "left"
    )
    findings_sql = f"array_append(coalesce({extra_col}, array()), {name})"
    merged_findings = F.struct(
        f"{name}.n_words",
        F.expr(
            f"sort_array(array_distinct(flatten({findings_sql}.item_ids))) AS item_ids"
        ),
        _drop_nested_matches(f"flatten({findings_sql}.matches)").alias("matches"),
    )
    return joined_df.withColumn(name, merged_findings).drop(key_col, extra_col)


def _drop_nested_matches(matches_sql: str) -> Column:
    """Sort matches by start position and drop any that are contained in another match."""
    sorted_sql = f"sort_array(transform({matches_sql}, m -> named_struct('at', m.start, 'by', -m.length, 'm', m))).m"
    last_end_sql = (
        "coalesce(try_element_at(kept, -1).start + try_element_at(kept, -1).length, 0)"
    )
    merge_sql = f"(kept, m) -> IF(m.start + m.length > {last_end_sql}, array_append(kept, m), kept)"
    return F.expr(f"aggregate({sorted_sql}, slice({matches_sql}, 1, 0), {merge_sql})")


def _iter_benchmark_blocks(benchmark: DataFrame) -> Iterator[pa.Table]:
    """Hash-partition the items into blocks of at most ``BLOCK_BYTES``, excluding each block's largest item."""
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    items_df = benchmark.select(
        item_id.alias("item_id"), as_bytes("text").alias("text")
    ).distinct()
    item_bytes = F.octet_length("item_id") + F.octet_length("text")
    num_blocks = 1
    while True:
        block = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
        block_sizes = (
            items_df.groupBy(block.alias("block"))
            .agg((F.sum(item_bytes) - F.max(item_bytes)).alias("size"))
            .collect()
        )
        max_block_bytes = max((row.size for row in block_sizes), default=0)
        if max_block_bytes <= BLOCK_BYTES:
            return (
                items_df.filter(block == block_id).toArrow()
                for block_id in [row.block for row in block_sizes] or [0]
            )
        num_blocks = num_blocks * max_block_bytes // BLOCK_BYTES + 1


def _build_search_column(block: _BenchmarkBlock) -> Column:
    broadcast_block = SparkSession.active().sparkContext.broadcast(block)
    return map_texts(
        "text", lambda texts: broadcast_block.value.search(texts), _FINDINGS
    )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts into a flat word array and per-text offsets. The final offset is the total word count."""
    data, offsets = flatten_bytes(texts)
    normalized = np.frombuffer(
        np.insert(data, offsets, 0).tobytes().translate(_WORD_BYTES), np.uint8
    )
    in_word = normalized != 0
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = boundaries[0::2], boundaries[1::2]
    words = to_binary_array(
        normalized[in_word], np.concatenate([[0], np.cumsum(ends - starts)])
    )
    return words, np.searchsorted(starts, offsets + np.arange(len(offsets)))


class _BenchmarkBlock:
    """Benchmark items encoded as word IDs, reusable across shard searches."""

    def __init__(self, items: pa.Table, window: int):
        items = items.sort_by([("item_id", "ascending"), ("text", "ascending")])
        words, offsets = _words(items["text"].combine_chunks())
        encoded = words.dictionary_encode()
        lengths = np.diff(offsets)
        self._item_ids = items["item_id"].to_pylist()
        self._vocabulary = encoded.dictionary
        self._patterns = np.insert(
            encoded.indices.to_numpy() + 1, offsets[1:], PATTERN_END
        )
        self._item_starts = offsets[:-1] + np.arange(len(lengths))
        self._item_at = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths + 1)
        self._needed = np.minimum(lengths, window)
        suffix_counts = np.where(lengths > 0, lengths - self._needed + 1, 0)
        self._suffixes = sort_suffixes(
            self._patterns, concat_ranges(self._item_starts, suffix_counts)
        )
        self._least_needed = int(lengths[lengths > 0].min(initial=window))
        self._window = window
        self._longest_item = int(lengths.max(initial=0))

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the contamination findings for each text in one shard."""
        words, offsets = _words(texts)
        # Out-of-vocabulary words cannot be part of a match, so treat them like document boundaries.
        word_ids = (
            pc.index_in(words, self._vocabulary).fill_null(SHARD_BREAK - 1).to_numpy()
            + 1
        )
        shard = np.insert(word_ids, offsets[1:], SHARD_BREAK)
        text_starts = offsets[:-1] + np.arange(len(texts))
        position_to_text = np.repeat(
            np.arange(len(texts), dtype=np.int32), np.diff(offsets) + 1
        )
        lengths, source_starts, item_ids_by_text = self._match(shard, position_to_text)

        positions = np.flatnonzero(lengths)
        running_max_end = np.maximum.accumulate(positions + lengths[positions])
        matches = [[] for _ in range(len(texts))]
        for pos in positions[np.diff(running_max_end, prepend=0) > 0].tolist():
            text_idx, item_idx = (
                position_to_text[pos],
                self._item_at[source_starts[pos]],
            )
            item_start = source_starts[pos] - self._item_starts[item_idx]
            matches[text_idx].append(
                (
                    pos - text_starts[text_idx],
                    lengths[pos],
                    self._item_ids[item_idx],
                    item_start,
                )
            )
        item_ids = [
            sorted(item_ids_by_text.get(text_idx, ())) for text_idx in range(len(texts))
        ]
        fields = [
            np.diff(offsets),
            pa.array(item_ids, pa.list_(pa.string())),
            pa.array(matches, pa.list_(_MATCH)),
        ]
        return pa.StructArray.from_arrays(fields, ["n_words", "item_ids", "matches"])

    def _match(
        self, shard: np.ndarray, position_to_text: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, dict[int, set[str]]]:
        """Return the longest match length and its source suffix per position, and all matching item IDs per text.

        The length of a match nested inside a longer one may be underreported.
        """
        index = SuffixArray(shard, self._longest_item)
        lengths = np.zeros(len(shard), np.int64)
        source_starts = np.zeros(len(shard), np.int64)
        item_ids_by_text = defaultdict(set)
        steps = enumerate(
            index.search(self._patterns, self._suffixes, outermost_after=self._window),
            start=1,
        )
        no_suffix = len(self._patterns)
        for length, phrases in islice(steps, self._least_needed - 1, None):
            item_indices = self._item_at[phrases.starts]
            meets_min_length = self._needed[item_indices] <= length
            at_min_length = self._needed[item_indices] == length
            first_suffix = np.full(phrases.count, no_suffix, phrases.starts.dtype)
            np.minimum.at(
                first_suffix,
                phrases.of_start[meets_min_length],
                phrases.starts[meets_min_length],
            )
            suffix_starts = first_suffix[phrases.of_place]
            positions = phrases.places[suffix_starts != no_suffix]
            lengths[positions], source_starts[positions] = (
                length,
                suffix_starts[suffix_starts != no_suffix],
            )

            item_ids_by_phrase = defaultdict(set)
            for phrase, item_idx in zip(
                phrases.of_start[at_min_length].tolist(),
                item_indices[at_min_length].tolist(),
            ):
                item_ids_by_phrase[phrase].add(self._item_ids[item_idx])
            for phrase, item_ids in item_ids_by_phrase.items():
                for text_idx in set(
                    position_to_text[phrases.places_of(phrase)].tolist()
                ):
                    item_ids_by_text[text_idx] |= item_ids
        return lengths, source_starts, item_ids_by_text
