"""Byte-pair encoding (BPE) token counting with a heap and a linked list, without token id lookups."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property
from heapq import heapify, heappop, heappush
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from tradelake.llm.vocabulary import EncodedWords, memoize_words
from tradelake.llm.workers import map_texts

Ranks = dict[tuple[str, str], float]


class MergeRules(Protocol):
    """Tokenizer interface required for counting. ``open_tokenizer`` loads the three common file formats."""

    def merge_ranks(self) -> Ranks:
        """Return the rank of every mergeable symbol pair."""

    def cut(self, texts: pa.Array) -> EncodedWords:
        """Pre-tokenize texts into words that can be tokenized independently."""

    def pieces_of(self, word: bytes) -> tuple[list[str], int]:
        """Return the initial symbol sequences to apply merges to, and the number of additional tokens."""


def token_count(text: Column | str, rules: MergeRules) -> Column:
    """Count the tokens in each text, without truncating or adding special tokens; 0 for null.

    A special token's string counts as that token with a ``tokenizers`` file, and as plain text with other formats.
    """
    counter = SparkSession.active().sparkContext.broadcast(TokenCounter(rules))
    return map_texts(text, lambda texts: counter.value.count(texts), "bigint")


def count_merges(piece: str, ranks: Ranks) -> int:
    """Count the BPE merges in ``piece``, merging the lowest-ranked adjacent pair first and the leftmost on ties.

    Runs in O(n log n). Merges leave stale entries in the heap, which are detected by a rank mismatch when popped.
    """
    # The empty string is the sentinel for both ends of the list, and marks a symbol merged into its left neighbor.
    symbols = [*piece, ""]
    prev_links = list(range(-1, len(piece)))
    next_links = list(range(1, len(piece) + 1))
    get_rank = ranks.get
    heap = [
        (rank, left)
        for left, rank in enumerate(map(get_rank, zip(piece, piece[1:])))
        if rank is not None
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_links[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        n_merges += 1
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        prev_index = prev_links[left]
        next_index = next_links[right]
        next_links[left], prev_links[next_index] = next_index, left
        if (rank := get_rank((symbols[prev_index], merged))) is not None:
            heappush(heap, (rank, prev_index))
        if (rank := get_rank((merged, symbols[next_index]))) is not None:
            heappush(heap, (rank, left))
    return n_merges


class TokenCounter:
    """Token counter that builds its lookup tables lazily, so only the vocabulary is broadcast."""

    def __init__(self, rules: MergeRules):
        self._rules = rules

    def count(self, texts: pa.Array) -> pa.Array:
        words = self._rules.cut(texts)
        return pa.array(
            np.diff(
                words.running_total(
                    np.array(self._count_words(words.distinct), np.int64)
                )
            )
        )

    @cached_property
    def _count_words(self) -> Callable[[list[bytes]], list[int]]:
        ranks = self._rules.merge_ranks()
        split_word = self._rules.pieces_of

        def count_word_tokens(word: bytes) -> int:
            pieces, n_tokens = split_word(word)
            for piece in pieces:
                n_tokens += len(piece) - count_merges(piece, ranks)
            return n_tokens

        return memoize_words(count_word_tokens)
