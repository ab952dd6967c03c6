"""Suffix array over one shard of word ids, with vectorized binary search for multiple patterns."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tradelake.llm.workers import concat_ranges

# Word ids start at 1. These sentinels terminate a shard suffix and a pattern respectively, and never match.
SHARD_BREAK, PATTERN_END = 0, -1


class SharedNgrams(NamedTuple):
    """The distinct n-grams of one length found in both the patterns and the shard, with ids in sorted order.

    ``starts`` holds their positions in the patterns and ``places`` their positions in the shard, both grouped by
    n-gram. ``of_start`` and ``of_place`` hold the corresponding n-gram ids.
    """

    count: int
    starts: np.ndarray
    of_start: np.ndarray
    places: np.ndarray
    of_place: np.ndarray

    def places_of(self, ngram_id: int) -> np.ndarray:
        return self.places[
            slice(*np.searchsorted(self.of_place, (ngram_id, ngram_id + 1)))
        ]


class SuffixArray:
    """Word-level suffix array. ``order`` holds the position of every word, sorted by the suffix that starts there."""

    def __init__(self, words: np.ndarray, depth: int):
        """Sort by prefix doubling for patterns of up to ``depth`` words. ``words`` must end with ``SHARD_BREAK``."""
        self._words = words
        self.order = np.flatnonzero(words != SHARD_BREAK)
        n_breaks = len(words) - len(self.order)
        # Give each sentinel a unique rank so that ties between suffixes never extend past one.
        ranks = np.where(
            words == SHARD_BREAK,
            np.cumsum(words == SHARD_BREAK) - 1,
            words.astype(np.int64) + n_breaks,
        )
        tied, prefix_len = np.arange(len(self.order)), 1
        while len(tied) and prefix_len <= depth:
            positions = self.order[tied]
            keys = ranks[positions] << 32 | ranks[positions + prefix_len]
            sort_order = np.argsort(keys)
            self.order[tied] = positions[sort_order]
            is_group_start = np.diff(keys[sort_order], prepend=-1) != 0
            ranks[self.order[tied]] = n_breaks + np.maximum.accumulate(
                np.where(is_group_start, tied, 0)
            )
            tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
            prefix_len = 2 * prefix_len

    def search(
        self,
        patterns: np.ndarray,
        starts: np.ndarray,
        outermost_after: int | None = None,
    ) -> Iterator[SharedNgrams]:
        """For n = 1, 2, ..., yield the suffixes of ``patterns`` whose first n words match, with their shard positions.

        ``starts`` must come from ``sort_suffixes``, so suffixes with a common prefix are adjacent and share one
        binary search for their next word among the remaining candidates. After ``outermost_after`` words, matches
        guaranteed to be a suffix of a longer match are pruned, so a long match is traversed only once.
        """
        ngrams = SharedNgrams(
            1,
            starts,
            np.zeros(len(starts), np.int64),
            self.order,
            np.zeros_like(self.order),
        )
        depth = 0
        while len(ngrams.starts):
            shard_keys = (ngrams.of_place << 32) + self._words[ngrams.places + depth]
            pattern_keys = (ngrams.of_start << 32) + patterns[ngrams.starts + depth]
            offsets = np.flatnonzero(
                np.append(True, pattern_keys[1:] != pattern_keys[:-1])
            )
            low, high = (
                np.searchsorted(shard_keys, pattern_keys[offsets], side)
                for side in ("left", "right")
            )
            matched = np.flatnonzero(low < high)
            pattern_counts = np.diff(offsets, append=len(pattern_keys))[matched]
            shard_counts = (high - low)[matched]
            ngrams = SharedNgrams(
                len(matched),
                ngrams.starts[concat_ranges(offsets[matched], pattern_counts)],
                np.repeat(np.arange(len(matched)), pattern_counts),
                ngrams.places[concat_ranges(low[matched], shard_counts)],
                np.repeat(np.arange(len(matched)), shard_counts),
            )
            depth += 1
            yield ngrams
            if depth == outermost_after:
                ngrams = self._without_tails(ngrams, patterns)

    def _without_tails(
        self, ngrams: SharedNgrams, patterns: np.ndarray
    ) -> SharedNgrams:
        """Drop shard positions whose preceding word also precedes every pattern occurrence of the same n-gram."""
        prev_words = patterns[ngrams.starts - 1]
        offsets = np.searchsorted(ngrams.of_start, np.arange(ngrams.count))
        min_prev = np.minimum.reduceat(prev_words, offsets)
        max_prev = np.maximum.reduceat(prev_words, offsets)
        mask = (
            self._words[ngrams.places - 1]
            != np.where(min_prev == max_prev, min_prev, PATTERN_END)[ngrams.of_place]
        )
        return ngrams._replace(
            places=ngrams.places[mask], of_place=ngrams.of_place[mask]
        )


def sort_suffixes(patterns: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sort ``starts`` by the suffix of ``patterns`` that begins at each position."""
    order = SuffixArray(
        np.where(patterns == PATTERN_END, SHARD_BREAK, patterns), len(patterns)
    ).order
    return order[np.isin(order, starts, kind="table")].astype(np.int32)
