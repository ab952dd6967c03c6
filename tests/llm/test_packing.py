import random
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, collect_tuples
from tradelake.llm.bin_patterns import (
    best_fit_decreasing,
    plan_bins,
    reduce_by_dominance,
)
from tradelake.llm.packing import assemble_sequences, split_documents, pack_pieces
from tradelake.llm.queries import packing_layout


def expected_pieces(doc_id, token_ids, capacity):
    token_ids = [*token_ids, 2]
    ends = list(range(len(token_ids), 0, -capacity))[::-1]
    for piece, (start, end) in enumerate(zip([0, *ends], ends)):
        yield doc_id, piece, start, end - start, zlib.crc32(
            struct.pack(f"<{end - start}I", *token_ids[start:end])
        )


def sequence_lengths(rows, capacity):
    lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= capacity
    )
    return lengths


@cache
def fewest_bins(items, capacity, rooms=()):
    if not items:
        return len(rooms)
    rooms = (*rooms, capacity)
    next_states = {
        tuple(
            sorted(
                space
                for space in (*rooms[:i], residual - items[0], *rooms[i + 1 :])
                if space < capacity
            )
        )
        for i, residual in enumerate(rooms)
        if residual >= items[0]
    }
    return min(fewest_bins(items[1:], capacity, state) for state in next_states)


def get_planned_item_sizes(plan):
    return sorted(
        size for pattern, num_bins in plan.items() for size in pattern * num_bins
    )


def test_packs_sample_with_high_utilization(spark, sample, library_ids):
    rows = packing_layout(spark, sample).collect()
    docs = read_sample_rows(sample, "documents")
    expected = [
        piece
        for doc in docs
        for piece in expected_pieces(doc["doc_id"], library_ids(doc["text"]), 1024)
    ]
    assert_same_rows([row[:5] for row in rows], expected)
    lengths = sequence_lengths(rows, 1024)
    assert sum(lengths.values()) > 0.98 * 1024 * len(lengths)


def test_packs_all_pieces_with_edge_case_rows_and_skewed_lengths(
    spark, vocabulary, library_ids
):
    texts = [
        *EDGE_CASE_TEXTS,
        *["the same text"] * 300,
        *(generate_text(seed, seed) for seed in range(60)),
    ]
    ids = [None, None, 5, 5, *range(4, 200), *[7] * (len(texts) - 200)]
    packed_df = pack_pieces(
        split_documents(documents(spark, texts, ids), vocabulary, 2, 32), 32
    )
    rows = packed_df.collect()
    expected = [
        piece
        for doc_id, text in zip(ids, texts)
        for piece in expected_pieces(doc_id, library_ids(text), 32)
    ]
    assert_same_rows([row[:5] for row in rows], expected)
    sequences = dict(
        collect_tuples(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    assert {
        sequence_id: len(content) // 4 for sequence_id, content in sequences.items()
    } == sequence_lengths(rows, 32)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids) for row in rows
    )


def test_empty_table_has_no_pieces(spark, vocabulary):
    assert (
        pack_pieces(split_documents(documents(spark, []), vocabulary, 2)).collect()
        == []
    )


@pytest.mark.parametrize(
    ("items", "pattern"),
    [
        ([99, 5, 5, 5], (99,)),
        ([70, 30, 4, 4, 4], (70, 30)),
        ([60, 35, 25, 21], (60, 35)),
        ([60, 38, 18, 17], (60, 38)),
        ([50, 30, 19, 18], (50, 30, 19)),
    ],
)
def test_dominance_reduction_fixes_each_type_of_dominant_set(items, pattern):
    assert reduce_by_dominance(Counter(items), 100)[0][pattern] == 1


def test_dominance_reduction_preserves_optimal_bin_count():
    rng = random.Random(1)
    for _ in range(400):
        items = sorted(
            (rng.randint(rng.choice([2, 6]), 18) for _ in range(9)), reverse=True
        )
        fixed, remainder = reduce_by_dominance(Counter(items), 30)
        remaining_items = sorted(Counter(remainder).elements(), reverse=True)
        assert sorted(get_planned_item_sizes(fixed) + remaining_items) == sorted(
            items
        ) and all(sum(pattern) <= 30 for pattern in fixed)
        assert fixed.total() + fewest_bins(tuple(remaining_items), 30) == fewest_bins(
            tuple(items), 30
        )


def test_histogram_packing_matches_per_item_packing():
    rng = random.Random(2)
    for _ in range(200):
        items, residuals = rng.choices(rng.sample(range(1, 41), 6), k=80), []
        for size in sorted(items, reverse=True):
            best_fit = min(
                (residual for residual in residuals if residual >= size), default=40
            )
            residuals = [
                *(Counter(residuals) - Counter([best_fit])).elements(),
                best_fit - size,
            ]
        plan = best_fit_decreasing(Counter(items), 40)
        assert get_planned_item_sizes(plan) == sorted(items)
        assert sorted(40 - sum(pattern) for pattern in plan.elements()) == sorted(
            residuals
        )


def test_plan_size_is_bounded_for_trillions_of_pieces():
    rng = random.Random(3)
    histogram = {size: rng.randrange(10**12) // size for size in range(1, 1025)}
    plan = plan_bins(histogram, 1024)
    assert len(plan) < 4 * 1024
    total_tokens = sum(size * num_pieces for size, num_pieces in histogram.items())
    assert (
        sum(sum(pattern) * num_bins for pattern, num_bins in plan.items())
        == total_tokens
    )
