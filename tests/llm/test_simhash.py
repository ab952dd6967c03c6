import random
import re

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, create_df, collect_tuples
from tradelake.llm import vantage_trees
from tradelake.llm.components import connected_components
from tradelake.llm.queries import simhash_groups
from tradelake.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tradelake.llm.vantage_trees import Sharding, find_close_pairs, find_spanning_edges
from tradelake.operators import hot_keys


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def brute_force_close_pairs(values, max_distance=3):
    values = sorted(set(values))
    bits = np.array([value % 2**64 for value in values], np.uint64)
    neighbors = (
        np.flatnonzero(np.bitwise_count(bits[:i] ^ bits[i]) <= max_distance)
        for i in range(len(values))
    )
    return [
        (value, values[j]) for value, indices in zip(values, neighbors) for j in indices
    ]


def reference_components(edges):
    components = {}
    for src, dst in edges:
        src_component = components.setdefault(src, {src})
        dst_component = components.setdefault(dst, {dst})
        if src_component is not dst_component:
            dst_component |= src_component
            components.update(dict.fromkeys(src_component, dst_component))
    return {node: min(component) for node, component in components.items()}


def reference_duplicate_groups(ids, texts):
    fingerprints = [reference_simhash(text) for text in texts]
    roots = reference_components(brute_force_close_pairs(fingerprints))
    min_id_by_root = {}
    for doc_id, value in sorted(
        pair for pair in zip(ids, fingerprints) if pair[0] is not None
    ):
        min_id_by_root.setdefault(roots.get(value, value), doc_id)
    return [
        (doc_id, value, min_id_by_root.get(roots.get(value, value)))
        for doc_id, value in zip(ids, fingerprints)
    ]


def test_sample_matches_brute_force(spark, sample):
    docs = read_sample_rows(sample, "documents")
    groups = reference_duplicate_groups(
        [doc["doc_id"] for doc in docs], [doc["text"] for doc in docs]
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in groups
    ]
    assert_same_rows(collect_tuples(simhash_groups(spark, sample)), expected)


def test_edge_case_rows_and_large_group_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "MIN_SLICE_ROWS", 10)
    texts = [
        *EDGE_CASE_TEXTS,
        *["a copy"] * 50,
        *(f"{generate_text(0, 300)} {generate_text(seed, 3)}" for seed in range(80)),
        "nameless",
    ]
    ids = [3, 3, None, *range(10, len(texts) + 6), None]
    rows = collect_tuples(near_duplicate_groups(documents(spark, texts, ids)))
    assert_same_rows(
        [
            (doc_id, fingerprint % 2**64, group_id)
            for doc_id, fingerprint, group_id in rows
        ],
        reference_duplicate_groups(ids, texts),
    )


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = generate_text(1, 3000)
    rows = [
        (5, long_text),
        (2, f"{long_text} more"),
        (None, long_text),
        (7, "twice"),
        (7, "twice"),
        (7, "other"),
        (None, "alone"),
    ]
    ids, texts = zip(*rows, (9, None), (8, " "))
    docs = documents(spark, texts, ids)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        collect_tuples(deduplicated_df, "doc_id", "text"),
        [rows[1], rows[3], rows[5], rows[6], (8, " ")],
    )


def test_empty_table_has_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_finds_all_pairs_across_shard_boundaries(spark, monkeypatch, distance):
    monkeypatch.setattr(vantage_trees, "MAX_SHARD_POINTS", 600)
    rng, values = random.Random(distance), set()
    for cluster_size, num_bits in [(4, 64)] * 1200 + [(2500, 14)]:
        centre, variable_bits = rng.getrandbits(64), rng.sample(range(64), num_bits)
        flip_masks = (
            sum(1 << bit for bit in rng.sample(variable_bits, rng.randrange(5)))
            for _ in range(cluster_size)
        )
        values |= {(centre ^ mask) - 2**63 for mask in flip_masks}
    fingerprints = create_df(spark, fingerprint=list(values))
    expected = brute_force_close_pairs(values, distance)
    assert_same_rows(collect_tuples(find_close_pairs(fingerprints, distance)), expected)
    assert reference_components(
        collect_tuples(find_spanning_edges(fingerprints, distance))
    ) == reference_components(expected)


def generate_dense_cluster(num_samples, num_variable_bits):
    """Return shuffled, distinct near-duplicate fingerprints, each with a few bits flipped from a shared set."""
    rng = np.random.default_rng(num_variable_bits)
    flip_masks = np.uint64(1) << rng.integers(
        num_variable_bits, size=(num_samples, 4), dtype=np.uint64
    )
    return rng.permutation(
        np.unique(
            np.bitwise_or.reduce(flip_masks, axis=1) ^ np.uint64(0xC3A5C85C97CB3127)
        )
    )


@pytest.mark.parametrize("loose_bits", [32, 64])
def test_shard_size_is_bounded_for_dense_cluster(loose_bits):
    points = generate_dense_cluster(200_000, loose_bits)
    sharding = Sharding(points[:3200], per_shard=64, max_distance=3)
    assert (
        max(len(members) for _, members in sharding.deal(points))
        <= 2 * len(points) * 64 / 3200
    )


@pytest.mark.parametrize("distance", [2, 3])
def test_finds_all_pairs_across_tree_splits(spark, monkeypatch, distance):
    monkeypatch.setattr(vantage_trees, "MAX_SHARD_POINTS", 300)
    values = generate_dense_cluster(3000, 32).view(np.int64).tolist()
    pairs_df = find_close_pairs(create_df(spark, fingerprint=values), distance)
    assert_same_rows(
        collect_tuples(pairs_df), brute_force_close_pairs(values, distance)
    )


def test_finds_all_pairs_across_splits_within_task(spark, monkeypatch):
    monkeypatch.setattr(vantage_trees, "MIN_SHARD_POINTS", 10_000)
    values = generate_dense_cluster(6000, 32).view(np.int64).tolist()
    assert len(values) > vantage_trees.TIGHT_LEAF_POINTS
    assert_same_rows(
        collect_tuples(find_close_pairs(create_df(spark, fingerprint=values), 3)),
        brute_force_close_pairs(values),
    )


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(-20, 20), 40)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (500, leaf) for leaf in range(100, 150)
    ]
    nodes, parents = zip(*edges)
    expected = [
        (node, root)
        for node, root in reference_components(edges).items()
        if node != root
    ]
    assert_same_rows(
        collect_tuples(
            connected_components(create_df(spark, node=nodes, parent=parents))
        ),
        expected,
    )
