import re

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows, create_df, collect_tuples
from tradelake.llm.sketches import (
    serialize_sketch,
    containment,
    estimate_containment_in_merged,
    deserialize_sketch,
    merge,
    merge_groups,
    estimate_jaccard,
    sketch,
)
from tradelake.operators import hot_keys


def hashes_of(text):
    words = re.findall(rb"\S+", (text or "").encode().lower())
    shingles = (
        [b" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1))]
        if words
        else []
    )
    return {xxhash.xxh64(shingle, seed=42).intdigest() // 2 for shingle in shingles}


def reference_sketch(hashes, scale=8):
    return (
        sorted(value for value in hashes if value < 2**63 // scale)
        or sorted(hashes)[:1]
    )


def create_sketch_pairs_df(spark, pairs):
    left_texts, right_texts = zip(*pairs)
    return (
        create_df(spark, a=left_texts, b=right_texts)
        .coalesce(1)
        .select(sketch("a").alias("a"), sketch("b").alias("b"))
    )


def test_sketch_keeps_all_hashes_below_threshold_and_round_trips_as_text(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 50_000), generate_text(0, 50_000)]
    rows = collect_tuples(
        documents(spark, texts).select(sketch("text").alias("kept")),
        "kept",
        deserialize_sketch(serialize_sketch("kept")),
    )
    assert rows == [(reference_sketch(hashes_of(text)),) * 2 for text in texts]


def test_containment_detects_passage_in_much_longer_text(spark):
    passage = generate_text(1, 2000)
    long_text = generate_text(2, 100_000)
    pairs = [
        (passage, f"{long_text} {passage}"),
        (passage, f"{passage[: len(passage) // 2]} {long_text}"),
        (passage, long_text),
    ]
    full_overlap, half_overlap, no_overlap = collect_tuples(
        create_sketch_pairs_df(spark, pairs),
        containment("a", "b"),
        estimate_jaccard("a", "b"),
    )
    assert full_overlap == (1, pytest.approx(0.02, abs=0.005))
    assert half_overlap[0] == pytest.approx(0.5, abs=0.1)
    assert no_overlap == (0, 0)


def test_short_and_empty_texts_match_only_themselves(spark):
    pairs = [
        (None, ""),
        ("", "word"),
        ("word", ""),
        ("Word", "word"),
        ("word", "other"),
    ]
    similarities = collect_tuples(
        create_sketch_pairs_df(spark, pairs),
        containment("a", "b"),
        estimate_jaccard("a", "b"),
    )
    assert similarities == [(1, 1), (0, 0), (0, 0), (1, 1), (0, 0)]


def test_merged_sketch_equals_sketch_of_union(spark):
    pairs = [
        (generate_text(1, 500), generate_text(2, 900)),
        ("short", generate_text(2, 900)),
        ("short", "brief"),
        (None, None),
    ]
    merged = collect_tuples(
        create_sketch_pairs_df(spark, pairs), merge("a", "b"), merge("a", "b", 1 / 64)
    )
    unions = [hashes_of(left) | hashes_of(right) for left, right in pairs]
    assert merged == [
        (reference_sketch(union), reference_sketch(union, 64)) for union in unions
    ]


def test_merge_groups_returns_one_row_per_group_and_hash(spark):
    texts = [generate_text(seed % 3, 400) for seed in range(6)]
    sketches_df = documents(spark, texts).select(
        (F.col("doc_id") < 2).alias("early"), sketch("text").alias("kept")
    )
    expected = {
        (i < 2, value)
        for i, text in enumerate(texts)
        for value in reference_sketch(hashes_of(text))
    }
    assert_same_rows(
        collect_tuples(merge_groups(sketches_df, ["early"], "kept")), expected
    )


def test_estimates_document_containment_in_merged_corpus(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "MIN_SLICE_ROWS", 3)
    corpus = [generate_text(seed, 400) for seed in range(3)]
    texts = [
        None,
        "",
        f"{corpus[1]} {corpus[2]}",
        *(f"{corpus[0]} {generate_text(seed, 400)}" for seed in range(10, 20)),
    ]
    ids = [*range(len(texts) - 1), None]
    merged_df = merge_groups(
        documents(spark, corpus).withColumn("kept", sketch("text")), ["doc_id"], "kept"
    )
    sketches_df = documents(spark, texts * 2, ids * 2).withColumn(
        "kept", sketch("text")
    )

    corpus_hashes = set().union(*map(hashes_of, corpus))
    doc_sketches = [set(reference_sketch(hashes_of(text))) for text in texts]
    expected = [
        (
            doc_id,
            len(hashes),
            len(hashes & corpus_hashes) / len(hashes) if hashes else None,
        )
        for doc_id, hashes in zip(ids, doc_sketches)
    ]
    assert_same_rows(
        collect_tuples(
            estimate_containment_in_merged(sketches_df, "doc_id", "kept", merged_df)
        ),
        expected,
    )
    assert estimate_containment_in_merged(
        sketches_df.limit(0), "doc_id", "kept", merged_df.limit(0)
    ).isEmpty()


def test_empty_table_has_no_sketches(spark):
    assert collect_tuples(documents(spark, []), sketch("text")) == []
