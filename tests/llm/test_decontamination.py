import random
import re

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, run_sql
from tests.support import assert_same_rows, create_df, collect_tuples
from tradelake.llm import decontamination
from tradelake.llm.decontamination import find_contamination, remove_contaminated
from tradelake.llm.queries import contamination_report
from tradelake.llm.queries_sql import CONTAMINATION_REPORT
from tradelake.llm.suffix_arrays import (
    PATTERN_END,
    SHARD_BREAK,
    SuffixArray,
    sort_suffixes,
)


def split_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_contamination(text, items, window):
    words = split_words(text)
    spans = []
    matched_ids = set()
    for item_id, item in items:
        item = split_words(item)
        for start, item_start in (
            (i, j) for i in range(len(words)) for j in range(len(item))
        ):
            length = 0
            while words[start + length : start + length + 1] == (
                item[item_start + length :][:1] or None
            ):
                length += 1
            if length >= min(window, len(item)):
                spans.append((start, start + length))
                matched_ids.add("" if item_id is None else str(item_id))
    maximal_spans = []
    for start, end in sorted(spans, key=lambda span: (span[0], -span[1])):
        if not maximal_spans or end > maximal_spans[-1][1]:
            maximal_spans.append((start, end))
    return (
        len(words),
        tuple(sorted(matched_ids)),
        tuple(maximal_spans),
        len({i for span in spans for i in range(*span)}),
    )


def test_sample_report_matches_reference_sql(spark, sample):
    rows = collect_tuples(contamination_report(spark, sample))
    assert any(row[5] for row in rows)
    assert_same_rows(
        rows, run_sql(sample, CONTAMINATION_REPORT, "documents", "benchmark")
    )


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 300])
def test_edge_case_and_repetitive_rows_match_brute_force(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    items = [
        (seed, generate_text(-seed, 3 + 2 * seed, vocabulary=3))
        for seed in range(1, 12)
    ]
    items += [
        items[0],
        (2, "Small, words!"),
        (None, "two"),
        (20, None),
        (21, "?!"),
        (22, "again " * 9),
        (23, "É"),
    ]
    texts = [*EDGE_CASE_TEXTS, "w0 w1", "w2 w0 w1", items[10][1], items[10][1]]
    texts += [generate_text(seed, 40, vocabulary=3) for seed in range(20, 60)]
    ids = [None, None, *range(2, 16), 99, 99, *range(18, len(texts))]
    benchmark = create_df(
        spark,
        item_id=[item_id for item_id, _ in items],
        text=[text for _, text in items],
    )

    rows = find_contamination(
        documents(spark, texts, ids), benchmark, window=6
    ).collect()
    spans = [
        tuple((match.start, match.start + match.length) for match in row.matches)
        for row in rows
    ]
    assert_same_rows(
        [
            (row.doc_id, row.n_words, tuple(row.item_ids), row_spans, row.n_hit)
            for row, row_spans in zip(rows, spans)
        ],
        [
            (doc_id, *reference_contamination(text, items, 6))
            for doc_id, text in zip(ids, texts)
        ],
    )
    assert [
        tuple(match) for row in rows if row.doc_id == 99 for match in row.matches
    ] == [(0, 25, "11", 0)] * 2


def test_removes_long_text_with_trailing_match_and_keeps_nine_word_overlaps(spark):
    item = generate_text(0, 30).split()
    filler = generate_text(1, 1_000_000)
    texts = [
        f"{filler} {'-'.join(item[5:15]).upper()}",
        " ".join(item[:9]),
        " ".join(item[9:18]),
        None,
        filler,
    ]
    docs = documents(spark, texts).coalesce(1)
    clean_df = remove_contaminated(
        docs, create_df(spark, item_id=[1], text=[" ".join(item)])
    )
    assert clean_df.columns == docs.columns
    assert collect_tuples(clean_df, "doc_id") == [(1,), (2,), (3,), (4,)]


def test_finds_maximal_matches_in_edited_copies_of_long_item(spark):
    item = generate_text(0, 4000).split()
    edit_positions = range(20, 3980, 40)
    texts = [" ".join([*item[:i], "edited", *item[i + 1 :]]) for i in edit_positions]
    benchmark = create_df(
        spark,
        item_id=[1, 2],
        text=[" ".join(item), " ".join(["other", *item[1005:1019]])],
    )
    rows = sorted(find_contamination(documents(spark, texts), benchmark).collect())
    actual = [
        (row.item_ids, row.n_hit, [tuple(match) for match in row.matches])
        for row in rows
    ]
    assert actual == [
        (["1", "2"], 3999, [(0, i, "1", 0), (i + 1, 3999 - i, "1", i + 1)])
        for i in edit_positions
    ]


def test_empty_tables(spark):
    docs = documents(spark, ["some words"])
    empty_df = documents(spark, [])
    assert collect_tuples(
        find_contamination(docs, empty_df.withColumnRenamed("doc_id", "item_id"))
    ) == [(0, 2, [], [], 0)]
    assert (
        collect_tuples(
            find_contamination(empty_df, docs.withColumnRenamed("doc_id", "item_id"))
        )
        == []
    )


def test_suffixes_are_sorted_up_to_next_separator():
    words = [*random.Random(0).choices([0, 1, 2], [1, 30, 5], k=800), 0]
    suffixes = [
        words[i : words.index(0, i)]
        for i in SuffixArray(np.array(words), len(words)).order
    ]
    assert suffixes == sorted(
        words[i : words.index(0, i)] for i, word in enumerate(words) if word
    )


@pytest.mark.parametrize("seed", range(5))
def test_suffix_search_finds_all_occurrences_at_every_length(seed):
    rng = random.Random(seed)
    words = [*rng.choices([SHARD_BREAK, 1, 2, 3], [1, 20, 8, 1], k=300), SHARD_BREAK]
    patterns = [*rng.choices([PATTERN_END, 1, 2, 4], [2, 20, 8, 1], k=120), PATTERN_END]
    starts = [
        i
        for i, word in enumerate(patterns)
        if word != PATTERN_END and rng.random() < 0.8
    ]
    suffixes = sort_suffixes(np.array(patterns), np.array(starts))

    expected = {(start, pos) for start in starts for pos in range(len(words))}
    for depth, matches in enumerate(
        SuffixArray(np.array(words), len(patterns)).search(np.array(patterns), suffixes)
    ):
        expected = {
            (start, pos)
            for start, pos in expected
            if patterns[start + depth] == words[pos + depth]
        }
        phrases = zip(matches.starts, matches.of_start)
        assert {
            (start, pos)
            for start, phrase in phrases
            for pos in matches.places_of(phrase)
        } == expected
    assert not expected
