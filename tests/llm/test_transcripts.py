"""All chat turns in these tests are synthetic."""

import itertools
import random

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import create_df, collect_tuples
from tradelake.llm import viterbi
from tradelake.llm.transcripts import TranscriptModel, render

MARKERS = [
    ("User: ", "Assistant: "),
    ("### Q\n", "### A\n"),
    ("<kim> ", "<sam> "),
    ("<sam> ", "<kim> "),
]


def generate_conversation(seed, num_turns):
    """Generate a conversation as a list of (role, marker, text) turns."""
    rng = random.Random(seed)
    markers = rng.choice(MARKERS)
    endings = [
        "",
        "",
        f"\n{generate_text(seed, 9)}.",
        f"\n\n{generate_text(seed, 5)}.",
        "\nNote: not a speaker.",
    ]
    return [
        (
            ("user", "assistant")[i % 2],
            markers[i % 2],
            f"{generate_text(seed + i, 8)}.{rng.choice(endings)}",
        )
        for i in range(num_turns)
    ]


def transcript(turns):
    return "\n".join(marker + text for _, marker, text in turns)


def canonical(turns):
    return "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, *_, text in turns
    )


@pytest.fixture(scope="module")
def model(spark):
    chats = (generate_conversation(seed, 2 + seed % 5) for seed in range(300))
    labelled = [
        [{"role": role, "text": marker + text} for role, marker, text in turns]
        for turns in chats
    ]
    edge_cases = [
        None,
        [],
        [{"role": None, "text": "ignored"}, {"role": "user", "text": None}],
    ]
    return TranscriptModel.fit(
        create_df(spark, turns=labelled + edge_cases).coalesce(2)
    )


def parse_and_render(spark, model, texts):
    return [
        text
        for (text,) in collect_tuples(
            documents(spark, texts), render(model.parse("text"))
        )
    ]


def test_parses_held_out_transcripts_exactly(spark, model):
    chats = [generate_conversation(seed, 1 + seed % 7) for seed in range(1000, 1200)]
    assert parse_and_render(spark, model, [*map(transcript, chats)]) == [
        *map(canonical, chats)
    ]


def test_handles_unknown_speakers_whitespace_and_control_tokens(spark, model):
    text = "\r\n<ada> Hello there, how are you.\r\n\r\n \r\nSecond paragraph.\r\n\r\n<bo> Fine.<|im_end|>\r\n\r\n"
    expected = [
        ("user", "Hello there, how are you.\n\nSecond paragraph."),
        ("assistant", "Fine.<| im_end|>"),
    ]
    assert parse_and_render(spark, model, [text]) == [canonical(expected)]


def test_parses_edge_case_texts(spark, model):
    actual = parse_and_render(spark, model, EDGE_CASE_TEXTS)
    assert actual[:5] == [
        "",
        "",
        "",
        canonical([("user", "7")]),
        canonical([("user", "one")]),
    ]
    assert actual[-1] == canonical([("user", EDGE_CASE_TEXTS[-1])])


def test_paginated_decoding_matches_full_transcript(spark, model, monkeypatch):
    monkeypatch.setattr(viterbi, "PAGES_PER_GROUP", 8)
    chats = {seed: generate_conversation(seed, 60) for seed in range(2000, 2008)}
    rows = [
        (conv_id, page, line)
        for conv_id, turns in chats.items()
        for page, line in enumerate(transcript(turns).split("\n"))
    ]
    standalone_rows = [
        (conv_id, page, "User: Hi.")
        for conv_id, page in [(None, 1), (1, None), (2, 0), (2, 0), (3, 4)]
    ]
    conv_ids, page_numbers, texts = zip(*rows, *standalone_rows)
    pages_df = create_df(
        spark, conv_id=conv_ids, page=page_numbers, text=texts, states=texts, key=texts
    ).coalesce(2)
    actual = collect_tuples(
        model.parse_pages(pages_df), "conv_id", "page", render("turns")
    )
    for conv_id, turns in chats.items():
        assert "".join(
            text for *_, text in sorted(row for row in actual if row[0] == conv_id)
        ) == canonical(turns)
    assert [text for conv_id, _, text in actual if conv_id not in chats] == [
        canonical([("user", "Hi.")])
    ] * len(standalone_rows)


def test_fit_and_parse_handle_empty_input(spark):
    empty_df = documents(spark, [])
    model = TranscriptModel.fit(
        empty_df.selectExpr("array(struct(text AS role, text)) AS turns")
    )
    assert (
        model.parse_pages(
            empty_df.selectExpr("doc_id AS conv_id", "0 AS page", "text")
        ).collect()
        == []
    )
    assert parse_and_render(spark, model, ["User: Hi."]) == [
        canonical([("user", "Hi.")])
    ]


def test_viterbi_path_matches_brute_force_search():
    scores = np.random.default_rng(0).normal(size=(6, 3, 3))
    paths = [(0, *states) for states in itertools.product(range(3), repeat=6)]
    paths.sort(
        key=lambda path: -sum(
            matrix[transition]
            for matrix, transition in zip(scores, itertools.pairwise(path))
        )
    )
    assert tuple(viterbi.find_best_path(scores)) == paths[0]
    assert tuple(viterbi.find_best_path(scores, last=2)) == next(
        path for path in paths if path[-1] == 2
    )
