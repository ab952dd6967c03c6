import base64
import os
import random
from pathlib import Path

import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor

from tests.llm.support import EDGE_CASE_TEXTS, documents, read_sample_rows
from tests.support import assert_same_rows, collect_tuples
from tradelake.llm.queries import document_token_counts
from tradelake.llm.token_counts import count_merges, token_count
from tradelake.llm.tokenizer_files import (
    SPLIT_PATTERN,
    PieceModel,
    RankFile,
    open_tokenizer,
)
from tradelake.llm.vocabulary import Vocabulary

FRAGMENTS = [
    *"aZs1 \n\t.,'<é語😀 \u0085 　 \x1c",
    "  ",
    "\n\n",
    "'ll",
    "the",
    "<|endoftext|>",
    "ế",
    "…",
]


def generate_test_texts():
    rng = random.Random(0)
    return EDGE_CASE_TEXTS * 2 + [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(5000)
    ]


def load_tiktoken_encoder(path, pattern=SPLIT_PATTERN):
    if path.suffix == ".model":
        return SentencePieceProcessor(model_file=str(path)).encode
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    return tiktoken.Encoding(
        path.name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_sample_token_counts_match_reference_tokenizer(spark, sample, library_ids):
    counts = [
        (row, len(library_ids(row["text"])))
        for row in read_sample_rows(sample, "documents")
    ]
    expected = [
        (row["doc_id"], len(row["text"].encode()), count, count > 512)
        for row, count in counts
    ]
    assert_same_rows(collect_tuples(document_token_counts(spark, sample)), expected)


def test_edge_case_and_random_text_counts_match_reference_tokenizer(
    spark, vocabulary, library_ids
):
    texts = generate_test_texts()
    counts = collect_tuples(documents(spark, texts), token_count("text", vocabulary))
    assert counts == [(len(library_ids(text)),) for text in texts]


@pytest.mark.parametrize(
    "name",
    ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken", "piece_bpe_32k.model"],
)
def test_token_counts_match_tiktoken_and_sentencepiece(spark, sample, name):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    texts = [*generate_test_texts(), "<s>a\u2581 b</s> <0x41>"]
    texts += [row["text"] for row in read_sample_rows(sample, "documents")]
    counts = collect_tuples(
        documents(spark, texts), token_count("text", open_tokenizer(path))
    )
    encode = load_tiktoken_encoder(path)
    assert counts == [(len(encode(text or "")),) for text in texts]


def test_rank_file_supports_custom_split_pattern(spark):
    path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pattern = r"\p{N}{1,3}|(\P{N}|\n){1,7}"
    texts = generate_test_texts()
    encode = load_tiktoken_encoder(path, pattern)
    counts = collect_tuples(
        documents(spark, texts), token_count("text", RankFile(path, pattern))
    )
    assert counts == [(len(encode(text or "")),) for text in texts]


def test_rejects_sentencepiece_model_that_normalises_text(monkeypatch):
    def encode_normalised(model, texts, **options):
        return original_encode(
            model, [" ".join(text.split()) for text in texts], **options
        )

    original_encode = SentencePieceProcessor.encode
    monkeypatch.setattr(SentencePieceProcessor, "encode", encode_normalised)
    with pytest.raises(ValueError, match="plain BPE"):
        PieceModel(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert collect_tuples(documents(spark, []), token_count("text", vocabulary)) == []


@pytest.mark.parametrize(
    ("piece", "merges"),
    [("", 0), ("a", 0), ("aaa", 1), ("aaaa", 3), ("abc", 1), ("aaab", 2)],
)
def test_merges_lowest_rank_first_and_leftmost_on_ties(piece, merges):
    ranks = {
        ("b", "c"): 0,
        ("a", "a"): 1,
        ("a", "b"): 2,
        ("ab", "c"): 3,
        ("aa", "aa"): 4,
    }
    assert count_merges(piece, ranks) == merges


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
