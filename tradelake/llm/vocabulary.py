"""Load byte-level BPE tokenizer files and split texts into words that can be tokenised independently.

Most words in a corpus are duplicates. Tokenising each distinct word once is several times faster than tokenising
the full text, and is exact as long as no split falls inside one of the tokenizer's own pre-tokens.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import cached_property, lru_cache
from pathlib import Path
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tradelake.llm.workers import to_binary_array, flatten_bytes

DEFAULT_FILE = "byte_bpe_50k.json"
REMEMBERED_WORDS = 500_000
REMEMBERED_WORD_BYTES = 48

Result = TypeVar("Result")


class Vocabulary:
    """A ``tokenizers`` JSON definition, read on the driver and shipped to the executors."""

    def __init__(self, path: str | os.PathLike | None = None):
        """Load ``path``, defaulting to ``DEFAULT_FILE`` under the TOKENIZER_DIR environment variable's directory."""
        self.definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        ).read_text(encoding="utf-8")
        config = json.loads(self.definition)
        if not _is_plain_byte_level_bpe(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def merge_ranks(self) -> dict[tuple[str, str], int]:
        rules = json.loads(self.definition)["model"]["merges"]
        return {
            tuple(rule.split(" ") if isinstance(rule, str) else rule): rank
            for rank, rule in enumerate(rules)
        }

    def cut(self, texts: pa.Array) -> EncodedWords:
        return pretokenize(texts)

    def pieces_of(self, word: bytes) -> tuple[list[str], int]:
        """Return the word's pre-tokens (one character per byte) and the number of special tokens it contains."""
        parts = self._special.split(word.decode(errors="replace"))
        return [pre_token for part in parts for pre_token, _ in self._split(part)], len(
            parts
        ) - 1

    @cached_property
    def _split(self) -> Callable[[str], list[tuple[str, tuple[int, int]]]]:
        """The tokenizer's own pre-tokenizer, used because regex engines disagree on recently added Unicode letters."""
        return self.tokenizer.pre_tokenizer.pre_tokenize_str


class EncodedWords(NamedTuple):
    """Texts dictionary-encoded as indices into ``distinct``. Text ``i`` is ``numbers[starts[i]:starts[i + 1]]``."""

    distinct: list[bytes]
    numbers: np.ndarray
    starts: np.ndarray

    def running_total(self, word_values: np.ndarray) -> np.ndarray:
        """Given a value per distinct word, return the cumulative sum before each text, followed by the total."""
        return np.concatenate([[0], np.cumsum(word_values[self.numbers])])[self.starts]


def pretokenize(texts: pa.Array) -> EncodedWords:
    """Split texts losslessly where whitespace begins, and between an ASCII letter and a comma or full stop."""
    data, offsets = flatten_bytes(texts)
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    delimiter_idx = np.flatnonzero(
        (data == ord(" "))
        | (data == ord("\n"))
        | (data == ord(","))
        | (data == ord("."))
    )
    prev3, prev2, prev1 = (padded[delimiter_idx + shift] for shift in range(3))
    # In UTF-8, non-ASCII whitespace is either two bytes starting with C2, or three bytes starting with E1 to E3.
    after_whitespace = (
        (prev1 <= ord(" ")) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    after_letter = ((prev1 | 0x20) >= ord("a")) & ((prev1 | 0x20) <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[delimiter_idx] = np.where(
        data[delimiter_idx] <= ord(" "), ~after_whitespace, after_letter
    )
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return dictionary_encode_words(
        to_binary_array(data, word_offsets), np.searchsorted(word_offsets, offsets)
    )


def dictionary_encode_words(words: pa.Array, starts: np.ndarray) -> EncodedWords:
    encoded = words.dictionary_encode()
    return EncodedWords(
        encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
        encoded.indices.to_numpy(),
        starts,
    )


def memoize_words(
    func: Callable[[bytes], Result],
) -> Callable[[list[bytes]], list[Result]]:
    """Return a function that maps ``func`` over a list of words, using a bounded LRU cache for short words."""
    cached_func = lru_cache(REMEMBERED_WORDS)(func)
    return lambda words: [
        cached_func(word) if len(word) <= REMEMBERED_WORD_BYTES else func(word)
        for word in words
    ]


def _is_plain_byte_level_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (
            config["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or any(map(model.get, unsupported_options))
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or re.search("[ \n,.]", token["content"])
            for token in config["added_tokens"]
        )
    )
