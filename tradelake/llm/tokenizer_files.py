"""Load merge rules from tiktoken rank files and SentencePiece models, selecting the reader by file extension."""

from __future__ import annotations

import base64
import os
from pathlib import Path

import pyarrow as pa
import regex
from sentencepiece import SentencePieceProcessor

from tradelake.llm.token_counts import MergeRules, Ranks, TokenCounter
from tradelake.llm.vocabulary import (
    Vocabulary,
    EncodedWords,
    pretokenize,
    dictionary_encode_words,
)

# Standard byte-level BPE split pattern: English contractions, then runs of letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_SPACE_MARK = "▁"
# Probe text that any normalization would change and that requires byte fallback.
_NORMALIZATION_PROBE = "  MiXed \t ﬁ Ａ é \U000f0000\U000f0001  "


def open_tokenizer(path: str | os.PathLike | None = None) -> MergeRules:
    """Load a ``.tiktoken`` rank file, a SentencePiece ``.model``, or else a JSON file resolved by ``Vocabulary``."""
    return {".tiktoken": RankFile, ".model": PieceModel}.get(
        Path(path or "").suffix, Vocabulary
    )(path)


class RankFile:
    """A tiktoken file mapping byte strings to ranks. The format stores no split pattern or special tokens."""

    def __init__(self, path: str | os.PathLike, pattern: str = SPLIT_PATTERN):
        self._pattern = regex.compile(pattern)
        entries = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        self._tokens = {
            base64.b64decode(token).decode("latin-1"): int(rank)
            for token, rank in entries
        }

    def merge_ranks(self) -> Ranks:
        return _derive_merge_ranks(self._tokens)

    def cut(self, texts: pa.Array) -> EncodedWords:
        matches_per_text = (
            self._pattern.finditer(text.decode(errors="replace"))
            for text in texts.to_pylist()
        )
        words = pa.array(
            [[match[0] for match in matches] for matches in matches_per_text],
            pa.list_(pa.binary()),
        )
        return dictionary_encode_words(words.values, words.offsets.to_numpy())

    def pieces_of(self, word: bytes) -> tuple[list[str], int]:
        """Treat an in-vocabulary word as a single token, even if no sequence of merges produces it."""
        piece = word.decode("latin-1")
        return ([], 1) if piece in self._tokens else ([piece], 0)


class PieceModel:
    """A SentencePiece BPE model with byte fallback and no normalization other than adding a leading space."""

    def __init__(self, path: str | os.PathLike):
        """Load the model, rejecting it if token counts for the probe text or its pieces differ from SentencePiece's."""
        model = SentencePieceProcessor(model_file=str(path))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = (
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        )
        self._tokens = {
            model.id_to_piece(piece_id): -model.get_score(piece_id)
            for piece_id in normal_ids
        }

        probes = [
            _NORMALIZATION_PROBE,
            *(token.replace(_SPACE_MARK, " ") for token in self._tokens),
        ]
        counts = TokenCounter(self).count(pa.array(probes, pa.binary())).to_pylist()
        if counts != list(map(len, model.encode(probes, num_threads=1))):
            raise ValueError(f"{path} is not a plain BPE model with byte fallback")

    def merge_ranks(self) -> Ranks:
        return _derive_merge_ranks(self._tokens)

    def cut(self, texts: pa.Array) -> EncodedWords:
        return pretokenize(
            pa.array([text and b" " + text for text in texts.to_pylist()], pa.binary())
        )

    def pieces_of(self, word: bytes) -> tuple[list[str], int]:
        """Apply byte fallback: an out-of-vocabulary character never merges and counts as one token per byte."""
        piece = word.decode(errors="replace").replace(" ", _SPACE_MARK)
        return [piece], sum(
            len(symbol.encode()) - 1 for symbol in piece if symbol not in self._tokens
        )


def _derive_merge_ranks(tokens: dict[str, float]) -> Ranks:
    """Derive pair ranks. In these formats, two tokens merge if their concatenation is a token, at that token's rank."""
    splits = (
        (token[:i], token[i:], rank)
        for token, rank in tokens.items()
        for i in range(1, len(token))
    )
    return {
        (left, right): rank
        for left, right, rank in splits
        if left in tokens and right in tokens
    }
