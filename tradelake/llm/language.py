"""Compression-based language identification.

Sample text from each language serves as a raw-content Zstandard dictionary. A text is compressed with every
dictionary, and the language with the smallest output is predicted. Low-margin predictions are marked as rejected.

Byte counts are too coarse for very short texts. When the best sizes differ by only a few bytes, the text is also
compressed with each quarter of every dictionary and the sizes are summed: common words appear in all four
quarters, while rare words do not.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.sampling import deterministic_uniform
from tradelake.llm.workers import map_texts
from tradelake.operators.hot_keys import top_n_per_key

UNDETERMINED = "und"
SAMPLE_TEXTS = 400
EXCERPT_CHARS = 300
MAX_LANGUAGES = 256
MIN_MARGIN = 0.005

_PREDICTION = "lang_pred string, score double, margin double, rejected boolean"
_LEVEL = 6
_MARGIN_OF_HALF_SCORE = 0.02
_ASCII_NON_LETTERS_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
# Without compressible padding, Zstandard stores short texts uncompressed regardless of the dictionary.
_PADDING = bytes(64)
# Compress long texts in chunks. Otherwise the text would act as its own dictionary and all languages would tie.
_PART_BYTES = 4096
_CLEAR_LEAD_BYTES = 4
_DICTIONARY_SLICES = 4


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier backed by one compression dictionary per language."""

    dictionaries: dict[str, bytes]

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, sample_texts: int = SAMPLE_TEXTS
    ) -> LanguageModel:
        """Build dictionaries from ``text`` and ``lang``, ignoring rows where either is null.

        Each dictionary uses the middle ``EXCERPT_CHARS`` characters of up to ``sample_texts`` distinct texts. More
        than ``MAX_LANGUAGES`` languages raises ``ValueError``. These limits bound the data collected and broadcast.
        """
        texts_df = labelled_df.select(F.col("lang").cast("string"), "text").filter(
            "lang IS NOT NULL"
        )
        lang_counts = (
            texts_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).toArrow()
        )
        if len(lang_counts) > MAX_LANGUAGES:
            raise ValueError(f"more than {MAX_LANGUAGES} languages")
        excerpt_start = F.greatest(
            F.lit(1), ((F.length("text") - EXCERPT_CHARS) / 2).cast("int")
        )
        excerpts_df = (
            texts_df.join(
                F.broadcast(texts_df.sparkSession.createDataFrame(lang_counts)), "lang"
            )
            .filter(
                F.col("text").isNotNull()
                & (deterministic_uniform("text") * F.col("count") < 4 * sample_texts)
            )
            .select(
                "lang",
                F.substring("text", excerpt_start, EXCERPT_CHARS)
                .cast("binary")
                .alias("excerpt"),
            )
            .distinct()
        )
        sample_df = top_n_per_key(
            excerpts_df,
            ["lang"],
            [deterministic_uniform("excerpt")],
            sample_texts,
            "rank",
        )
        content_by_lang = defaultdict(bytes)
        for lang, _, excerpt in sorted(
            sample_df.select("lang", "rank", "excerpt").collect()
        ):
            content_by_lang[lang] += _words(excerpt.decode(errors="replace"))
        return cls(dict(content_by_lang))

    def predict(self, text: Column | str, min_margin: float = MIN_MARGIN) -> Column:
        """Return a struct of ``lang_pred``, ``score``, ``margin`` and ``rejected``, computed on the full text.

        ``margin`` is the fraction of bytes the best language saves over the runner-up (1 if there is none), and
        ``score`` maps it to the range 0 to 1. Margins below ``min_margin`` are ``rejected``. Ties are broken
        alphabetically. Null text, text with no letters, or a model with no languages yields a rejected ``und``.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return map_texts(
            text,
            lambda texts: broadcast_model.value._predict(texts, min_margin),
            _PREDICTION,
        )

    @cached_property
    def _compressors(self) -> dict[str, zstandard.ZstdCompressor]:
        return _get_compressors(self.dictionaries)

    @cached_property
    def _slice_compressors(self) -> list[dict[str, zstandard.ZstdCompressor]]:
        def get_slice(content: bytes, slice_idx: int) -> bytes:
            start, end = (
                len(content) * boundary // _DICTIONARY_SLICES
                for boundary in (slice_idx, slice_idx + 1)
            )
            return content[start:end]

        return [
            _get_compressors(
                {
                    lang: get_slice(content, slice_idx)
                    for lang, content in self.dictionaries.items()
                }
            )
            for slice_idx in range(_DICTIONARY_SLICES)
        ]

    def _best(self, text: str) -> tuple[str, float]:
        if not self.dictionaries or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        normalized = _words(text)
        chunks = [
            normalized[start : start + _PART_BYTES] + _PADDING
            for start in range(0, len(normalized), _PART_BYTES)
        ]
        (best_size, lang), *runners_up = _rank_by_compressed_size(
            chunks, self._compressors
        )
        if runners_up and runners_up[0][0] - best_size < _CLEAR_LEAD_BYTES:
            (best_size, lang), *runners_up = _rank_by_compressed_size(
                chunks, self._compressors, *self._slice_compressors
            )
        return lang, 1 - best_size / runners_up[0][0] if runners_up else 1.0

    def _predict(self, texts: pa.Array, min_margin: float) -> pa.Array:
        predictions = [
            self._best(text.decode(errors="replace")) for text in texts.to_pylist()
        ]
        margins = np.array([margin for _, margin in predictions])
        fields = {
            "lang_pred": pa.array([lang for lang, _ in predictions], pa.string()),
            "score": pa.array(margins / (margins + _MARGIN_OF_HALF_SCORE)),
            "margin": pa.array(margins),
            "rejected": pa.array(
                [
                    lang == UNDETERMINED or margin < min_margin
                    for lang, margin in predictions
                ],
                pa.bool_(),
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def filter_identified_language(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Drop rows whose language prediction for ``text`` is rejected, preserving all columns."""
    return docs.filter(~model.predict("text", min_margin)["rejected"])


def _get_compressors(
    dictionaries: dict[str, bytes],
) -> dict[str, zstandard.ZstdCompressor]:
    max_dict_size = max(map(len, dictionaries.values()), default=0)
    params = zstandard.ZstdCompressionParameters.from_level(
        _LEVEL, source_size=_PART_BYTES, dict_size=max_dict_size, min_match=4
    )
    compressors = {}
    for lang, content in dictionaries.items():
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        compressors[lang] = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        )
    return compressors


def _rank_by_compressed_size(
    chunks: list[bytes], *compressors: dict[str, zstandard.ZstdCompressor]
) -> list[tuple[int, str]]:
    """Return ``(size, lang)`` pairs in ascending order, summing sizes over all chunks and compressors per language."""
    return sorted(
        (
            sum(
                len(by_language[lang].compress(chunk))
                for by_language in compressors
                for chunk in chunks
            ),
            lang,
        )
        for lang in compressors[0]
    )


def _words(text: str) -> bytes:
    """Normalize text to lowercase, space-delimited words.

    Case, digits and ASCII punctuation carry little language signal and would favor noisy dictionaries.
    """
    return b" %b " % b" ".join(
        text.lower().encode().translate(_ASCII_NON_LETTERS_TO_SPACE).split()
    )
