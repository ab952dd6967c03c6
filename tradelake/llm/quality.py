"""Text quality classifier: an additive model with pairwise interactions over full-text statistics.

Ratio features are passed to the model as deviations from the median of good texts, along with their total absolute
deviation. All kinds of low-quality text have a large total, so boosting starts with that feature's lookup table.
This also catches kinds that are missing from the labels.
"""

from __future__ import annotations

import operator
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.llm.additive_model import AdditiveModel
from tradelake.llm.sampling import bounded_sample
from tradelake.llm.workers import map_texts
from tradelake.sources.scratch import materialized

SAMPLE_ROWS = 30_000
MIN_SCORE = 0.7

_PROSE_PUNCTUATION = ".,;:'\"()-?"
_BYTE_CLASSES = {
    "lower_case_share": string.ascii_lowercase.encode(),
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "white_space_share": string.whitespace.encode(),
    "prose_mark_share": _PROSE_PUNCTUATION.encode(),
    "symbol_share": bytes(
        ord(char) for char in string.punctuation if char not in _PROSE_PUNCTUATION
    ),
    "non_ascii_share": bytes(range(128, 256)),
}
_CLASS_MEMBERS = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_CLASSES.values()],
    np.int64,
)
_SIZE_FEATURES = ("words", "bytes_per_word", "words_per_line")
_SHARE_FEATURES = (
    "distinct_word_share",
    "commonest_word_share",
    "stuttered_word_share",
    "distinct_line_share",
    "finished_line_share",
    *_BYTE_CLASSES,
)
FEATURES = (*_SIZE_FEATURES, *_SHARE_FEATURES)
# Index of the total deviation in the model's input vector.
_TOTAL_DEVIATION_INDEX = len(FEATURES)
# Ratios are noisy for short texts, so deviations are down-weighted. At this word count the weight is 0.5.
_HALF_WEIGHT_WORD_COUNT = 20


@dataclass(frozen=True)
class QualityModel:
    """Lookup tables over ``FEATURES`` and their total deviation; a few kilobytes regardless of training set size."""

    tables: AdditiveModel
    typical_shares: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS
    ) -> QualityModel:
        """Train on up to ``sample_rows`` rows to predict ``labels.quality`` from ``docs.text``, joined on ``doc_id``.

        Sampling is by ID, so features are computed only for sampled texts. Labels other than 0 and 1, null IDs and
        labels with no matching document are ignored. Rows are deduplicated.
        """
        valid_labels_df = (
            labels.select("doc_id", "quality").filter("quality IN (0, 1)").distinct()
        )
        with materialized(
            valid_labels_df.join(docs.select("doc_id"), "doc_id", "left_semi")
        ) as matched_labels_df:
            sample_df = docs.select("doc_id", "text").join(
                F.broadcast(bounded_sample(matched_labels_df, sample_rows)), "doc_id"
            )
            features_df = sample_df.select(
                "doc_id", "quality", text_features("text").alias("features")
            ).distinct()
            training_table = (
                features_df.orderBy(*features_df.columns).limit(sample_rows).toArrow()
            )
        features = (
            training_table["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(FEATURES))
        )
        is_good = training_table["quality"].to_numpy() == 1
        median_ratios = (
            np.median(features[is_good, len(_SIZE_FEATURES) :], axis=0)
            if is_good.any()
            else np.zeros(len(_SHARE_FEATURES))
        )
        return cls(
            AdditiveModel.fit(
                _to_deviations(features, median_ratios),
                is_good.astype(float),
                (_TOTAL_DEVIATION_INDEX,),
            ),
            median_ratios,
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is good. Null is scored as empty; a model fit without labels gives 0.5."""
        return map_texts(text, self._score, "double")

    def _score(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            self.tables.probability(
                _to_deviations(_extract_feature_matrix(texts), self.typical_shares)
            )
        )


def keep_good(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose ``text`` scores at least ``min_score``, preserving all columns."""
    return docs.filter(model.score("text") >= min_score)


def text_features(text: Column | str) -> Column:
    """Return the feature vector in ``FEATURES`` order. All values are 0 for null or empty text."""
    return map_texts(
        text,
        lambda texts: pa.array(
            list(_extract_feature_matrix(texts)), pa.list_(pa.float64())
        ),
        "array<double>",
    )


def _to_deviations(features: np.ndarray, median_ratios: np.ndarray) -> np.ndarray:
    """Return the raw size features, length-weighted ratio deviations and total absolute deviation."""
    sizes, ratios = np.hsplit(features, [len(_SIZE_FEATURES)])
    word_counts = sizes[:, [_SIZE_FEATURES.index("words")]]
    deviations = (
        (ratios - median_ratios) * word_counts / (word_counts + _HALF_WEIGHT_WORD_COUNT)
    )
    return np.asfortranarray(
        np.column_stack([sizes, deviations, np.abs(deviations).sum(axis=1)])
    )


def _extract_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.array(
        [_extract_features(text) for text in texts.to_pylist()], float
    ).reshape(-1, len(FEATURES))


def _extract_features(text: bytes) -> list[float]:
    words = text.split()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    word_freqs = Counter(words)
    word_count = max(len(words), 1)
    line_count = max(len(lines), 1)
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return [
        len(words),
        len(text) / word_count,
        len(words) / line_count,
        len(word_freqs) / word_count,
        max(word_freqs.values(), default=0) / word_count,
        sum(map(operator.eq, words, words[1:])) / word_count,
        len(set(lines)) / line_count,
        sum(line.endswith((b".", b"?", b'"')) for line in lines) / line_count,
        *(_CLASS_MEMBERS @ byte_counts / max(len(text), 1)).tolist(),
    ]
