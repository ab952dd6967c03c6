import zlib

import numpy as np

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
)
from tests.support import create_df, collect_tuples
from tradelake.llm.additive_model import AdditiveModel
from tradelake.llm.quality import FEATURES, QualityModel, keep_good, text_features
from tradelake.llm.queries import quality_scores, read_table


def test_predicts_held_out_labels(spark, sample):
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(sample, "labels")
    }
    rows = quality_scores(spark, sample).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct) > 50


def test_rejects_unseen_low_quality_pattern_and_keeps_short_texts(spark, sample):
    is_repetitive = text_features("text")[FEATURES.index("stuttered_word_share")] > 0.5
    docs = read_table(spark, sample, "documents").filter(~is_repetitive)
    model = QualityModel.fit(docs, read_table(spark, sample, "labels"))
    # These texts are synthetic.
    texts = [
        "Word " * 400 + "end.",
        "Echo. " * 150,
        "That is it.",
        "The rain has stopped at last.",
    ]
    assert collect_tuples(keep_good(documents(spark, texts), model), "doc_id") == [
        (2,),
        (3,),
    ]


def test_pairwise_term_learns_feature_interaction():
    features = np.random.default_rng(0).normal(size=(6000, 5))
    labels = ((features[:, 1] > 0.3) != (features[:, 3] > -0.2)).astype(float)
    model = AdditiveModel.fit(features[:4000], labels[:4000])
    main_effects_model = AdditiveModel(model.intercept, model.terms[:5])
    assert model.terms[5].features == (1, 3)
    assert np.mean((model.probability(features[4000:]) > 0.5) == labels[4000:]) > 0.93
    assert (
        np.mean(
            (main_effects_model.probability(features[4000:]) > 0.5) == labels[4000:]
        )
        < 0.8
    )


def test_text_features_match_known_values(spark):
    (values,), (null_text_values,) = collect_tuples(
        documents(spark, ["go go Go!\n\nGo 42.", None]), text_features("text")
    )
    features = dict(zip(FEATURES, values, strict=True))
    assert (
        features["words"],
        features["stuttered_word_share"],
        features["finished_line_share"],
    ) == (5, 0.2, 0.5)
    assert (features["digit_share"], features["symbol_share"]) == (2 / 17, 1 / 17)
    assert null_text_values == [0] * len(FEATURES)


def test_handles_edge_case_labels_and_rows(spark):
    # The low-quality texts are synthetic.
    good_texts = [f"{generate_text(seed, 30 + seed)}." for seed in range(20)]
    bad_texts = [text.replace(" ", "### ") for text in good_texts]
    docs = documents(
        spark,
        [*good_texts, *bad_texts, good_texts[0], good_texts[1]],
        [*range(40), 0, None],
    )
    labels = create_df(
        spark,
        doc_id=[*range(40), 0, 1, 2, None, 99],
        quality=[1] * 20 + [0] * 20 + [1, None, 7, 0, 0],
    )
    model = QualityModel.fit(docs, labels, sample_rows=30)
    filtered_df = keep_good(docs, model)
    assert filtered_df.columns == docs.columns
    assert [doc_id for (doc_id,) in collect_tuples(filtered_df, "doc_id")] == [
        *range(20),
        0,
        None,
    ]
    scores = [
        score
        for (score,) in collect_tuples(
            documents(spark, EDGE_CASE_TEXTS), model.score("text")
        )
    ]
    assert scores[0] == scores[1] and all(0 <= score <= 1 for score in scores)


def test_scores_default_to_one_half_without_labels(spark):
    empty_df = documents(spark, [])
    model = QualityModel.fit(empty_df, empty_df.selectExpr("doc_id", "1 AS quality"))
    assert collect_tuples(documents(spark, ["text", None]), model.score("text")) == [
        (0.5,),
        (0.5,),
    ]


def test_model_fit_on_single_class_and_constant_features_predicts_that_class():
    model = AdditiveModel.fit(np.ones((50, 3)), np.ones(50))
    assert model.probability(np.zeros((1, 3)))[0] > 0.95
