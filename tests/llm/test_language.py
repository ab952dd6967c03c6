import zlib

import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, documents, read_sample_rows
from tests.support import collect_tuples
from tradelake.llm import language
from tradelake.llm.language import LanguageModel, filter_identified_language
from tradelake.llm.queries import document_languages, fit_language_model

ENGLISH = "the weather was fine and the children played outside with their friends until the evening came"
GERMAN = "das wetter war schön und die kinder spielten draußen mit ihren freunden bis der abend kam"
MODEL = LanguageModel({"en": f" {ENGLISH} ".encode(), "de": f" {GERMAN} ".encode()})


def predict_languages(spark, model, texts):
    rows = documents(spark, texts).select("doc_id", model.predict("text")).collect()
    return [prediction for _, prediction in sorted(rows)]


def test_identifies_language_of_held_out_documents(spark, sample):
    labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(sample, "documents")
    }
    rows = document_languages(spark, sample).collect()
    held_out = [row for row in rows if row.held_out]
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.97 * len(
        held_out
    )
    assert sum(row.rejected for row in rows) <= 0.02 * len(labels) == 0.02 * len(rows)
    assert all(0 <= row.score <= 1 for row in rows)


def test_identifies_language_of_most_two_word_texts(spark, sample):
    held_out = [
        row
        for row in read_sample_rows(sample, "documents")
        if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
    ]
    bigrams = [
        " ".join(words[len(words) // 2 :][:2])
        for words in (row["text"].split() for row in held_out)
    ]
    predictions = predict_languages(spark, fit_language_model(spark, sample), bigrams)
    assert sum(
        pred.lang_pred == row["lang"] for pred, row in zip(predictions, held_out)
    ) >= 0.95 * len(held_out)
    assert sum(pred.rejected for pred in predictions) <= 0.04 * len(held_out)


def test_dictionaries_too_small_to_slice_still_tie(spark):
    assert tuple(
        predict_languages(spark, LanguageModel({"a": b"  ", "b": b""}), ["word"])[0]
    ) == ("a", 0, 0, True)


def test_only_texts_without_letters_are_undetermined(spark):
    predictions = predict_languages(spark, MODEL, EDGE_CASE_TEXTS)
    assert [tuple(row) for row in predictions[:4]] == [("und", 0, 0, True)] * 4
    assert {row.lang_pred for row in predictions[4:]} <= {"en", "de"}


def test_prediction_accounts_for_end_of_long_text(spark):
    (prediction,) = predict_languages(
        spark, MODEL, [f"{ENGLISH} " * 2000 + f"{GERMAN.upper()} " * 6000]
    )
    assert (prediction.lang_pred, prediction.rejected) == ("de", False)


def test_tie_is_broken_alphabetically_and_rejected(spark):
    tied_model = LanguageModel({"b": ENGLISH.encode(), "a": ENGLISH.encode()})
    assert tuple(predict_languages(spark, tied_model, [ENGLISH])[0]) == (
        "a",
        0,
        0,
        True,
    )


def test_filter_preserves_columns_and_duplicate_rows(spark):
    docs = documents(
        spark, [ENGLISH, ENGLISH, None, "qqqq zzzz", GERMAN], [1, 1, 2, 3, None]
    )
    filtered_df = filter_identified_language(docs, MODEL)
    assert filtered_df.columns == docs.columns
    assert collect_tuples(filtered_df, "doc_id") == [(1,), (1,), (None,)]


def test_fit_ignores_nulls_and_duplicates_and_respects_sample_limit(spark):
    texts = (
        [ENGLISH] * 5
        + [None, "unlabelled"]
        + [f"{GERMAN} {'z' * i}" for i in range(1, 60)]
    )
    lang = F.expr("CASE WHEN doc_id < 6 THEN 'en' WHEN doc_id > 6 THEN 'de' END")
    model = LanguageModel.fit(
        documents(spark, texts).withColumn("lang", lang), sample_texts=5
    )
    assert set(model.dictionaries) == {"en", "de"}
    assert model.dictionaries["en"] == MODEL.dictionaries["en"]
    assert model.dictionaries["de"].count(b"wetter") == 5


def test_model_fit_on_empty_table_rejects_all_texts(spark):
    model = LanguageModel.fit(documents(spark, []).withColumn("lang", F.lit("en")))
    assert tuple(predict_languages(spark, model, [ENGLISH])[0]) == ("und", 0, 0, True)


def test_fit_raises_on_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        LanguageModel.fit(
            documents(spark, ["a", "b", "c"]).withColumn("lang", F.col("text"))
        )
