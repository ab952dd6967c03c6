import math
import random
import re

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents, read_sample_rows
from tests.support import assert_same_rows, collect_tuples
from tradelake.llm.license_notices import FAMILIES, NOTICES, Template
from tradelake.llm.licenses import scan_licenses
from tradelake.llm.queries import license_report

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def split_words(text):
    return re.findall(
        "[0-9a-z\x80-\U0010ffff]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def reference_base_report(text):
    words = split_words(text)
    matches = [
        (i, label)
        for phrase, label in PHRASES.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    positions = [i for i, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(positions),
        min(positions, default=None),
        max(positions, default=None),
        labels,
    )


def brute_force_alignments(texts, templates):
    """Align every template at every offset of every text and yield the matches."""
    tokenized = [split_words(text) for text in texts]
    for template_index, template in enumerate(templates):
        template_words = split_words(template.text)
        weights = [
            1
            + math.log(
                (1 + len(texts)) / (1 + sum(word in words for words in tokenized))
            )
            for word in template_words
        ]
        key_phrases = [
            f" {' '.join(split_words(phrase))} "
            for phrase in template.key_phrases or [template.text]
        ]
        for doc_id, words in enumerate(tokenized):
            word_by_pos = dict(enumerate(words))
            for start in range(-len(template_words), len(words)):
                aligned = [
                    word if word_by_pos.get(start + i) == word else "_"
                    for i, word in enumerate(template_words)
                ]
                score = sum(
                    weight for weight, word in zip(weights, aligned) if word != "_"
                ) / sum(weights)
                if score >= 0.7 and all(
                    phrase in f" {' '.join(aligned)} " for phrase in key_phrases
                ):
                    yield doc_id, template_index, template.label, start, score


def test_sample_matches_brute_force_without_python_udfs_or_shuffle(spark, sample):
    report = license_report(spark, sample)
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        report._jdf.queryExecution().executedPlan().toString(),
    )
    rows = collect_tuples(report)
    expected = [
        (doc["doc_id"], *reference_base_report(doc["text"]))
        for doc in read_sample_rows(sample, "documents")
    ]
    assert_same_rows([row[:6] for row in rows], expected)
    assert {"", "mit", "apache-2.0", "cc-by,cc-by-nc", "gpl,gpl-3.0", "reserved"} <= {
        row[6] for row in rows
    }


def test_edge_case_texts_match_brute_force(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "CC cc-BY_cc\nby",
        "ALL\tRIGHTS...RESERVED",
        "all rights reserved",
        "cc by " * 5000,
        "by cc",
    ]
    ids = [None, 1, 1, *range(3, len(texts))]
    documents(spark, texts, ids).write.parquet(str(tmp_path / "documents.parquet"))
    rows = collect_tuples(license_report(spark, str(tmp_path)))
    assert_same_rows(
        [row[:6] for row in rows],
        [(doc_id, *reference_base_report(text)) for doc_id, text in zip(ids, texts)],
    )


def test_indexed_scan_matches_brute_force_on_corrupted_notices(spark):
    # The corruption is synthetic.
    rng = random.Random(0)
    templates = (*FAMILIES, *NOTICES)
    texts = [
        " ".join(
            rng.choices([word, "other", ""], [20, 2, 1])[0]
            for word in split_words(template.text)
        )
        for template in templates * 12
    ]
    matches_df = scan_licenses(documents(spark, texts)).selectExpr(
        "doc_id", "inline(matches)"
    )
    expected = list(brute_force_alignments(texts, templates))
    assert any(score < 0.9 for *_, score in expected) and any(
        start < 0 for *_, start, _ in expected
    )
    assert_same_rows(collect_tuples(matches_df), expected)


def test_reads_corpus_once_and_materializes_only_candidate_texts(spark, tmp_path):
    texts = [
        "All rights reserved.",
        "reserved all the rights",
        "all rights",
        "the terms of this license",
        None,
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    input_files = license_report(spark, str(tmp_path)).inputFiles()
    assert not any("documents.parquet" in path for path in input_files)
    candidates = collect_tuples(
        spark.read.parquet(*input_files), "doc_id", "candidate_text"
    )
    assert_same_rows(candidates, enumerate([*texts[:2], None, None, None]))


@pytest.mark.parametrize(
    "further", [[], [Template("x", "Licence École"), Template("y", "licence école")]]
)
def test_matching_is_case_insensitive_for_ascii_only(spark, further):
    # These look-alike notices are synthetic.
    texts = [
        "Creative Commons Attribution-ShareAli\N{KELVIN SIGN}e",
        "é CREATIVE COMMONS ATTRIBUTION-SHAREALIKE",
        "under the MİT License",
        "\N{KELVIN SIGN} UNDER a MIT LICENSE",
        "LICENCE ÉCOLE",
        "licence école",
        "the the",
        "",
        None,
    ]
    templates = (*NOTICES, *further)
    scanned_df = scan_licenses(documents(spark, texts), templates)
    assert_same_rows(
        collect_tuples(scanned_df, "doc_id", "n_words"),
        enumerate(len(split_words(text)) for text in texts),
    )
    assert_same_rows(
        collect_tuples(scanned_df.selectExpr("doc_id", "inline(matches)")),
        brute_force_alignments(texts, templates),
    )


def test_only_kelvin_sign_lowercases_to_ascii(spark):
    non_ascii_chars = [
        chr(code) for code in range(0x80, 0x110000) if not 0xD800 <= code <= 0xDFFF
    ]
    ((lowercased,),) = collect_tuples(
        documents(spark, [" ".join(non_ascii_chars)]).selectExpr("lower(text)")
    )
    pairs = zip(non_ascii_chars, lowercased.split(" "), strict=True)
    assert [char for char, lower_char in pairs if lower_char.isascii()] == [
        "\N{KELVIN SIGN}"
    ]


def test_empty_table_has_no_matches(spark):
    assert scan_licenses(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "template", [Template("x", "word"), Template("x", "two words", ("absent",))]
)
def test_scan_raises_on_invalid_templates(spark, template):
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(documents(spark, []), [template])
