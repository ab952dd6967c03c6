import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    read_sample_rows,
)
from tests.support import Stopped, assert_same_rows, collect_tuples
from tradelake.sources.scratch import materialize


def test_each_stage_removes_its_injected_bad_rows(spark, sample):
    good_ids = {
        row["doc_id"]
        for row in read_sample_rows(sample, "labels")
        if row["quality"] == 1
    }
    items = [row["text"] for row in read_sample_rows(sample, "benchmark")]
    texts = (
        row["text"]
        for row in read_sample_rows(sample, "documents")
        if row["doc_id"] in good_ids and row["lang"] == "en"
    )
    clean = [
        text
        for text in dict.fromkeys(texts)
        if len(text) > 3000 and not any(item[:40] in text for item in items)
    ]
    # The low-quality texts, duplicates and benchmark contamination are synthetic.
    bad_rows_by_stage = {
        "language_id": [(100, None), (101, ""), (102, "12345")],
        "quality_classifier": [(110, clean[5].replace(" ", "### "))],
        "simhash_near_dedup": [
            (120, clean[0]),
            (121, clean[1].replace(" ", "  ", 3)),
            (None, clean[2]),
        ],
        "benchmark_decontamination": [(130, f"{clean[6]}\n{items[0]}")],
    }
    rows = [
        *enumerate(clean[:5]),
        (0, clean[0]),
        *(row for stage_rows in bad_rows_by_stage.values() for row in stage_rows),
    ]
    extra_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, 1)
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text, **extra_columns} for doc_id, text in rows]
    )
    docs, expected_ids = spark.createDataFrame(table).coalesce(2), {
        doc_id for doc_id, _ in rows
    }

    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        docs = materialize(stage(spark, docs, sample))
        expected_ids -= {doc_id for doc_id, _ in bad_rows_by_stage[name]}
        assert docs.columns == table.column_names
        assert {row.doc_id for row in docs.collect()} == expected_ids, name
    assert sorted(
        row.doc_id for row in pack(spark, docs, sample).filter("piece = 0").collect()
    ) == [0, 1, 2, 3, 4]


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, sample, tmp_path, monkeypatch
):
    def fail_stage(*_):
        raise Stopped

    expected = collect_tuples(corpus_pipeline.run(spark, sample))
    stages = corpus_pipeline.STAGES
    failing_stages = [(name, fail_stage) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(Stopped):
        corpus_pipeline.run(spark, sample, str(tmp_path / "work"))
    (tmp_path / "work" / f"{stages[2][0]}-unfinished").mkdir()

    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    corpus_pipeline.main([sample, str(tmp_path / "work")])
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages)
    assert_same_rows(
        collect_tuples(corpus_pipeline.run(spark, sample, str(tmp_path / "work"))),
        expected,
    )


def test_output_is_empty_without_labels(spark, sample, tmp_path):
    for name in ("labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{sample}/{name}.parquet").slice(0, 0),
            tmp_path / f"{name}.parquet",
        )
    edge_case_rows = [
        {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    schema = pq.read_schema(f"{sample}/documents.parquet")
    pq.write_table(
        pa.Table.from_pylist(edge_case_rows, schema), tmp_path / "documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
