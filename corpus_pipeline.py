"""Pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory, which it uses to fit
its model or read the benchmark. All stages except the last filter rows and preserve the input schema.
Empty input produces empty output. Duplicate rows are treated identically until near-deduplication keeps one.

Usage: ``spark-submit corpus_pipeline.py TABLES WORK_FOLDER``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tradelake.llm.decontamination import remove_contaminated
from tradelake.llm.language import filter_identified_language
from tradelake.llm.packing import split_documents, pack_pieces
from tradelake.llm.quality import keep_good
from tradelake.llm.queries import (
    END_OF_DOCUMENT_ID,
    fit_language_model,
    fit_quality_model,
    read_table,
)
from tradelake.llm.simhash import drop_near_duplicates
from tradelake.llm.vocabulary import Vocabulary
from tradelake.session import session_builder
from tradelake.sources.location import Location
from tradelake.sources.scratch import create_scratch_folder


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose compression-based language ID is inconclusive, including null or letterless texts."""
    return filter_identified_language(docs, fit_language_model(spark, sf_dir))


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold. Null text is scored as an empty string."""
    return keep_good(docs, fit_quality_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate group. Texts without words form one group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark passages. Null texts never match."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs and sequence position. Null text is treated as empty."""
    return pack_pieces(split_documents(docs, Vocabulary(), END_OF_DOCUMENT_ID))


STAGES = [
    ("language_id", filter_by_language),
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, work_folder: str | None = None) -> DataFrame:
    """Apply all stages to ``documents``, writing each result to shared storage and reading it back.

    Outputs are stored by stage name in ``work_folder``, or in scratch space if it is not set. An interrupted run
    resumes after the last completed stage in ``work_folder``, so use a separate work folder for each corpus.
    """
    work_dir = (
        Location(spark, work_folder)
        if work_folder
        else create_scratch_folder(spark, "corpus")
    )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if (output_dir := _find_committed_output(work_dir, name)) is None:
            output_dir = work_dir.fresh_child(name)
            stage(spark, docs, sf_dir).write.parquet(str(output_dir))
        docs = spark.read.parquet(str(output_dir))
    return docs


def _find_committed_output(work_dir: Location, stage_name: str) -> Location | None:
    """Return a stage output with a ``_SUCCESS`` marker, if any. Each attempt writes to its own directory."""
    attempts = (
        work_dir / name
        for name in work_dir.names()
        if name.startswith(f"{stage_name}-")
    )
    return next(
        (attempt for attempt in attempts if (attempt / "_SUCCESS").exists()), None
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "work_folder",
        help="where each stage's result stays; name it again to resume a stopped run",
    )
    args = parser.parse_args(argv)
    pieces = run(session_builder().getOrCreate(), args.tables, args.work_folder)
    pieces.selectExpr(
        "count_if(piece = 0) documents",
        "sum(length) tokens",
        "count_if(offset = 0) sequences",
    ).show()


if __name__ == "__main__":
    main()
