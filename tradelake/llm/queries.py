"""Corpus queries with default settings. Each takes a SparkSession and a directory of Parquet tables.

The input tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality), ``benchmark`` (item_id, text)
and ``pages`` (page_id, url, html). Both classifiers hold out one fold of the documents for evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.decontamination import find_contamination
from tradelake.llm.language import LanguageModel
from tradelake.llm.license_notices import FAMILIES, NOTICES
from tradelake.llm.licenses import scan_licenses
from tradelake.llm.packing import split_documents, pack_pieces
from tradelake.llm.quality import MIN_SCORE, QualityModel
from tradelake.llm.sampling import in_fold
from tradelake.llm.simhash import near_duplicate_groups
from tradelake.llm.token_counts import token_count
from tradelake.llm.tokenizer_files import open_tokenizer
from tradelake.llm.vocabulary import Vocabulary
from tradelake.llm.web_archive import archive_inventory, archive_pages
from tradelake.sources.scratch import create_scratch_folder

TOKEN_LIMIT = 512
END_OF_DOCUMENT_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fit_language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Train the language model's compression dictionaries, excluding the holdout fold."""
    return LanguageModel.fit(
        read_table(spark, data_dir, "documents").filter(~_is_language_holdout())
    )


def fit_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier, excluding labels in the holdout fold."""
    labels_df = read_table(spark, data_dir, "labels").filter(~_is_quality_holdout())
    return QualityModel.fit(read_table(spark, data_dir, "documents"), labels_df)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language by best compression, flagging predictions with a low margin."""
    prediction = fit_language_model(spark, data_dir).predict("text").alias("prediction")
    predictions_df = read_table(spark, data_dir, "documents").select(
        "doc_id", prediction
    )
    return predictions_df.select(
        "doc_id", _is_language_holdout().alias("held_out"), "prediction.*"
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``TOKEN_LIMIT``."""
    counts_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_count("text", open_tokenizer(tokenizer_file)).alias("n_tokens"),
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    chunks_df = split_documents(
        read_table(spark, data_dir, "documents"),
        Vocabulary(tokenizer_file),
        END_OF_DOCUMENT_ID,
    )
    return pack_pieces(chunks_df.drop("ids"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, and whether it meets ``MIN_SCORE``."""
    score = fit_quality_model(spark, data_dir).score("text").alias("score")
    scored_df = read_table(spark, data_dir, "documents").select(
        "doc_id", _is_quality_holdout().alias("held_out"), score
    )
    return scored_df.withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license family (``base``) match positions, all license labels and top match score."""
    scan_df = scan_licenses(
        read_table(spark, data_dir, "documents"), (*FAMILIES, *NOTICES)
    )
    return scan_df.withColumn(
        "base", F.filter("matches", lambda match: match["template"] < len(FAMILIES))
    ).selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(base) AS bigint) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(matches.label)), ',') AS labels",
        "coalesce(array_max(matches.score), 0D) AS score",
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated word count, matched benchmark items and longest verbatim match."""
    matches_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return matches_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS bigint) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "coalesce(array_max(matches.length), 0) AS longest_match",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in a scratch directory, then read them back and return the record inventory."""
    archive_dir = str(create_scratch_folder(spark, "warc"))
    archive_pages(read_table(spark, data_dir, "pages"), archive_dir)
    return archive_inventory(spark, archive_dir)


def _is_language_holdout() -> Column:
    return in_fold("doc_id", folds=3, fold=1)


def _is_quality_holdout() -> Column:
    return in_fold("doc_id", folds=4, fold=2)
