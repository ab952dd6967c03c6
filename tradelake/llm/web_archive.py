"""Write web pages to deduplicated WARC archives and restore them."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.warc_source import read_warc, write_warc
from tradelake.llm.workers import as_bytes
from tradelake.operators.hot_keys import salted_join
from tradelake.sources.scratch import materialize

# Below this payload size, a revisit record saves almost no space.
MIN_REVISIT_BYTES = 1000

# Standard WARC profile URI for revisits identified by payload digest.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_ID = "CAST(headers['page-id'] AS bigint) AS page_id"
_ORIGINAL_ID = "CAST(headers['refers-to-page-id'] AS bigint) AS refers_to"
_DECLARED_DIGEST = "substring_index(payload_digest, ':', -1) AS payload_digest"


def archive_pages(
    pages: DataFrame,
    archive_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, including duplicate rows.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is stored as
    a response and the others as revisits of it. Null html becomes an empty payload, a null url becomes
    ``about:blank``, and a page with a null id is always a response. Duplicates are detected by digest, so a
    duplicate group is never shuffled into a single task.
    """
    payloads = pages.select(
        F.col("page_id").cast("bigint"), "url", as_bytes("html").alias("payload")
    )
    payloads = payloads.withColumn("digest", F.sha1("payload"))
    digests = materialize(
        payloads.filter(F.length("payload") >= min_revisit_bytes).select(
            "page_id", "digest"
        )
    )
    originals = digests.groupBy("digest").agg(
        F.max("page_id").alias("original"), F.min("page_id").alias("earliest")
    )
    duplicates = salted_join(
        digests,
        originals.filter("earliest < original"),
        ["digest"],
        spread_by="page_id",
    )
    revisits = materialize(
        duplicates.filter("page_id < original")
        .select("page_id", "digest", "original")
        .distinct()
    )

    is_revisit = F.col("original").isNotNull()
    headers = {
        "Page-ID": F.col("page_id"),
        "Refers-To-Page-ID": F.col("original"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
    }
    http_headers = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.length("payload"),
    }
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = payloads.join(revisits, ["page_id", "digest"], "left").select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("page_id", warc_date).alias("record_id"),
        F.lit(warc_date).alias("date"),
        F.coalesce("url", F.lit("about:blank")).alias("target_uri"),
        F.concat(F.lit("sha1:"), "digest").alias("payload_digest"),
        F.when(is_revisit, _record_id("original", warc_date)).alias("refers_to"),
        _as_map(headers).alias("headers"),
        F.lit(200).alias("http_status"),
        _as_map(http_headers).alias("http_headers"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )
    write_warc(records, archive_dir)


def archive_inventory(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` per archived page.

    Response sizes and digests are recomputed from the payload. Revisits have none, so their declared values are used.
    """
    responses = _read_records_by_type(
        spark, archive_dir, "response", "payload"
    ).selectExpr(
        _PAGE_ID,
        "CAST(length(payload) AS bigint) AS payload_bytes",
        "sha1(payload) AS payload_digest",
        "record_type",
        _ORIGINAL_ID,
    )
    declared_size = "CAST(http_headers['content-length'] AS bigint) AS payload_bytes"
    revisits = _read_records_by_type(
        spark, archive_dir, "revisit", "http_headers", "payload_digest"
    )
    return responses.union(
        revisits.selectExpr(
            _PAGE_ID, declared_size, _DECLARED_DIGEST, "record_type", _ORIGINAL_ID
        )
    )


def restore_pages(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for every archived page, resolving revisits to their responses."""
    responses = _read_records_by_type(
        spark, archive_dir, "response", "record_id", "target_uri", "payload"
    ).selectExpr(
        "record_id", _PAGE_ID, "target_uri AS url", "CAST(payload AS string) AS html"
    )
    revisits = _read_records_by_type(
        spark, archive_dir, "revisit", "refers_to", "target_uri"
    )
    revisits = materialize(
        revisits.selectExpr("refers_to AS record_id", _PAGE_ID, "target_uri AS url")
    )
    originals = responses.join(
        revisits.select("record_id").distinct(), "record_id"
    ).select("record_id", "html")
    resolved = salted_join(
        revisits, originals.distinct(), ["record_id"], spread_by="page_id", how="left"
    )
    return responses.unionByName(resolved).drop("record_id")


def _read_records_by_type(
    spark: SparkSession, archive_dir: str, record_type: str, *columns: str
) -> DataFrame:
    return read_warc(
        spark,
        archive_dir,
        ("record_type", "headers", *columns),
        F.col("record_type") == record_type,
    )


def _record_id(page_id_col: str, warc_date: str) -> Column:
    """Build a name-based UUID, so a revisit can derive its response's id and task retries are deterministic."""
    hex_digest = F.sha1(
        F.concat_ws(" ", F.lit(warc_date), F.col(page_id_col).cast("string"), "digest")
    )
    return F.regexp_replace(
        hex_digest,
        "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*",
        "<urn:uuid:$1-$2-5$3-8$4-$5>",
    )


def _as_map(headers: dict[str, Column]) -> Column:
    return F.map_from_arrays(
        F.lit(list(headers)),
        F.array(*(value.cast("string") for value in headers.values())),
    )
