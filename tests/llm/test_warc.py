"""All pages, URLs and corrupt archives in these tests are synthetic."""

import base64
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, run_sql
from tests.support import assert_same_rows, create_df, collect_tuples
from tradelake.llm.queries import archived_pages
from tradelake.llm.queries_sql import ARCHIVED_PAGES
from tradelake.llm.warc_records import DamagedArchiveError, encode_record, read_records
from tradelake.llm.warc_source import (
    find_corrupt_ranges,
    index_warc,
    read_warc,
    write_warc,
)
from tradelake.llm.web_archive import archive_inventory, archive_pages, restore_pages
from tradelake.operators import hot_keys

DIGEST = hashlib.sha1(b"hello world")
CHUNKED_RESPONSE = b"HTTP/1.1 404 Not Found\r\nTransfer-Encoding: chunked\r\n\r\n5\r\nhello\r\n6;x=y\r\n world\r\n0\r\n\r\n"


def build_warc_record(record_type, block, *headers):
    header_text = "\r\n".join(
        [
            "WARC/1.0",
            f"WARC-Type: {record_type}",
            *headers,
            f"content-length: {len(block)}",
        ]
    )
    return b"%b\r\n\r\n%b\r\n\r\n" % (header_text.encode(), block)


THIRD_PARTY_RECORDS = [
    build_warc_record(
        "warcinfo", b"software: none", "X-Note: folded\r\n\tline", "X-Note: twice"
    ),
    build_warc_record(
        "response",
        CHUNKED_RESPONSE,
        "WARC-Target-URI: http://example.org/a",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(DIGEST.digest()).decode()}",
    ),
    build_warc_record(
        "resource",
        build_warc_record("resource", b"nested"),
        "WARC-Target-URI: http://example.net/b",
    ),
]
ENCODINGS = {
    "plain.warc": b"".join(THIRD_PARTY_RECORDS),
    "members.warc.gz": b"".join(map(gzip.compress, THIRD_PARTY_RECORDS)),
    "whole.warc.gz": gzip.compress(b"".join(THIRD_PARTY_RECORDS)),
}


def read_in_small_partitions(spark, path, **options):
    """Return the sorted payloads and the number of non-empty partitions."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        rows = collect_tuples(
            read_warc(spark, str(path), **options), "payload", F.spark_partition_id()
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    return sorted(payload for payload, _ in rows), len(
        {partition_id for _, partition_id in rows}
    )


def test_archived_pages_match_reference_sql(spark, sample):
    assert_same_rows(
        collect_tuples(archived_pages(spark, sample)),
        run_sql(sample, ARCHIVED_PAGES, "pages"),
    )


def test_edge_case_and_duplicate_pages_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(hot_keys, "MIN_SLICE_ROWS", 5)
    texts = [
        *EDGE_CASE_TEXTS,
        THIRD_PARTY_RECORDS[0].decode(),
        *["é" * 500] * 30,
        *["x" * 999] * 2,
        *["y" * 1000] * 5,
    ]
    ids = [*range(len(texts) - 5), None, 90, 90, 91, 91]
    url = F.when(F.col("doc_id") > 0, "http://example.org/\r\nWARC-Type: forged").alias(
        "url"
    )
    pages_df = (
        documents(spark, texts, ids)
        .select("*", url)
        .withColumnsRenamed({"doc_id": "page_id", "text": "html"})
    )
    pages_df.toPandas().astype({"page_id": "Int64"}).to_parquet(
        tmp_path / "pages.parquet"
    )
    archive_path = str(tmp_path / "an archive 100%")
    archive_pages(pages_df, archive_path)

    inventory = collect_tuples(archive_inventory(spark, archive_path))
    assert sum(row[3] == "revisit" for row in inventory) == 29 + 2
    assert_same_rows(inventory, run_sql(tmp_path, ARCHIVED_PAGES, "pages"))
    assert_same_rows(
        collect_tuples(restore_pages(spark, archive_path), "page_id", "html"),
        zip(ids, [text or "" for text in texts]),
    )


def test_empty_input_writes_empty_archive(spark, tmp_path):
    archive_pages(
        documents(spark, []).selectExpr(
            "doc_id AS page_id", "text AS url", "text AS html"
        ),
        str(tmp_path),
    )
    assert read_warc(spark, str(tmp_path)).collect() == []


def test_reads_third_party_archives(spark, tmp_path):
    for name, content in {
        **ENCODINGS,
        "unfinished.warc.gz.open": b"junk",
        "empty.warc": b"",
    }.items():
        (tmp_path / name).write_bytes(content)
    columns = (
        "record_type",
        F.col("headers")["x-note"],
        "http_status",
        "payload_digest",
        "payload",
    )
    expected = [
        ("warcinfo", "folded line, twice", None, None, b"software: none"),
        ("response", None, 404, f"sha1:{DIGEST.hexdigest()}", b"hello world"),
        ("resource", None, None, None, build_warc_record("resource", b"nested")),
    ]
    assert_same_rows(
        collect_tuples(read_warc(spark, str(tmp_path)), *columns), expected * 3
    )


@pytest.mark.parametrize(
    ("predicate", "record_type"),
    [
        (
            "target_uri NOT LIKE '%.org/a' AND record_type IN ('resource', 'warcinfo', NULL)",
            "resource",
        ),
        ("http_status >= 400 AND length(payload) = 11", "response"),
        ("target_uri IS NULL", "warcinfo"),
    ],
)
def test_predicate_pushdown_follows_sql_semantics(
    spark, tmp_path, predicate, record_type
):
    (tmp_path / "plain.warc").write_bytes(ENCODINGS["plain.warc"])
    assert collect_tuples(
        read_warc(spark, str(tmp_path), where=predicate), "record_type"
    ) == [(record_type,)]


def test_dataframe_can_be_reused_with_different_filters(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(ENCODINGS["plain.warc"])
    records_df = read_warc(
        spark, str(tmp_path / "plain.warc"), where="content_length > 0"
    )
    union_df = records_df.where("record_type = 'warcinfo'").union(
        records_df.where("record_type = 'resource'")
    )
    assert_same_rows(
        collect_tuples(union_df, "record_type"), [("warcinfo",), ("resource",)]
    )
    assert records_df.count() == 3


def test_filtered_or_pruned_payloads_are_not_decoded(spark, tmp_path):
    corrupt_record = bytearray(
        encode_record({"WARC-Type": "resource"}, generate_text(0, 20_000).encode())
    )
    corrupt_record[-5000:] = bytes(5000)
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_record + encode_record({"WARC-Type": "metadata"}, b"intact")
    )
    assert collect_tuples(
        read_warc(spark, str(tmp_path), where="record_type = 'metadata'"), "payload"
    ) == [(b"intact",)]
    assert collect_tuples(read_warc(spark, str(tmp_path), ["record_type"])) == [
        ("resource",),
        ("metadata",),
    ]
    with pytest.raises(Exception, match=r"DamagedArchiveError: .*a\.warc\.gz"):
        read_warc(spark, str(tmp_path)).collect()


def test_reports_corrupt_ranges_and_keeps_valid_records(spark, tmp_path):
    payloads = [generate_text(seed, 3000).encode() for seed in range(6)]
    uncompressed_records = [
        build_warc_record("resource", payload) for payload in payloads
    ]
    files = {
        "ours.warc.gz": [
            encode_record({"WARC-Type": "resource"}, payload) for payload in payloads
        ],
        "theirs.warc.gz": [gzip.compress(content) for content in uncompressed_records],
        "plain.warc": uncompressed_records,
    }
    for name, records in files.items():
        bad_checksum_record = records[1][:-8] + bytes(4) + records[1][-4:]
        corrupt_record = (
            bad_checksum_record
            if name.endswith(".gz")
            else records[1].replace(b"content-length", b"?")
        )
        mixed_records = [
            records[0],
            corrupt_record,
            records[2],
            bytes(40) + records[3][40:],
            records[4],
            records[5][:-500],
        ]
        (tmp_path / name).write_bytes(b"".join(mixed_records))

    valid_df = read_warc(
        spark,
        str(tmp_path),
        ["record_type", "payload"],
        "record_type = 'resource'",
        skip_damaged=True,
    )
    assert_same_rows(
        collect_tuples(valid_df),
        [("resource", payload) for payload in payloads[::2]] * 3,
    )
    reported_files = collect_tuples(
        find_corrupt_ranges(spark, str(tmp_path)), F.substring_index("file", "/", -1)
    )
    assert_same_rows(reported_files, [(name,) for name in files] * 3)


def test_large_files_are_valid_gzip_and_split_on_record_boundaries(spark, tmp_path):
    payloads = [generate_text(seed, 100).encode() for seed in range(100)]
    records_df = create_df(
        spark, record_type=["resource"] * 100, payload=payloads
    ).coalesce(1)
    write_warc(records_df, str(tmp_path), file_bytes=20_000, split_bytes=1000)
    files = list(tmp_path.glob("*.warc.gz"))
    assert (
        len(files) == 2
        and sum(gzip.decompress(file.read_bytes()).count(b"WARC/1.1") for file in files)
        == 100
    )
    actual, num_partitions = read_in_small_partitions(spark, tmp_path)
    assert actual == sorted(payloads) and num_partitions >= 5


def test_third_party_files_are_splittable_after_indexing(spark, tmp_path):
    payloads = [
        build_warc_record("resource", generate_text(seed, 100).encode())
        for seed in range(100)
    ]
    records = [build_warc_record("resource", payload) for payload in payloads]
    gzip_members = b"".join(map(gzip.compress, records))
    files = {
        "plain.warc": b"".join(records),
        "members.warc.gz": gzip_members,
        "cut.warc.gz": gzip_members + gzip_members[:30],
    }
    for name, content in {
        **files,
        "whole.warc.gz": gzip.compress(b"".join(records)),
        "small.warc": records[0],
    }.items():
        (tmp_path / name).write_bytes(content)
    assert read_in_small_partitions(spark, tmp_path / "members.warc.gz") == (
        sorted(payloads),
        1,
    )

    columns = (
        F.substring_index("file", "/", -1),
        F.col("splits") > 1,
        F.isnotnull("damage"),
    )
    expected = [
        ("whole.warc.gz", False, False),
        *((name, True, name == "cut.warc.gz") for name in files),
    ]
    assert_same_rows(
        collect_tuples(index_warc(spark, str(tmp_path), split_bytes=1000), *columns),
        expected,
    )
    assert index_warc(spark, str(tmp_path), split_bytes=1000).isEmpty()

    actual, num_partitions = read_in_small_partitions(
        spark, tmp_path / "members.warc.gz"
    )
    assert actual == sorted(payloads) and num_partitions >= 5
    assert read_in_small_partitions(spark, tmp_path, skip_damaged=True)[0] == sorted(
        payloads * 4 + payloads[:1]
    )


@pytest.mark.parametrize("name", ENCODINGS)
def test_truncated_file_raises(tmp_path, name):
    path = tmp_path / name
    path.write_bytes(ENCODINGS[name][:-20])
    with path.open("rb") as file, pytest.raises(DamagedArchiveError):
        list(read_records(file, 0, path.stat().st_size))
