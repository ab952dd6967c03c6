"""Tests for reading, uploading, archiving and exporting files on disk, using synthetic data."""

import bz2
import gzip
import random
from datetime import date, datetime

import pyarrow as pa
import pytest

from tests.support import (
    assert_same_rows,
    write_landing_file,
    create_df,
    sql,
    collect_tuples,
)
from tradelake.functions.csv_lines import HEADER_LINE
from tradelake.plans.deliveries import archive_deliveries, upload, upload_landing_folder
from tradelake.plans.load import load_window, reload_archive
from tradelake.queries.snapshot import DUE_RUN, read_landing_archive
from tradelake.schema import (
    LANDING_FILES,
    LANDING_LINES,
    LOAD_FAILURES,
    LOAD_HISTORY,
    RAW,
    TRADE_FIELDS,
)
from tradelake.sources.batch_files import read_batch_files, write_batch_files
from tradelake.sources.landing import LandingFolder
from tradelake.sources.location import Location


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_each_path_is_loaded_once_and_left_in_place(lake, landing, landing_path):
    write_landing_file(
        landing_path,
        "trades_2026-08-14.csv",
        ["A,1", "", 'B,"1', "C,1,c,1,USD,,,extra"],
    )
    write_landing_file(landing_path, "a b/{x}+%41*/trades_2026-08-13.csv.gz", ["D,1\r"])
    write_landing_file(landing_path, "trades_2026-08-12.csv", ["too old"])
    write_landing_file(landing_path, "_trades_2026-08-14.csv", ["still being written"])
    (landing_path / "trades_2026-08-14_empty.csv").touch()
    load_window(lake, landing, DUE_RUN)
    redelivered_file = write_landing_file(
        landing_path, "trades_2026-08-14.csv", ["other content"]
    )
    load_window(lake, landing, DUE_RUN)

    assert redelivered_file.exists()
    loaded_rows = collect_tuples(lake.read(RAW), "trade_id", "version", "line_no")
    assert_same_rows(loaded_rows, [("A", "1", 2), ("C", "1", 5), ("D", "1", 2)])
    assert_same_rows(
        collect_tuples(
            lake.read(LOAD_HISTORY),
            "file_path",
            "rows_parsed",
            "errors_seen",
            "rows_loaded",
        ),
        [
            ("trades_2026-08-14.csv", 3, 1, 2),
            ("a b/{x}+%41*/trades_2026-08-13.csv.gz", 1, 0, 1),
            ("trades_2026-08-14_empty.csv", 0, 0, 0),
        ],
    )


def test_line_numbers_are_preserved_across_input_splits(
    lake, landing, landing_path, tiny_splits
):
    for name in ("trades_2020-01-01.csv", "trades_2020-01-02.csv"):
        write_landing_file(
            landing_path, name, [str(line_no) for line_no in range(2, 400)]
        )
    reload_archive(lake, landing)
    assert_same_rows(
        collect_tuples(lake.read(RAW), "trade_id", "line_no"),
        [(str(n), n) for n in range(2, 400)] * 2,
    )


def test_line_numbers_are_stable_across_reads_without_caching(
    spark, landing, landing_path, tiny_splits
):
    lines = [str(line_no) * (line_no % 150) for line_no in range(2, 160)]
    write_landing_file(landing_path, "trades_2020-01-01.csv", lines)
    write_landing_file(landing_path, "trades_2020-01-01.csv.gz", lines)
    lines_df = landing.open(landing.files()).lines.filter("line_no > 1")
    for max_partition_bytes in ("300", "500"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", max_partition_bytes)
        assert_same_rows(
            collect_tuples(lines_df, "line_no", "line_text"),
            [*enumerate(lines, start=2)] * 2,
        )
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_loads_hidden_directories_and_logs_skipped_paths(
    lake, landing, landing_path, caplog
):
    folders = ["_emea", ".apac", "from_line=1", *(f"desk{i}" for i in range(8))]
    for folder in [*folders, "_temporary"]:
        write_landing_file(landing_path, f"{folder}/trades_2026-08-14.csv", [folder])
    write_landing_file(landing_path, "_trades_2026-08-14.csv", ["still being written"])
    load_window(lake, landing, DUE_RUN)
    assert sorted(
        name for (name,) in collect_tuples(lake.read(RAW), "trade_id")
    ) == sorted(folders)
    assert (
        "skipped _trades_2026-08-14.csv" in caplog.text
        and "skipped _temporary" in caplog.text
    )


def test_detects_compression_from_content_and_retries_corrupt_files(
    lake, landing, landing_path, caplog
):
    csv_bytes = b"header\nA\nB"
    large_gzip = gzip.compress(b"\n".join(b"%d" % i for i in range(20_001)))
    contents = {
        "gzip.csv": gzip.compress(csv_bytes),
        "plain.csv.gz": csv_bytes,
        "bzip.csv": bz2.compress(csv_bytes),
        "zstandard.csv": pa.compress(csv_bytes, "zstd", asbytes=True),
        "T10:30.csv": csv_bytes,
        "empty.csv.gz": gzip.compress(b""),
        "cut.csv.gz": large_gzip[:-3],
        "checksum.csv.gz": large_gzip[:-8] + bytes(8),
    }
    for name, content in contents.items():
        (landing_path / f"trades_2026-08-14{name}").write_bytes(content)

    def load_and_get_outcomes():
        rows = collect_tuples(load_window(lake, landing, DUE_RUN).outcomes)
        assert all((row[1] == "FAILED") == bool(row[4]) for row in rows)
        return {row[0].removeprefix("trades_2026-08-14"): row[1:4] for row in rows}

    failed = ("FAILED", None, 0)
    skipped = ("SKIPPED", None, 0)
    assert load_and_get_outcomes() == {
        "gzip.csv": ("LOADED", "gzip", 2),
        "plain.csv.gz": ("LOADED", "none", 2),
        "bzip.csv": ("LOADED", "bz2", 2),
        "zstandard.csv": ("LOADED", "zstd", 2),
        "T10:30.csv": ("LOADED", "none", 2),
        "empty.csv.gz": ("LOADED", "gzip", 0),
        "cut.csv.gz": failed,
        "checksum.csv.gz": failed,
    }
    assert "trades_2026-08-14cut.csv.gz cannot be read" in caplog.text
    assert (lake.read(RAW).count(), lake.read(LOAD_FAILURES).count()) == (10, 2)

    (landing_path / "trades_2026-08-14cut.csv.gz").write_bytes(large_gzip)
    retry_outcomes = {
        "cut.csv.gz": ("LOADED", "gzip", 20_000),
        "checksum.csv.gz": failed,
    }
    assert load_and_get_outcomes() == dict.fromkeys(contents, skipped) | retry_outcomes


def test_upload_preserves_content_and_never_overwrites(spark, landing_path, tmp_path):
    content = "\N{BYTE ORDER MARK}header\r\n\r\né,1\r\n".encode()
    (landing_path / "trades_a.csv").write_bytes(content)
    (landing_path / "trades_empty.csv").touch()
    write_landing_file(landing_path, "trades_taken.csv", ["new"])
    write_landing_file(landing_path, "notes.csv", [])
    target = tmp_path / "upload"
    existing_bytes = write_landing_file(
        target, "trades_taken.csv.gz", ["old"]
    ).read_bytes()

    outcomes = collect_tuples(
        upload_landing_folder(spark, landing_path, target),
        "file_path",
        "outcome",
        "uploaded_lines",
    )
    assert sorted(outcomes) == [
        ("notes.csv", "IGNORED", None),
        ("trades_a.csv", "UPLOADED", 3),
        ("trades_empty.csv", "UPLOADED", 0),
        ("trades_taken.csv", "SKIPPED", None),
    ]
    assert gzip.decompress((target / "trades_a.csv.gz").read_bytes()) == content
    assert gzip.decompress((target / "trades_empty.csv.gz").read_bytes()) == b""
    assert (target / "trades_taken.csv.gz").read_bytes() == existing_bytes
    assert not list(target.glob("_*"))


def test_upload_merges_input_splits_into_one_gzip_file(
    spark, lake, landing, landing_path, tmp_path, tiny_splits
):
    lines = [(f"\N{BYTE ORDER MARK}{line_no}", line_no) for line_no in range(1, 400)]
    content = "\n".join(text for text, _ in lines).encode()
    (landing_path / "trades_2026-08-14.csv").write_bytes(content)
    assert collect_tuples(
        upload(landing, Location(spark, tmp_path / "upload")), "uploaded_lines"
    ) == [(399,)]
    assert (
        gzip.decompress((tmp_path / "upload" / "trades_2026-08-14.csv.gz").read_bytes())
        == content
    )
    load_window(lake, LandingFolder(spark, tmp_path / "upload"), DUE_RUN)
    assert_same_rows(collect_tuples(lake.read(RAW), "trade_id", "line_no"), lines[1:])


def test_archived_lines_are_uploaded_in_order(spark, odd, tmp_path):
    uploaded_df = upload(
        read_landing_archive(spark, odd), Location(spark, tmp_path)
    ).filter("outcome = 'UPLOADED'")
    lines = sql(
        odd, "SELECT delivery_id, line_text FROM landing_lines ORDER BY line_no"
    ).fetchall()
    for delivery_id, name in collect_tuples(
        uploaded_df, "delivery_id", "uploaded_name"
    ):
        expected = "".join(
            f"{text}\n"
            for line_delivery_id, text in lines
            if line_delivery_id == delivery_id
        )
        assert gzip.decompress((tmp_path / name).read_bytes()).decode() == expected


def test_archive_retains_original_and_redelivered_files(lake, landing, landing_path):
    write_landing_file(landing_path, "other.csv", [])
    for hour, line in ((1, "first"), (2, "second")):
        write_landing_file(
            landing_path, "trades_2026-08-14.csv", [line], datetime(2026, 8, 14, hour)
        )
        archive_deliveries(lake, landing)
    assert lake.read(LANDING_FILES).count() == 3
    assert_same_rows(
        collect_tuples(lake.read(LANDING_LINES).filter("line_no > 1"), "line_text"),
        [("first",), ("second",)],
    )


def test_export_round_trips_special_characters_and_nulls(spark, tmp_path):
    rng, characters = (
        random.Random(1),
        "\"\\,\r\n \t#\0aé'\x85\N{LINE SEPARATOR}\N{BYTE ORDER MARK}",
    )
    values = {
        name: [
            "".join(rng.choices(characters, k=rng.randint(0, 4))) or None
            for _ in range(5000)
        ]
        for name in TRADE_FIELDS
    }
    raw_df = create_df(spark, **values, etl_date=[date(2026, 8, 14)] * 5000)
    write_batch_files(raw_df, Location(spark, tmp_path))
    assert_same_rows(
        collect_tuples(read_batch_files(Location(spark, tmp_path))),
        collect_tuples(raw_df),
    )


def test_reexport_overwrites_only_exported_dates(spark, tmp_path):
    def create_batches(trade_id, *days):
        dates_df = create_df(spark, etl_date=[date(2026, 8, day) for day in days])
        return dates_df.selectExpr(
            *(f"'{trade_id}' AS {name}" for name in TRADE_FIELDS), "etl_date"
        )

    export_location = Location(spark, tmp_path)
    write_batch_files(create_batches("old", 13, 14), export_location)
    assert write_batch_files(create_batches("new", 14), export_location) == [
        "trades_2026-08-14.csv"
    ]
    exported_rows = collect_tuples(
        read_batch_files(export_location), "trade_id", "etl_date"
    )
    assert_same_rows(
        exported_rows, [("old", date(2026, 8, 13)), ("new", date(2026, 8, 14))]
    )
    assert {
        path.read_text().splitlines()[0] for path in tmp_path.glob("trades_*/part-*")
    } == {HEADER_LINE}
