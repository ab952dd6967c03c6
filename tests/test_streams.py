"""Test that streaming output is independent of micro-batch size, arrival order, failures and restarts.

All trades are synthetic test data.
"""

import gzip
import os
import random
import time
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    write_landing_file,
    sql,
    stopping_at,
    collect_tuples,
    write_snapshot,
    write_table,
)
from tradelake.functions.rules import reason_code
from tradelake.operators import hot_keys, upsert
from tradelake.plans.deliveries import upload
from tradelake.plans.gate import RunFailedError
from tradelake.plans.load import load_window
from tradelake.plans.stages import expire_matured
from tradelake.queries import rules_sql, streams_sql
from tradelake.queries.snapshot import (
    DUE_RUN,
    read_valid_and_rejected,
    read_table,
    create_scratch_lake,
)
from tradelake.queries.streams import DRAIN, stream_daily_runs, stream_micro_batch_runs
from tradelake.reports.layers import status_counts
from tradelake.schema import (
    BATCH_TOTALS,
    LOAD_FAILURES,
    RAW,
    RECORD_COLUMNS,
    REJECTED,
    STAGED,
    STATUS_COUNTS,
    VALID,
)
from tradelake.sources.landing import LandingFolder
from tradelake.sources.location import Location
from tradelake.streaming import files, records, totals
from tradelake.streaming.options import StreamOptions, read_table_stream

ONE_FILE_PER_TRIGGER = replace(DRAIN, max_files=1)
BOTH_LAYERS = [VALID, REJECTED]
RECORD_STREAMS = {
    "stage": (records.start_staging, RAW, [], STAGED, streams_sql.STREAM_STAGE_TRADES),
    "accept": (
        records.start_accepting,
        STAGED,
        [VALID],
        VALID,
        streams_sql.STREAM_ACCEPT_TRADES,
    ),
    "reject": (
        records.start_rejecting,
        STAGED,
        [VALID],
        REJECTED,
        streams_sql.STREAM_REJECT_TRADES,
    ),
    "dashboard": (
        records.start_dashboard,
        STAGED,
        BOTH_LAYERS,
        STATUS_COUNTS,
        streams_sql.STREAM_DASHBOARD_COUNTS,
    ),
    "totals": (
        totals.start_batch_totals,
        RAW,
        [],
        BATCH_TOTALS,
        streams_sql.STREAM_BATCH_TOTALS,
    ),
}


@pytest.mark.parametrize("name", RECORD_STREAMS)
def test_shuffled_micro_batches_match_single_batch_after_restart(
    spark, odd, tmp_path, name
):
    start_stream, source, initial_tables, target, reference_sql = RECORD_STREAMS[name]
    rows = generate_edge_case_tables(seed=1)[source]
    random.Random(3).shuffle(rows)
    for part in range(2):
        write_table(tmp_path / "source" / f"{part}.parquet", source, rows[part::2])
    lake = create_scratch_lake(spark, odd, *initial_tables)

    def drain_stream():
        start_stream(
            read_table_stream(spark, tmp_path / "source", source, ONE_FILE_PER_TRIGGER),
            lake,
            ONE_FILE_PER_TRIGGER,
        ).awaitTermination()

    with stopping_at(lake, target, after_writes=1), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        drain_stream()
    assert not lake.read(target).isEmpty()
    drain_stream()

    expected = sql(odd, reference_sql)
    result = lake.read(target)
    if target is REJECTED:
        result = result.withColumn("reason_code", reason_code())
    assert_same_rows(collect_tuples(result, *expected.columns), expected.fetchall())


def test_micro_batch_runs_apply_amendments_and_corrections_and_ignore_stale_redeliveries(
    spark, lake, tmp_path
):
    def make_row(trade_id, version, maturity, day):
        return (
            trade_id,
            version,
            "CP_001",
            "1",
            "USD",
            maturity,
            "2026-08-01",
            date(2026, 8, day),
        )

    first = [
        make_row("A", "1", "2027-01-01", 1),
        make_row("B", "1", "never", 1),
        make_row("C", "1", "2026-08-02", 2),
    ]
    second = [
        make_row("A", "2", "2027-01-01", 9),
        make_row("B", "1", "2027-01-01", 9),
        make_row("C", "1", "2030-01-01", 1),
    ]
    for batch_id, batch in enumerate([first, second]):
        write_table(tmp_path / "source" / f"{batch_id}.parquet", RAW, batch)
        records.start_micro_batch_runs(
            read_table_stream(spark, tmp_path / "source", RAW), lake, DRAIN
        ).awaitTermination()
    assert_same_rows(
        collect_tuples(lake.read(VALID), "trade_id", "version", "trade_status"),
        [("A", 2, "ACTIVE"), ("B", 1, "ACTIVE"), ("C", 1, "EXPIRED")],
    )
    assert_same_rows(
        collect_tuples(lake.read(REJECTED), "trade_id", "version", reason_code()),
        [("A", 1, "STALE_VERSION"), ("B", 1, "INVALID_MATURITY_DATE")],
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_staged_row_retained_by_deduplication_is_validated_and_keeps_timestamp(
    spark, tmp_path, monkeypatch, is_large
):
    staged_at = datetime(2026, 8, 6)
    now = DRAIN.run_time
    maturity = date(2027, 1, 1)

    def make_staged(trade_id, day, maturity_date=maturity):
        return (
            trade_id,
            1,
            "stored",
            1,
            "USD",
            maturity_date,
            date(2026, 8, 1),
            date(2026, 8, day),
            staged_at,
        )

    def make_raw(trade_id, day, version="1", counterparty="sent"):
        return (
            trade_id,
            version,
            counterparty,
            "1",
            "USD",
            str(maturity),
            "2026-08-01",
            date(2026, 8, day),
        )

    if is_large:
        monkeypatch.setattr(upsert, "SMALL_BATCH_ROWS", 0)
        monkeypatch.setattr(hot_keys, "MIN_SLICE_ROWS", 1)
    staged = [
        make_staged(name, 5)
        for name in ("older", "equal", "newer", "unsent", "copied", "copied", "twice")
    ]
    raw = [
        make_raw("older", 4),
        make_raw("equal", 5, counterparty="stored"),
        make_raw("newer", 6),
        make_raw("newer", 6, "2"),
    ]
    tables = {
        STAGED: [*staged, make_staged("twice", 3, None)],
        RAW: [*raw, make_raw("copied", 6), make_raw("twice", 4)],
    }
    snapshot = write_snapshot(tmp_path, tables)
    lake = create_scratch_lake(spark, snapshot, STAGED, VALID, REJECTED)
    valid = [(name, 1, "stored") for name in ("older", "equal", "twice")]
    valid += [("newer", 2, "sent"), ("copied", 1, "sent")]
    rejected = [("twice", 1, "stored"), ("newer", 1, "sent")]
    expected_staged = [
        (*row, staged_at if "stored" in row else now)
        for row in [*valid, *rejected, ("unsent", 1, "stored")]
    ]
    columns = "trade_id", "version", "counterparty"
    for _ in range(2):
        records.run_micro_batch(lake, read_table(spark, snapshot, RAW), now)
        assert_same_rows(collect_tuples(lake.read(VALID), *columns), valid)
        assert_same_rows(collect_tuples(lake.read(REJECTED), *columns), rejected)
        assert_same_rows(
            collect_tuples(lake.read(STAGED), *columns, "last_updated_date"),
            expected_staged,
        )


def test_micro_batch_runs_preserve_trades_and_rejections_without_version_downgrades(
    spark, odd
):
    rows = collect_tuples(
        stream_micro_batch_runs(spark, odd), "layer", "trade_id", "version"
    )
    book = [
        (trade_id, version) for layer, trade_id, version in rows if layer == "valid"
    ]
    assert len(dict(book)) == len(book) and len(set(rows)) == len(rows)
    initial_versions = sql(odd, "SELECT trade_id, version FROM valid_trades").fetchall()
    assert all(
        dict(book)[trade_id] >= version for trade_id, version in initial_versions
    )
    assert set(rows) > set(
        sql(odd, "SELECT 'rejected', trade_id, version FROM rejected_trades").fetchall()
    )


def test_stream_and_batch_load_ingest_each_file_once(
    spark, lake, landing, landing_path, tmp_path
):
    write_landing_file(landing_path, "trades_2026-08-13.csv", ["by the batch load"])
    load_window(lake, landing, DUE_RUN)
    write_landing_file(
        landing_path, "trades_2001-01-01.csv.gz", ["very late"], datetime(2001, 1, 1)
    )
    write_landing_file(tmp_path / "sender", "trades_2026-08-14.csv", ["uploaded"] * 15)
    upload(LandingFolder(spark, tmp_path / "sender"), Location(spark, landing_path))

    files.start_ingestion_stream(
        landing, lake, replace(DRAIN, max_files=3)
    ).awaitTermination()
    load_window(lake, landing, DUE_RUN)
    expected = [("by the batch load",), ("very late",)] + [("uploaded",)] * 15
    assert_same_rows(collect_tuples(lake.read(RAW), "trade_id"), expected)


def test_running_stream_upserts_each_new_file_into_valid_trades(
    lake, landing, landing_path
):
    stream = files.start_ingestion_stream(
        landing, lake, replace(DRAIN, interval="1 second"), into_book=True
    )
    try:
        for version in (1, 2):
            temp_file = write_landing_file(
                landing_path,
                "_sending",
                [f"A,{version},CP_001,1,USD,2027-01-01,2026-08-01"],
            )
            temp_file.rename(landing_path / f"trades_2026-08-0{version}.csv")
            stream.processAllAvailable()
            assert collect_tuples(lake.read(VALID), "version") == [(version,)]
        write_landing_file(landing_path, "_sending", ["delivered again"]).rename(
            landing_path / "trades_2026-08-01.csv"
        )
        write_landing_file(landing_path, "_sending", []).rename(
            landing_path / "trades_2026-08-03.csv"
        )
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert lake.read(RAW).count() == 2
    assert collect_tuples(lake.read(REJECTED), "version") == [(1,)]


def test_date_rollover_expires_trades_absent_from_micro_batch(spark, lake, tmp_path):
    for day in (15, 16):
        record = (
            f"T{day}",
            "1",
            "CP_001",
            "1",
            "USD",
            f"2026-08-{day}",
            "2026-08-01",
            date(2026, 8, day),
        )
        write_table(tmp_path / "source" / f"{day}.parquet", RAW, [record])
        options = replace(DRAIN, run_time=datetime(2026, 8, day))
        records.start_micro_batch_runs(
            read_table_stream(spark, tmp_path / "source", RAW), lake, options
        ).awaitTermination()
    assert_same_rows(
        collect_tuples(lake.read(VALID), "trade_id", "trade_status"),
        [("T15", "EXPIRED"), ("T16", "ACTIVE")],
    )


def test_daily_runs_wait_for_out_of_order_files(spark, odd):
    result = stream_daily_runs(spark, odd, replace(DRAIN, max_files=14))
    assert_same_rows(
        collect_tuples(result), sql(odd, streams_sql.STREAM_DAILY_RUNS).fetchall()
    )


def test_batch_date_closes_when_due_and_fully_loaded(lake, landing, landing_path):
    def write_trade_file(name, trade_id, version, day, hour):
        write_landing_file(
            landing_path,
            name,
            [f"{trade_id},{version},CP_001,1,USD,2027-01-01,"],
            datetime(2026, 8, day, hour),
        )

    def stream_until(day, options):
        run_options = replace(options, run_time=datetime(2026, 8, day, 7))
        files.run_daily_stream(
            landing, lake, date(2026, 8, 1), date(2026, 8, 5), run_options
        )
        return sorted(
            collect_tuples(lake.read(VALID), "trade_id", "version", "execution_date")
        )

    write_trade_file("trades_2026-08-01.csv", "A", 1, day=1, hour=20)
    write_trade_file("emea/trades_2026-08-01.csv", "B", 1, day=2, hour=5)
    assert stream_until(2, ONE_FILE_PER_TRIGGER) == [
        ("A", 1, date(2026, 8, 2)),
        ("B", 1, date(2026, 8, 2)),
    ]
    assert lake.mark(files.CLOSED_THROUGH) == "2026-08-01"

    write_trade_file("trades_2026-08-02.csv", "A", 2, day=2, hour=20)
    write_trade_file("amer/trades_2026-08-01.csv", "too late", 1, day=3, hour=6)
    assert stream_until(9, DRAIN) == [
        ("A", 2, date(2026, 8, 4)),
        ("B", 1, date(2026, 8, 3)),
    ]
    assert collect_tuples(lake.read(REJECTED), "trade_id", "version") == [("A", 1)]


def test_batch_dates_close_despite_empty_corrupt_and_unusually_named_files(
    lake, landing, landing_path
):
    def write_trade_file(name, content=None):
        path = write_landing_file(
            landing_path, name, [f"{name},1,CP_001,1,USD,2027-01-01,2026-08-01"]
        )
        path.write_bytes(path.read_bytes() if content is None else content)
        os.utime(path, (0, datetime(2026, 8, 1).timestamp()))

    valid_files = [
        "_emea/trades_2026-08-03.csv",
        "trades_2026-08-01.csv",
        "trades_2026-08-03T10:30.csv",
    ]
    for name in valid_files:
        write_trade_file(name)
    write_trade_file("trades_2026-08-02.csv.gz", gzip.compress(b""))
    write_trade_file("trades_2026-08-02.csv", b"")
    write_trade_file("trades_2026-08-02_cut.csv", gzip.compress(b"header\nlate")[:-10])
    files.run_daily_stream(landing, lake, date(2026, 8, 1), date(2026, 8, 3), DRAIN)
    assert lake.mark(files.CLOSED_THROUGH) == "2026-08-03"
    assert (
        sorted(name for (name,) in collect_tuples(lake.read(VALID), "trade_id"))
        == valid_files
    )
    assert collect_tuples(lake.read(LOAD_FAILURES), "file_path") == [
        ("trades_2026-08-02_cut.csv",)
    ]

    write_landing_file(landing_path, "trades_2026-08-02_cut.csv", ["replaced"])
    files.start_ingestion_stream(landing, lake, DRAIN).awaitTermination()
    assert sorted(
        name for (name,) in collect_tuples(lake.read(RAW), "trade_id")
    ) == sorted([*valid_files, "replaced"])


def test_restart_retries_failed_file_with_unchanged_mtime(lake, landing, landing_path):
    path = write_landing_file(landing_path, "trades_2026-08-02.csv.gz", ["A"])
    full_content = path.read_bytes()
    # Simulate an interrupted read by truncating the file while keeping its modification time fixed.
    for content, expected in (
        (full_content[:-10], []),
        (full_content, [("A",)]),
        (full_content, [("A",)]),
    ):
        path.write_bytes(content)
        os.utime(path, (0, datetime(2026, 8, 2).timestamp()))
        files.start_ingestion_stream(landing, lake, DRAIN).awaitTermination()
        assert collect_tuples(lake.read(RAW), "trade_id") == expected


def test_drain_fails_when_due_batch_date_remains_open(
    lake, landing, landing_path, monkeypatch
):
    write_landing_file(
        landing_path, "trades_2026-08-02.csv", ["A"], datetime(2026, 8, 2)
    )
    original_arrivals = files._arrivals
    monkeypatch.setattr(
        files,
        "_arrivals",
        lambda *args: original_arrivals(*args).filter("length(stored_path) = 0"),
    )
    with pytest.raises(RunFailedError, match="trades_2026-08-02.csv"):
        files.run_daily_stream(landing, lake, date(2026, 8, 2), date(2026, 8, 3), DRAIN)


@pytest.mark.parametrize("max_files", [None, 5])
def test_every_version_from_partitioned_source_is_accepted_or_rejected(
    spark, sample, tmp_path, max_files
):
    raw_df = read_table(spark, sample, RAW).select(*RECORD_COLUMNS)
    raw_df.coalesce(1).write.partitionBy("etl_date").parquet(str(tmp_path / "source"))
    lake = create_scratch_lake(spark, sample, STAGED, VALID, REJECTED)
    options = replace(DRAIN, max_files=max_files)
    source_df = read_table_stream(spark, tmp_path / "source", RAW, options)
    records.start_micro_batch_runs(source_df, lake, options).awaitTermination()
    source_keys = sql(
        sample,
        f"SELECT trade_id, version FROM {rules_sql.deduplicate_sql('raw_trades')}",
    ).fetchall()
    assert source_keys and not set(source_keys) - set(
        collect_tuples(read_valid_and_rejected(lake), "trade_id", "version")
    )


def test_empty_source_still_expires_trades_and_writes_dashboard_counts(
    spark, odd, tmp_path
):
    def drain_stream(start_stream, lake):
        start_stream(
            read_table_stream(spark, tmp_path, STAGED), lake, DRAIN
        ).awaitTermination()
        return lake

    is_overdue = "trade_status = 'ACTIVE' AND maturity_date < '2026-08-15'"
    assert not read_table(spark, odd, VALID).filter(is_overdue).isEmpty()
    assert (
        drain_stream(records.start_accepting, create_scratch_lake(spark, odd, VALID))
        .read(VALID)
        .filter(is_overdue)
        .isEmpty()
    )

    lake = create_scratch_lake(spark, odd, VALID, REJECTED)
    for _ in range(2):
        valid_df, rejected_df, counts_df = drain_stream(
            records.start_dashboard, lake
        ).read_together(VALID, REJECTED, STATUS_COUNTS)
        assert valid_df.filter(is_overdue).isEmpty() and collect_tuples(
            counts_df
        ) == collect_tuples(status_counts(valid_df, rejected_df))
        expire_matured(lake, date(2040, 1, 1))


def test_idle_stream_detects_date_rollover(spark, odd, tmp_path, monkeypatch):
    clock_times = [DUE_RUN.run_time]
    monkeypatch.setattr("tradelake.streaming.options.IDLE_CHECK_SECONDS", 0.2)
    monkeypatch.setattr(StreamOptions, "clock", lambda *_: clock_times[-1])
    lake = create_scratch_lake(spark, odd, VALID, REJECTED)
    stream = records.start_dashboard(
        read_table_stream(spark, tmp_path, STAGED),
        lake,
        StreamOptions(interval="1 second"),
    )
    try:
        clock_times.append(datetime(2040, 1, 1))
        deadline = time.monotonic() + 60
        while (
            lake.mark(records.LAST_EXPIRY_DATE_KEY) != "2040-01-01"
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
    finally:
        stream.stop()
    valid_df, rejected_df, counts_df = lake.read_together(
        VALID, REJECTED, STATUS_COUNTS
    )
    assert valid_df.filter(
        "trade_status = 'ACTIVE' AND maturity_date < '2040-01-01'"
    ).isEmpty()
    assert collect_tuples(counts_df) == collect_tuples(
        status_counts(valid_df, rejected_df)
    )
