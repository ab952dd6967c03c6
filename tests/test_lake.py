"""Tests for atomic table writes and single-writer locking."""

import os
import time
from datetime import date, timedelta
from pathlib import Path

import pytest

from tests.support import Stopped, create_df, collect_tuples
from tradelake.plans.upkeep import compact
from tradelake.queries.snapshot import create_scratch_lake
from tradelake.schema import BATCH_TOTALS
from tradelake.sources import lake as lake_module
from tradelake.sources.lake import Lake
from tradelake.sources.location import Location
from tradelake.sources.lock import LakeBusyError, RunLock


def add(lake, **records_by_currency):
    df = create_df(
        lake.spark,
        currency=list(records_by_currency),
        records=list(records_by_currency.values()),
    )
    constant_exprs = (
        f"DATE'{date(2026, 8, 14)}' AS etl_date",
        "0 AS total_notional",
        "0 AS missing_ids",
    )
    lake.add(BATCH_TOTALS, df.selectExpr("*", *constant_exprs))


def content(df):
    return sorted(collect_tuples(df, "currency", "records"))


def test_reads_return_latest_upsert_across_merges_and_compaction(lake, monkeypatch):
    monkeypatch.setattr(lake_module, "MAX_CHANGE_FOLDERS", 3)
    expected = {}
    assert content(lake.read(BATCH_TOTALS)) == []
    for i, currencies in enumerate(
        ["USD EUR", "USD GBP", "GBP JPY", "USD", "JPY CHF", "CHF", "GBP"]
    ):
        updates = dict.fromkeys(currencies.split(), i)
        add(lake, **updates)
        expected |= updates
        assert content(lake.read(BATCH_TOTALS)) == sorted(expected.items())
    active_folders = sorted(
        {
            Path(file).parent.name.partition("-")[0]
            for file in lake.read(BATCH_TOTALS).inputFiles()
        }
    )
    assert active_folders == [
        "base",
        "change=0000000003",
        "change=0000000005",
        "change=0000000006",
    ]

    compact(lake, BATCH_TOTALS)
    assert content(lake.read(BATCH_TOTALS)) == sorted(expected.items())
    (current_file,), unused_folders = (
        lake.read(BATCH_TOTALS).inputFiles(),
        lake.unused_folders(),
    )
    assert len(unused_folders) == 9 and not any(
        Path(folder).name in current_file for folder in unused_folders
    )


def test_transaction_is_isolated_and_rolls_back_on_failure(spark, lake):
    add(lake, USD=1)
    with pytest.raises(Stopped), lake.transaction():
        add(lake, USD=2)
        lake.set_mark("progress", "half")
        assert content(lake.read(BATCH_TOTALS)) == [("USD", 2)]
        assert content(Lake(spark, lake.root).read(BATCH_TOTALS)) == [("USD", 1)]
        raise Stopped
    assert (content(lake.read(BATCH_TOTALS)), lake.mark("progress")) == (
        [("USD", 1)],
        None,
    )


def test_reader_keeps_snapshot_after_table_is_cleared(lake):
    add(lake, USD=1)
    snapshot_df = lake.read(BATCH_TOTALS)
    lake.clear(BATCH_TOTALS)
    assert (content(snapshot_df), content(lake.read(BATCH_TOTALS))) == (
        [("USD", 1)],
        [],
    )


def test_layer_can_be_relocated_outside_lake_root(lake, tmp_path):
    add(lake, USD=1, EUR=1)
    add(lake, USD=2, GBP=2)
    lake.place_layer(BATCH_TOTALS.layer, tmp_path / "elsewhere")
    add(lake, USD=3)
    assert any("/elsewhere/" in path for path in lake.read(BATCH_TOTALS).inputFiles())
    assert content(lake.read(BATCH_TOTALS)) == [("EUR", 1), ("GBP", 2), ("USD", 3)]


def test_scratch_lake_writes_leave_source_lake_unchanged(spark, lake):
    add(lake, USD=1, EUR=1)
    add(lake, USD=2, GBP=2)
    scratch_lake = create_scratch_lake(spark, str(lake.root), BATCH_TOTALS)
    add(scratch_lake, USD=3)
    assert content(scratch_lake.read(BATCH_TOTALS)) == [
        ("EUR", 1),
        ("GBP", 2),
        ("USD", 3),
    ]
    assert content(lake.read(BATCH_TOTALS)) == [("EUR", 1), ("GBP", 2), ("USD", 2)]


def test_second_writer_is_rejected_until_lock_is_released(spark, lake):
    second_writer = Lake(spark, lake.root, patience=timedelta(0))
    with lake.lock.held(), pytest.raises(LakeBusyError):
        second_writer.set_mark("by", "other")
    second_writer.set_mark("by", "other")
    assert lake.mark("by") == "other"


def test_lock_lease_is_renewed_while_held_and_expires_when_stale(spark, tmp_path):
    def create_lock():
        return RunLock(
            Location(spark, tmp_path), patience=timedelta(0), lease=timedelta(seconds=2)
        )

    with create_lock().held():
        time.sleep(3)
        with pytest.raises(LakeBusyError), create_lock().held():
            pass

    stale_lock_file = tmp_path / "1"
    stale_lock_file.touch()
    os.utime(stale_lock_file, (0, 0))
    with create_lock().held():
        assert stale_lock_file.exists()
