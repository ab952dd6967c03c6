"""Tests for the physical plan properties that determine how jobs scale on a large cluster."""

import re
from contextlib import suppress
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    assert_same_rows,
    write_landing_file,
    create_df,
    sql,
    collect_tuples,
)
from tradelake.functions.calendar import in_arrival_window
from tradelake.operators import hot_keys, upsert
from tradelake.operators.quality import quality_report
from tradelake.operators.rejection import with_existing_version
from tradelake.operators.staging import stage_records
from tradelake.plans import gate
from tradelake.plans.daily import run_day
from tradelake.plans.recovery import rebuild
from tradelake.plans.stages import accept_window, process_window
from tradelake.plans.upkeep import compact
from tradelake.queries.catalog import QUERIES
from tradelake.queries.runs_sql import ACCEPT_TRADES
from tradelake.queries.snapshot import DUE_RUN, read_table, create_scratch_lake
from tradelake.schema import RAW, REJECTED, STAGED, VALID
from tradelake.streaming.records import run_micro_batch


@pytest.fixture
def no_automatic_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def plan_of(capsys):
    def get_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan


def test_staging_prunes_partitions_and_partially_deduplicates_before_single_shuffle(
    spark, odd, lake, plan_of
):
    lake.add(RAW, read_table(spark, odd, RAW))
    plan = plan_of(
        stage_records(lake.read(RAW).filter(in_arrival_window(DUE_RUN)), DUE_RUN.today)
    )
    assert re.search(r"PartitionFilters: .*2026-08-13,2026-08-14", plan)
    assert "file_path" not in plan and "Python" not in plan
    assert re.findall(r"\) (Exchange|WindowGroupLimit)\n", plan) == [
        "WindowGroupLimit",
        "Exchange",
        "WindowGroupLimit",
    ]


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("clean_trades", 0),
        ("suspect_valid_trades", 0),
        ("execution_date_drift", 0),
        ("book_as_of_date", 1),
        ("trade_audit_trail", 1),
        ("amendment_field_changes", 1),
        ("version_sequence_faults", 1),
        ("redelivery_conflicts", 1),
    ],
)
def test_row_level_reports_shuffle_at_most_once(spark, odd, plan_of, name, shuffles):
    plan = plan_of(QUERIES[name](spark, odd))
    assert len(re.findall(r"\) Exchange\n", plan)) == shuffles
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_dashboard_scan_is_pruned_to_one_column(spark, odd, plan_of):
    plan = plan_of(QUERIES["dashboard_counts"](spark, odd))
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == ["trade_status:string", ""]


def test_lookup_table_is_broadcast_only_within_size_limit(
    spark, plan_of, monkeypatch, no_automatic_broadcast
):
    df = create_df(spark, key=[1, 2], value=[3, 4])
    lookup_df = create_df(spark, key=[1], note=["x" * 100])
    assert "Broadcast" in plan_of(
        hot_keys.join_lookup_table(df, lookup_df, ["key"], "value")
    )
    monkeypatch.setattr(hot_keys, "BROADCAST_LIMIT_BYTES", 100)
    assert "Broadcast" not in plan_of(
        hot_keys.join_lookup_table(df, lookup_df, ["key"], "value")
    )


def test_large_batch_join_does_not_shuffle_bucketed_table(
    spark, odd, plan_of, monkeypatch, no_automatic_broadcast
):
    monkeypatch.setattr(upsert, "SMALL_BATCH_ROWS", 0)
    lake = create_scratch_lake(spark, odd, STAGED, VALID)
    compact(lake, VALID, buckets=12)
    # Simulate a new Spark application, where the table is not yet registered in the catalog.
    for table in spark.catalog.listTables():
        spark.sql(f"DROP TABLE {table.name}")
    accept_window(lake, DUE_RUN)
    assert_same_rows(
        collect_tuples(lake.read(VALID)), sql(odd, ACCEPT_TRADES).fetchall()
    )
    plan = plan_of(with_existing_version(lake.read(STAGED), lake.read(VALID)), "simple")
    plan_above_scan = plan[: plan.index("tradelake_valid_trades")]
    assert "Exchange" not in plan_above_scan[plan_above_scan.rindex("LeftSemi") :]
    rebuild(lake, DUE_RUN.run_time)
    assert "out of 12" in plan_of(lake.read(VALID).groupBy("trade_id").count())


def test_merge_on_read_does_not_shuffle_base_tables(
    lake, landing, landing_path, plan_of, no_automatic_broadcast
):
    def run_daily_batch(day):
        lines = [f"A,{day},CP_001,1,USD,2027-01-01,2026-08-01", f"B,{day}"]
        write_landing_file(landing_path, f"trades_2026-08-{day}.csv", lines)
        run_day(lake, landing, date(2026, 8, day), DUE_RUN.run_time)

    def assert_base_tables_not_shuffled():
        for table in (VALID, REJECTED):
            plan = plan_of(lake.read(table), "simple")
            plan_above_scan = plan[: plan.index(f"tradelake_{table.name}")]
            assert "LeftAnti" in plan_above_scan and "Exchange" not in plan_above_scan

    run_daily_batch(12)
    run_daily_batch(13)
    assert_base_tables_not_shuffled()
    rebuild(lake, DUE_RUN.run_time)
    run_daily_batch(14)
    assert_base_tables_not_shuffled()


def test_merge_on_read_shuffles_only_keys_of_latest_change(
    spark, odd, plan_of, no_automatic_broadcast
):
    lake = create_scratch_lake(spark, odd, VALID)
    for _ in range(3):
        lake.add(VALID, read_table(spark, odd, VALID))
        last_branch = plan_of(lake.read(VALID), "simple").rpartition("\n   +- ")[2]
        assert "counterparty" in last_branch and not re.search(
            "Exchange|Join", last_branch
        )


def test_large_micro_batch_joins_each_table_once(
    spark, odd, plan_of, monkeypatch, no_automatic_broadcast
):
    plans, write_parquet = [], DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(plan_of(writer._df, "simple"))
        write_parquet(writer, path)

    monkeypatch.setattr(upsert, "SMALL_BATCH_ROWS", 0)
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    lake = create_scratch_lake(spark, odd, STAGED, VALID, REJECTED)
    run_micro_batch(lake, read_table(spark, odd, RAW), DUE_RUN.run_time)
    staging_plan = plans[0]
    assert (
        "RLIKE" in staging_plan
        and staging_plan.count("Join") == 1
        and staging_plan.count("Exchange") == 2
    )
    assert not any("LeftSemi" in plan for plan in plans)


def test_large_daily_batch_joins_unbucketed_valid_trades_once(
    spark, odd, plan_of, monkeypatch, no_automatic_broadcast
):
    plans, write_parquet = [], DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(plan_of(writer._df, "simple"))
        write_parquet(writer, path)

    small_batch_lake, large_batch_lake = (
        create_scratch_lake(spark, odd, RAW, STAGED, VALID, REJECTED) for _ in range(2)
    )
    process_window(small_batch_lake, DUE_RUN)
    monkeypatch.setattr(upsert, "SMALL_BATCH_ROWS", 0)
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    process_window(large_batch_lake, DUE_RUN)
    assert any("book_version" in plan for plan in plans) and not any(
        "LeftSemi" in plan for plan in plans
    )
    for table in (VALID, REJECTED):
        assert_same_rows(
            collect_tuples(large_batch_lake.read(table)),
            collect_tuples(small_batch_lake.read(table)),
        )


def test_null_and_duplicate_ids_join_identically_with_and_without_prefilter(
    spark, monkeypatch
):
    monkeypatch.setattr(upsert, "SMALL_BATCH_ROWS", 0)
    ids = ["A", "A", None, "B", ""]
    dates = [DUE_RUN.today] * 5
    staged_df = create_df(
        spark,
        trade_id=ids,
        version=[2, 2, 1, None, 1],
        maturity_date=dates,
        execution_date=dates,
    )
    valid_df = create_df(spark, trade_id=[*ids, "C"], version=[1, 3, 9, 1, None, 1])
    expected = [("A", 2), ("A", 3)] * 2 + [(None, 1), ("", 1)]
    for has_buckets in (True, False):
        result_df = with_existing_version(staged_df, valid_df, has_buckets=has_buckets)
        assert_same_rows(
            collect_tuples(result_df, "trade_id", "existing_version"), expected
        )


def test_quality_gate_scans_valid_trades_once_and_skips_joins_for_null_free_tables(
    spark, odd, plan_of, monkeypatch
):
    plans = []

    def capture_plan_and_report(read):
        plans.append(plan_of(quality_report(read), "simple"))
        return quality_report(read)

    lake = create_scratch_lake(spark, odd, STAGED, VALID, REJECTED)
    lake.add_together(
        {table: read_table(spark, odd, table) for table in (STAGED, VALID, REJECTED)}
    )
    monkeypatch.setattr(gate, "quality_report", capture_plan_and_report)
    with suppress(gate.QualityGateError):
        gate.enforce_quality(lake)
    assert plans[0].count("FileScan") == plan_of(lake.read(VALID), "simple").count(
        "FileScan"
    )
    assert plans[0].count("LeftAnti") == 1
