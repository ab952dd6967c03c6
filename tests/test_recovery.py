"""Tests that single-pass backfill and replay produce the same tables as sequential daily runs."""

from datetime import date

import pytest

from tests.support import (
    Stopped,
    assert_same_rows,
    write_landing_file,
    sql,
    stopping_at,
    collect_tuples,
)
from tradelake.plans.daily import run_full_refresh
from tradelake.plans.load import reload_archive
from tradelake.plans.recovery import backfill, replay
from tradelake.queries import rules_sql as rules
from tradelake.queries.monitoring import unjudged_batches
from tradelake.queries.runs import backfill_late_batches
from tradelake.queries.runs_sql import REPLAY_DAILY_RUNS
from tradelake.queries.snapshot import (
    DUE_RUN,
    read_landing_archive,
    read_valid_and_rejected,
    create_scratch_lake,
)
from tradelake.schema import RAW, REJECTED, STAGED, VALID


def run_sequential_backfill_sql(snapshot):
    late_dates_sql = f"SELECT DISTINCT {rules.FILE_DATE} AS day FROM ({rules.FIRST_DELIVERIES}) WHERE arrived_at::DATE - day >= 2"
    runs, path_filter = [], "false"
    for (day,) in sorted(sql(snapshot, late_dates_sql).fetchall()):
        batch_date = f"DATE '{day}'"
        path_filter = f"({path_filter} OR {rules.path_in_window_sql(batch_date)})"
        raw_sql = f"(FROM raw_trades UNION ALL SELECT {rules.FIELDS}, etl_date FROM {rules.loaded(path_filter)})"
        runs.append((batch_date, rules.RUN_TIME, raw_sql))
    return sql(
        snapshot,
        rules.sequential_runs_sql(
            runs, "stg_trades", "valid_trades", "rejected_trades"
        ),
    ).fetchall()


def test_backfill_matches_sequential_runs(spark, sample):
    assert_same_rows(
        collect_tuples(backfill_late_batches(spark, sample)),
        run_sequential_backfill_sql(sample),
    )


def test_backfill_without_late_files_is_noop(spark, empty):
    assert backfill_late_batches(spark, empty).isEmpty()


def test_backfill_restarts_after_interruption_and_is_idempotent(spark, odd):
    lake = create_scratch_lake(spark, odd, RAW, STAGED, VALID, REJECTED)
    landing = read_landing_archive(spark, odd)
    with stopping_at(lake, VALID), pytest.raises(Stopped):
        backfill(lake, landing, DUE_RUN.run_time)
    assert len(backfill(lake, landing, DUE_RUN.run_time)) > 2
    assert backfill(lake, landing, DUE_RUN.run_time) == []
    assert_same_rows(
        collect_tuples(read_valid_and_rejected(lake)), run_sequential_backfill_sql(odd)
    )


def test_interrupted_replay_resumes_after_last_completed_step(spark, odd):
    lake = create_scratch_lake(spark, odd, RAW, VALID, REJECTED)
    date_range = (date(2026, 8, 1), date(2026, 8, 15))
    with stopping_at(lake, REJECTED, after_writes=1), pytest.raises(Stopped):
        replay(lake, *date_range, days_per_step=7)
    replay(lake, *date_range)
    replay(lake, *date_range)
    assert_same_rows(
        collect_tuples(read_valid_and_rejected(lake)),
        sql(odd, REPLAY_DAILY_RUNS).fetchall(),
    )


def test_replay_restores_valid_trades_after_full_refresh(lake, landing, landing_path):
    write_landing_file(
        landing_path,
        "trades_2026-08-01.csv",
        ["A,1,CP_001,1,USD,2027-01-01,2026-08-01"],
    )
    for full_refresh in (False, True):
        if full_refresh:
            run_full_refresh(lake, landing, DUE_RUN)
        assert lake.read(VALID).isEmpty()
        reload_archive(lake, landing)
        replay(lake, date(2026, 8, 1), date(2026, 8, 2))
        assert collect_tuples(lake.read(VALID), "trade_id") == [("A",)]


def test_pending_versions_are_reported_until_their_batch_is_replayed(spark, sample):
    pending_counts = sql(
        sample,
        "SELECT etl_date, count(*) FROM stg_trades WHERE etl_date < '2026-08-13' GROUP BY ALL",
    )
    assert_same_rows(
        collect_tuples(
            unjudged_batches(spark, sample), "etl_date", "unjudged_versions"
        ),
        pending_counts.fetchall(),
    )
    lake = create_scratch_lake(spark, sample, STAGED, VALID, REJECTED)
    replay(lake, date(2026, 8, 1), date(2026, 8, 12))
    assert unjudged_batches(spark, str(lake.root)).isEmpty()
