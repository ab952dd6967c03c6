"""CLI tests using generated trades."""

import csv
import os
import subprocess
import sys
from collections import Counter
from datetime import date
from pathlib import Path
from unittest.mock import create_autospec

import pytest

from tests.support import assert_same_rows, sql, collect_tuples, write_table
from tradelake import cli
from tradelake.cli import build_parser, main
from tradelake.queries.catalog import QUERIES
from tradelake.queries.runs_sql import ACCEPT_TRADES
from tradelake.queries.snapshot import create_scratch_lake
from tradelake.schema import RAW, STAGED, VALID
from tradelake.sources.generator import generate_trades


def test_generated_trades_are_in_range_and_deterministic(spark):
    batch_date = date(2026, 8, 14)
    rows = collect_tuples(generate_trades(spark, batch_date, seed=5))
    versions_per_trade = Counter(Counter(row[0] for row in rows).values())
    assert (
        versions_per_trade[1] == 1050
        and versions_per_trade[2] + versions_per_trade[3] == 50
    )
    days_to_maturity = [(date.fromisoformat(row[5]) - batch_date).days for row in rows]
    assert (
        sum(-30 <= days < 0 for days in days_to_maturity)
        == 50
        == sum(not 30 <= days <= 1825 for days in days_to_maturity)
    )
    assert all(
        10_000 <= float(row[3]) <= 10_000_000 and len(row[0]) == 8 for row in rows
    )
    assert (len({row[2] for row in rows}), len({row[4] for row in rows})) == (20, 7)
    assert (
        rows
        == collect_tuples(generate_trades(spark, batch_date, seed=5))
        != collect_tuples(generate_trades(spark, batch_date, seed=6))
    )


def test_generate_run_and_report(spark, tmp_path):
    lake_dir, landing_dir, report_dir = (
        str(tmp_path / name) for name in ("lake", "landing", "report")
    )
    run_args = [
        "run",
        "--lake",
        lake_dir,
        "--landing",
        landing_dir,
        "--run-time",
        "2026-08-14T22:00",
    ]
    assert main(run_args) == 1

    assert main(["generate", "--to", landing_dir, "--batch-date", "2026-08-14"]) == 0
    with open(tmp_path / "landing" / "trades_2026-08-14.csv", newline="") as file:
        source_records = list(csv.DictReader(file))
    assert len({record["TRADE_ID"] for record in source_records}) == 1100

    assert main(run_args) == 0
    assert (
        main(["query", "dashboard_counts", "--tables", lake_dir, "--to", report_dir])
        == 0
    )
    counts = dict(collect_tuples(spark.read.parquet(report_dir), "status", "trades"))
    assert counts == {
        "Active": 1050,
        "Expired": 0,
        "Rejected": len(source_records) - 1050,
    }

    assert main(["expire", "--lake", lake_dir, "--run-time", "2040-01-01"]) == 0
    assert (
        main(
            [
                "query",
                "maturity_ladder",
                "--tables",
                lake_dir,
                "--run-time",
                "2026-08-15",
                "--to",
                f"{report_dir}2",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{report_dir}2").isEmpty()


def test_executors_write_files_without_package_installed(tmp_path):
    """Run from a temporary directory, since workers can import packages from the working directory."""
    project_root = str(Path(cli.__file__).parent.parent)
    script = f"import sys; sys.path.insert(0, {project_root!r}); from tradelake.cli import main; sys.exit(main())"
    args = ["generate", "--to", "landing", "--batch-date", "2026-08-14"]
    submit_args = "--conf spark.sql.shuffle.partitions=2 --conf spark.ui.enabled=false --master local[2] pyspark-shell"
    env = os.environ | {"PYSPARK_SUBMIT_ARGS": submit_args}
    subprocess.run(
        [sys.executable, "-c", script, *args],
        cwd=tmp_path,
        env=env,
        check=True,
        timeout=300,
    )
    assert (tmp_path / "landing" / "trades_2026-08-14.csv").is_file()


def test_failed_quality_check_is_logged_and_exits_nonzero(spark, odd, tmp_path, caplog):
    lake_dir = str(tmp_path)
    assert (
        main(
            [
                "adopt",
                "--lake",
                lake_dir,
                "--table",
                "valid_trades",
                "--source",
                f"{odd}/valid_trades.parquet",
            ]
        )
        == 0
    )
    assert main(["check", "--lake", lake_dir]) == 1
    assert "accepted_values on valid_trades.currency" in caplog.records[-1].getMessage()


def test_remaining_commands_dispatch_to_jobs(spark, monkeypatch, tmp_path):
    """The jobs are tested separately, so they are replaced with mocks that only validate call signatures."""
    job_mocks = []
    for name in (
        "daily",
        "deliveries",
        "gate",
        "load",
        "recovery",
        "stages",
        "upkeep",
        "files",
        "records",
        "totals",
    ):
        job_mocks.append(create_autospec(getattr(cli, name)))
        monkeypatch.setattr(cli, name, job_mocks[-1])
    write_table(
        tmp_path / "source" / "raw.parquet",
        RAW,
        [(*"ABCDEFG", date(2026, 8, day)) for day in (13, 14)],
    )
    option_values = {
        name: str(tmp_path / name) for name in ("lake", "landing", "to", "source")
    }
    option_values |= dict.fromkeys(("first", "last", "since", "dates"), "2026-08-14")
    option_values |= {
        "table": "raw_trades",
        "layer": "book",
        "statement": "SELECT * FROM raw_trades",
        "buckets": "8",
    }

    for name in [
        "adopt",
        *(name for name in cli.COMMANDS if name not in ("adopt", "generate")),
    ]:
        calls_before = sum(len(job.mock_calls) for job in job_mocks)
        options = [
            f"--{option}={option_values[option]}"
            for option in cli.COMMANDS[name].options
            if option in option_values
        ]
        assert main([name, *options]) == 0
        needs_no_job = name in ("adopt", "export", "unused", "place-layer", "sql")
        assert (
            needs_no_job or sum(len(job.mock_calls) for job in job_mocks) > calls_before
        ), name
    assert [path.name for path in (tmp_path / "to").iterdir()] == [
        "trades_2026-08-14.csv"
    ]


def test_job_query_on_lake_is_dry_run(spark, odd, tmp_path):
    lake = create_scratch_lake(spark, odd, STAGED, VALID)
    output_dir = str(tmp_path / "result")
    time_args = ["--batch-date", "2026-08-14", "--run-time", "2026-08-15T06:00"]
    assert (
        main(
            [
                "query",
                "accept_trades",
                "--tables",
                str(lake.root),
                "--to",
                output_dir,
                *time_args,
            ]
        )
        == 0
    )
    assert_same_rows(
        collect_tuples(spark.read.parquet(output_dir)),
        sql(odd, ACCEPT_TRADES).fetchall(),
    )
    assert_same_rows(
        collect_tuples(lake.read(VALID)), sql(odd, "FROM valid_trades").fetchall()
    )


@pytest.mark.parametrize(
    "command",
    [[], ["run"], ["query"], *(["query", name] for name in QUERIES)],
    ids=" ".join,
)
def test_help_is_available(command):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([*command, "--help"])
