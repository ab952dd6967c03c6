"""Run tradelake's jobs, streams and queries. The exit status is 0 on success and 1 if a run fails."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tradelake.plans import daily, deliveries, gate, load, recovery, stages, upkeep
from tradelake.queries.catalog import QUERIES
from tradelake.reports.raw_values import repair_dates
from tradelake.runs import Run
from tradelake.schema import RAW, STAGED, TABLES, Table
from tradelake.session import session_builder
from tradelake.sources.batch_files import write_batch_files
from tradelake.sources.generator import write_landing_file, generate_trades
from tradelake.sources.lake import Lake
from tradelake.sources.landing import LandingFolder
from tradelake.sources.location import Location
from tradelake.sources.lock import LakeBusyError
from tradelake.streaming import files, records, totals
from tradelake.streaming.options import StreamOptions, read_table_stream

log = logging.getLogger("tradelake")

SHOWN_ROWS = 100

_DAY = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
OPTIONS = {
    "lake": {"required": True, "help": "root folder of the stored tables"},
    "landing": {"required": True, "help": "folder in which the trade files land"},
    "to": {"required": True, "help": "folder to write to"},
    "source": {"required": True, "help": "Parquet file or folder to read"},
    "table": {"required": True, "choices": TABLES},
    "layer": {
        "required": True,
        "choices": sorted({table.layer for table in TABLES.values()}),
    },
    "statement": {"required": True},
    "batch-date": {**_DAY, "help": "default: the day of the run time"},
    "run-time": {
        "type": datetime.fromisoformat,
        "help": "stands in for the clock; default: now",
    },
    "first": {**_DAY, "required": True, "help": "first batch date"},
    "last": {**_DAY, "required": True, "help": "last batch date"},
    "since": {**_DAY, "help": "leave out earlier batches"},
    "dates": {
        **_DAY,
        "nargs": "+",
        "help": "default: the dates with a file that missed its window",
    },
    "full-refresh": {"action": "store_true", "help": "discard the four layers first"},
    "wait-minutes": {
        "type": float,
        "default": 0,
        "help": "how long to wait for the day's file",
    },
    "upload-to": {
        "help": "upload the landed files to this folder and load them from there"
    },
    "buckets": {
        "type": int,
        "help": "bucket the table on its key; use at least the number of shuffle partitions",
    },
    "any-date": {
        "action": "store_true",
        "help": "load all new trade files, not only those of the window",
    },
    "again": {
        "action": "store_true",
        "help": "ignore the progress of an earlier replay",
    },
    "into-book": {
        "action": "store_true",
        "help": "also stage and judge the records at once",
    },
    "interval": {
        "help": "keep running with this trigger, such as '1 minute'; default: drain and end"
    },
    "max-files": {"type": int, "help": "files per micro-batch"},
    "ordinary": {"type": int, "default": 1000, "help": "number of ordinary trades"},
    "amended": {
        "type": int,
        "default": 50,
        "help": "number of trades sent in several versions",
    },
    "faulty": {
        "type": int,
        "default": 50,
        "help": "number of trades that mature before execution",
    },
    "seed": {"type": int, "default": 0},
}

_CLOCKS = ("batch-date", "run-time")
_PACE = ("interval", "max-files", "run-time")


class Command(NamedTuple):
    action: Callable[[Call], None]
    options: tuple[str, ...]


COMMANDS: dict[str, Command] = {}


class Call:
    """The parsed arguments of a CLI invocation and the resources they refer to."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark = spark
        self.args = args
        self.run = Run.starting_now(
            spark, getattr(args, "batch_date", None), getattr(args, "run_time", None)
        )

    @property
    def lake(self) -> Lake:
        return Lake(self.spark, self.args.lake)

    @property
    def landing(self) -> LandingFolder:
        return LandingFolder(self.spark, self.args.landing)

    @property
    def target(self) -> Location:
        return Location(self.spark, self.args.to)

    @property
    def stream_options(self) -> StreamOptions:
        return StreamOptions(
            interval=self.args.interval,
            max_files=self.args.max_files,
            run_time=self.args.run_time,
        )

    def stream(
        self,
        start: Callable[[DataFrame, Lake, StreamOptions], StreamingQuery],
        table: Table,
    ) -> None:
        """Start a streaming query on the source and wait for it to terminate."""
        source_df = read_table_stream(
            self.spark, self.args.source, table, self.stream_options
        )
        start(source_df, self.lake, self.stream_options).awaitTermination()


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.action(Call(session_builder().getOrCreate(), args))
    except (gate.RunFailedError, LakeBusyError) as error:
        log.error("%s", error)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tradelake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (action, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        for option in options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
        subparser.set_defaults(action=action)
    _add_result_option(subparsers.choices["sql"])

    query_parser = subparsers.add_parser("query", help="Show or save a named query.")
    query_subparsers = query_parser.add_subparsers(required=True, metavar="name")
    for name, query in QUERIES.items():
        _add_query_options(
            query_subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            ),
            query,
        )
    return parser


def command(*options: str) -> Callable:
    """Register the decorated function as a subcommand named after it."""

    def register(action: Callable[[Call], None]) -> Callable[[Call], None]:
        COMMANDS[action.__name__.strip("_").replace("_", "-")] = Command(
            action, options
        )
        return action

    return register


@command("lake", "landing", *_CLOCKS, "full-refresh", "wait-minutes", "upload-to")
def _run(call: Call) -> None:
    """Load, stage, accept and reject one batch, then enforce the quality checks."""
    args = call.args
    daily.run_day(
        call.lake,
        call.landing,
        call.run.batch_date,
        call.run.run_time,
        full_refresh=args.full_refresh,
        wait=timedelta(minutes=args.wait_minutes),
        upload_folder=Location(call.spark, args.upload_to) if args.upload_to else None,
    )


@command("landing", "to")
def _upload(call: Call) -> None:
    """Compress and copy new trade files to an upload folder without overwriting existing files."""
    deliveries.upload_landing_folder(
        call.spark, call.args.landing, call.args.to
    ).groupBy("outcome").count().show()


@command("lake", "landing", "batch-date", "any-date")
def _load(call: Call) -> None:
    """Append new files in the arrival window to the raw table, skipping unreadable files."""
    lake, landing = call.lake, call.landing
    result = (
        load.load_all(lake, landing)
        if call.args.any_date
        else load.load_window(lake, landing, call.run)
    )
    result.outcomes.groupBy("outcome").count().show()


@command("lake", *_CLOCKS)
def _stage(call: Call) -> None:
    """Clean and deduplicate the arrival window's raw rows into the staged table."""
    stages.stage_window(call.lake, call.run)


@command("lake", *_CLOCKS)
def _accept(call: Call) -> None:
    """Upsert the arrival window's latest valid versions into the trade book and expire matured trades."""
    stages.accept_window(call.lake, call.run)


@command("lake", *_CLOCKS)
def _reject(call: Call) -> None:
    """Store the arrival window's records that have invalid dates or stale versions, with rejection reasons."""
    stages.reject_window(call.lake, call.run)


@command("lake", "run-time")
def _expire(call: Call) -> None:
    """Mark matured trades as expired, on a day without a batch."""
    stages.expire_matured(call.lake, call.run.today)


@command("lake")
def _check(call: Call) -> None:
    """Run the data quality checks and exit with an error if any fail."""
    gate.enforce_quality(call.lake)


@command("lake", "landing", "run-time", "dates")
def _backfill(call: Call) -> None:
    """Reprocess past batch dates using the current run time."""
    recovery.backfill(call.lake, call.landing, call.run.run_time, call.args.dates)


@command("lake", "to", *_CLOCKS)
def _resend_repairs(call: Call) -> None:
    """Export records with repaired dates as batch files and reprocess them through the daily run."""
    lake = call.lake
    daily.resend_records(
        lake, repair_dates(lake.read(RAW), call.run), call.target, call.run
    )


@command("lake", "first", "last", "again")
def _replay(call: Call) -> None:
    """Replay loaded batches as if each had run on schedule."""
    recovery.replay(call.lake, call.args.first, call.args.last, again=call.args.again)


@command("lake", "landing")
def _reload(call: Call) -> None:
    """Overwrite the raw table by reloading all trade files in the landing folder."""
    load.reload_archive(call.lake, call.landing)


@command("lake", "run-time", "since")
def _rebuild(call: Call) -> None:
    """Rebuild the staged, valid and rejected tables from the raw history."""
    recovery.rebuild(call.lake, call.run.run_time, call.args.since)


@command("lake", "landing", "into-book", *_PACE)
def _stream_load(call: Call) -> None:
    """Append trade files to the raw table as they land."""
    files.start_ingestion_stream(
        call.landing, call.lake, call.stream_options, call.args.into_book
    ).awaitTermination()


@command("lake", "landing", "first", "last", *_PACE)
def _stream_daily(call: Call) -> None:
    """Trigger the daily runs from the stream of landing files."""
    files.run_daily_stream(
        call.landing, call.lake, call.args.first, call.args.last, call.stream_options
    )


@command("lake", "source", *_PACE)
def _stream_stage(call: Call) -> None:
    """Incrementally update the staged table from a stream of raw records."""
    call.stream(records.start_staging, RAW)


@command("lake", "source", *_PACE)
def _stream_accept(call: Call) -> None:
    """Incrementally update the trade book from a stream of staged versions."""
    call.stream(records.start_accepting, STAGED)


@command("lake", "source", *_PACE)
def _stream_reject(call: Call) -> None:
    """Populate the rejected table from a stream of staged versions."""
    call.stream(records.start_rejecting, STAGED)


@command("lake", "source", *_PACE)
def _stream_runs(call: Call) -> None:
    """Run the stage, accept and reject steps on every micro-batch of raw records."""
    call.stream(records.start_micro_batch_runs, RAW)


@command("lake", "source", *_PACE)
def _stream_dashboard(call: Call) -> None:
    """Validate a stream of staged versions and publish the status counts."""
    call.stream(records.start_dashboard, STAGED)


@command("lake", "source", *_PACE)
def _stream_totals(call: Call) -> None:
    """Publish control totals per batch and currency over a stream of raw records."""
    call.stream(totals.start_batch_totals, RAW)


@command("lake", "landing")
def _archive(call: Call) -> None:
    """Archive newly delivered files and their lines in tables for the delivery reports."""
    deliveries.archive_deliveries(call.lake, call.landing)


@command("lake")
def _quarantine(call: Call) -> None:
    """Rebuild the quarantine table of archived lines that senders need to fix."""
    deliveries.quarantine_lines(call.lake)


@command("lake", "to", "since")
def _export(call: Call) -> None:
    """Write the raw table as daily CSV files in the landing format."""
    raw_df = call.lake.read(RAW)
    since = call.args.since
    write_batch_files(
        raw_df.filter(raw_df.etl_date >= since) if since else raw_df, call.target
    )


@command("to", "batch-date", "ordinary", "amended", "faulty", "seed")
def _generate(call: Call) -> None:
    """Write a landing file of synthetic trades for one batch date."""
    args, batch_date = call.args, call.run.batch_date
    trades_df = generate_trades(
        call.spark, batch_date, args.ordinary, args.amended, args.faulty, args.seed
    )
    log.info("wrote %s", write_landing_file(trades_df, batch_date, call.target))


@command("lake")
def _history(call: Call) -> None:
    """Rebuild the history table that records the effective period of each trade version."""
    upkeep.publish_version_history(call.lake)


@command("lake", "table", "buckets")
def _compact(call: Call) -> None:
    """Compact a table by merging its incremental changes into its base data."""
    upkeep.compact(call.lake, TABLES[call.args.table], call.args.buckets)


@command("lake")
def _unused(call: Call) -> None:
    """List orphaned folders that are no longer referenced by any table."""
    for folder in call.lake.unused_folders():
        print(folder)


@command("lake", "table", "source")
def _adopt(call: Call) -> None:
    """Register existing Parquet data as a table's contents without copying it."""
    call.lake.adopt(TABLES[call.args.table], call.args.source)


@command("lake", "layer", "to")
def _place_layer(call: Call) -> None:
    """Set the storage location for future writes to a layer."""
    call.lake.place_layer(call.args.layer, call.target)


@command("lake", "statement")
def _sql(call: Call) -> None:
    """Run Spark SQL with the lake's tables registered as temporary views, and show or save the result."""
    for name, df in zip(TABLES, call.lake.read_together(*TABLES.values())):
        df.createOrReplaceTempView(name)
    _show_or_save(call.spark.sql(call.args.statement), call)


def _add_result_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--to",
        help="new folder for the whole result as Parquet; default: show the first rows",
    )


def _show_or_save(result_df: DataFrame, call: Call) -> None:
    if call.args.to:
        result_df.write.parquet(call.args.to)
    else:
        result_df.show(SHOWN_ROWS, truncate=False)


def _add_query_options(parser: argparse.ArgumentParser, query: Callable) -> None:
    """Add options for a query's parameters. Batch date and run time default to now; other dates are required."""
    parser.add_argument(
        "--tables", required=True, help="a snapshot, or the root folder of a lake"
    )
    _add_result_option(parser)
    for option in _CLOCKS:
        parser.add_argument(f"--{option}", **OPTIONS[option])
    for parameter in _get_query_parameters(query):
        option = f"--{parameter.name.replace('_', '-')}"
        default = parameter.default
        if type(default) is date and parameter.name != "today":
            parser.add_argument(option, required=True, **_DAY)
        elif isinstance(default, int | str):
            parser.add_argument(option, type=type(default), default=default)
    parser.set_defaults(action=_run_query, query=query)


def _run_query(call: Call) -> None:
    args, run = call.args, call.run
    run_args = {
        "run": run,
        "today": run.today,
        "run_time": run.run_time,
        "options": StreamOptions(run_time=run.run_time),
    }
    values = vars(args) | run_args
    df = args.query(
        call.spark,
        args.tables,
        **{p.name: values[p.name] for p in _get_query_parameters(args.query)},
    )
    _show_or_save(df, call)


def _get_query_parameters(query: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(query).parameters.values())[2:]
