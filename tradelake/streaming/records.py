"""Streaming jobs for raw or staged records. Records may arrive out of order, and late data is never dropped.

Without a watermark, a state store would grow into a second copy of the trade book. These streams are
therefore stateless: each micro-batch is deduplicated and then merged directly into the stored tables.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradelake.functions.rules import status_on
from tradelake.operators.acceptance import (
    get_newly_expired_trades,
    select_accepted_records,
)
from tradelake.operators.hot_keys import first_per_key
from tradelake.operators.rejection import (
    SALTED_KEY,
    is_refused,
    refused,
    with_existing_version,
)
from tradelake.operators.staging import (
    clean_batches,
    filter_newer_than_stored,
    latest_first_order,
    stage_records,
    with_last_updated,
)
from tradelake.operators.upsert import (
    is_small_batch,
    prefilter_by_keys,
    prefilter_by_batch_trades,
)
from tradelake.reports.layers import status_counts
from tradelake.schema import (
    LEADING_VERSIONS,
    RECORD_COLUMNS,
    REJECTED,
    STAGED,
    STATUS_COUNTS,
    VALID,
    Table,
)
from tradelake.sources.lake import Lake
from tradelake.sources.parquet import empty_table
from tradelake.sources.scratch import materialized
from tradelake.streaming.options import StreamOptions, start

LAST_EXPIRY_DATE_KEY = "streams expired matured trades on"
STATUS_COUNTS_VERSION_KEY = "status counts are those of"

Changes = dict[Table, DataFrame]


def start_staging(
    raw: DataFrame, lake: Lake, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Upsert the latest delivery of each trade version from a stream of raw records into the staged table."""
    return start(
        "staging",
        raw,
        lake,
        lambda batch_df: _stage_batch(lake, batch_df, options.clock(lake.spark)),
        options,
    )


def start_accepting(
    staged: DataFrame, lake: Lake, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Upsert accepted trades from a stream of staged versions into the book, and expire matured trades."""

    def process_batch(batch_df: DataFrame) -> None:
        batch_size = batch_df.count()
        accepted_df = select_accepted_records(
            batch_df,
            _read_for_batch_keys(lake, VALID, batch_df, batch_size),
            *latest_first_order(),
            rows=batch_size,
        )
        _upsert_accepted_trades(lake, accepted_df, options.clock(lake.spark))

    return start(
        "accepting",
        staged,
        lake,
        process_batch,
        options,
        _make_expiry_callback(lake, options),
    )


def start_rejecting(
    staged: DataFrame, lake: Lake, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Populate the rejected table from a stream of staged versions, including those superseded by a later version."""
    return start(
        "rejecting",
        staged,
        lake,
        lambda batch_df: _validate_and_record_rejections(
            lake, batch_df, options.clock(lake.spark)
        ),
        options,
    )


def start_dashboard(
    staged: DataFrame, lake: Lake, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Validate and apply a stream of staged versions, committing the dashboard's counts with each micro-batch."""

    def process_batch(batch_df: DataFrame) -> None:
        _apply_change_and_update_counts(
            lake,
            lambda: _validate_and_apply_versions(
                lake, batch_df, options.clock(lake.spark)
            ),
        )

    def expire_and_update_counts() -> None:
        _apply_change_and_update_counts(lake, _make_expiry_callback(lake, options))

    return start(
        "dashboard", staged, lake, process_batch, options, expire_and_update_counts
    )


def start_micro_batch_runs(
    raw: DataFrame, lake: Lake, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Run staging, acceptance, expiry and rejection on each micro-batch of raw records."""

    def process_batch(batch_df: DataFrame) -> None:
        run_micro_batch(lake, batch_df, options.clock(lake.spark))

    return start(
        "micro_batch_runs",
        raw,
        lake,
        process_batch,
        options,
        _make_expiry_callback(lake, options),
    )


def run_micro_batch(lake: Lake, raw: DataFrame, run_time: datetime) -> None:
    """Stage, validate and upsert raw records into the book, committing all tables in one transaction.

    For each version in the batch, the latest delivery in the staged table is validated. That delivery may have
    been staged earlier without being validated. Such rows are rewritten unchanged, so the staging output is
    exactly the set of rows to validate and the table does not need a second scan.
    """
    with lake.transaction():
        _validate_and_apply_versions(
            lake, _stage_batch(lake, raw, run_time, else_stored=True), run_time
        )


def expire_matured_trades_daily(lake: Lake, run_time: datetime) -> Changes:
    """Expire matured trades. Trades mature only on a date change, so only the first call each day scans the book."""
    today = run_time.date()
    if lake.mark(LAST_EXPIRY_DATE_KEY) == str(today) or not lake.state_of(VALID):
        return {}
    lake.set_mark(LAST_EXPIRY_DATE_KEY, str(today))
    return {VALID: lake.add(VALID, get_newly_expired_trades(lake.read(VALID), today))}


def _make_expiry_callback(lake: Lake, options: StreamOptions) -> Callable[[], Changes]:
    return lambda: expire_matured_trades_daily(lake, options.clock(lake.spark))


def _apply_change_and_update_counts(
    lake: Lake, apply_change: Callable[[], Changes]
) -> None:
    """Apply a change and incrementally update the status counts from the rows it replaced and wrote.

    This must be the only change in the transaction. Counts are fully recomputed only on the first call
    or after another job has written to the tables.
    """

    def get_table_versions() -> str:
        return f"{lake.state_of(VALID)} {lake.state_of(REJECTED)}"

    def count_changed_rows(snapshot: Lake) -> DataFrame:
        rows_by_table = {
            table: _read_for_batch_keys(
                snapshot, table, changed_df, row_counts[table]
            ).join(changed_df, list(table.key), "left_semi")
            for table, changed_df in changes.items()
        }
        return status_counts(
            *(
                rows_by_table.get(table, empty_table(lake.spark, table))
                for table in (VALID, REJECTED)
            )
        )

    counts_were_current = lake.mark(STATUS_COUNTS_VERSION_KEY) == get_table_versions()
    changes = apply_change()
    if not counts_were_current:
        lake.replace(
            STATUS_COUNTS, status_counts(lake.read(VALID), lake.read(REJECTED))
        )
    elif changes:
        columns = STATUS_COUNTS.columns
        row_counts = {
            table: changed_df.count() for table, changed_df in changes.items()
        }
        retractions_df = count_changed_rows(Lake(lake.spark, lake.root)).select(
            *(-F.col(name) for name in columns)
        )
        combined_df = (
            lake.read(STATUS_COUNTS)
            .union(count_changed_rows(lake))
            .union(retractions_df)
        )
        lake.replace(
            STATUS_COUNTS,
            combined_df.agg(*(F.sum(name).alias(name) for name in columns)),
        )
    lake.set_mark(STATUS_COUNTS_VERSION_KEY, get_table_versions())


def _read_for_batch_keys(
    lake: Lake, table: Table, batch_df: DataFrame, batch_size: int
) -> DataFrame:
    """Read a superset of the rows matching the batch's keys. For a small batch, the table is scanned but not shuffled."""
    if is_small_batch(batch_size):
        return lake.read(table, lambda df: prefilter_by_keys(df, batch_df, table.key))
    return lake.read(table)


def _stage_batch(
    lake: Lake, raw: DataFrame, run_time: datetime, else_stored: bool = False
) -> DataFrame:
    """Stage a batch and return the rows written. Deduplication and the table join share one shuffle of the batch."""
    today = run_time.date()
    existing_df = _read_for_batch_keys(
        lake, STAGED, clean_batches(raw, today), raw.count()
    )
    return lake.add(
        STAGED,
        filter_newer_than_stored(
            with_last_updated(stage_records(raw, today), run_time),
            existing_df,
            else_stored,
        ),
    )


def _validate_and_apply_versions(
    lake: Lake, staged: DataFrame, run_time: datetime
) -> Changes:
    changes = _validate_and_record_rejections(lake, staged, run_time)
    return {
        VALID: _upsert_accepted_trades(lake, changes[LEADING_VERSIONS], run_time),
        REJECTED: changes[REJECTED],
    }


def _upsert_accepted_trades(
    lake: Lake, accepted_df: DataFrame, run_time: datetime
) -> DataFrame:
    """Upsert trades into the book and return the rows written. A trade expired and then amended appears twice."""
    expiry_changes = expire_matured_trades_daily(lake, run_time)
    upserted_df = lake.add(
        VALID,
        with_last_updated(accepted_df, run_time).withColumn(
            "trade_status", status_on(run_time.date())
        ),
    )
    return upserted_df.union(expiry_changes[VALID]) if expiry_changes else upserted_df


def _validate_and_record_rejections(
    lake: Lake, staged: DataFrame, run_time: datetime
) -> Changes:
    """Validate the batch along with each trade's current leading version. Write rejections and new leading versions."""
    batch_size = staged.count()
    leading_df, book_df = (
        _read_for_batch_keys(lake, table, staged, batch_size)
        for table in (LEADING_VERSIONS, VALID)
    )
    book_size = None if is_small_batch(batch_size) else lake.stored_rows(VALID)
    with (
        materialized(
            prefilter_by_batch_trades(leading_df, staged, batch_size)
        ) as filtered_leading_df,
        materialized(
            _classify_versions(staged, filtered_leading_df, book_df, book_size)
        ) as classified_df,
    ):
        new_leading_df = classified_df.filter(F.col("is_arrival") & ~is_refused())
        return lake.add_together(
            {
                REJECTED: with_last_updated(refused(classified_df), run_time),
                LEADING_VERSIONS: new_leading_df,
            }
        )


def _classify_versions(
    staged: DataFrame, leading_df: DataFrame, book_df: DataFrame, book_size: int | None
) -> DataFrame:
    """Classify and deduplicate versions, keeping the latest accepted and latest rejected delivery of each."""
    candidates_df = staged.selectExpr(*RECORD_COLUMNS, "true AS is_arrival").union(
        leading_df.selectExpr("*", "false")
    )
    classified_df = with_existing_version(
        candidates_df, book_df, book_rows=book_size
    ).withColumn("is_refused", is_refused())
    deduplicated_df = first_per_key(
        classified_df,
        [*SALTED_KEY, "version", "is_refused"],
        [F.desc("is_arrival"), *latest_first_order()],
    )
    return deduplicated_df.drop("salt", "is_refused")
