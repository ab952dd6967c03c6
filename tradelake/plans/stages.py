"""Pipeline stages that follow the load. Each writes only the rows that it changes."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame

from tradelake.functions.calendar import in_arrival_window
from tradelake.operators.acceptance import (
    build_book_changes,
    get_newly_expired_trades,
    select_accepted_records,
)
from tradelake.operators.rejection import is_refused, refused, with_existing_version
from tradelake.operators.staging import stage_records, with_last_updated
from tradelake.runs import Run
from tradelake.schema import RAW, REJECTED, STAGED, VALID
from tradelake.sources.lake import Lake
from tradelake.sources.scratch import materialized


def stage_window(lake: Lake, run: Run) -> DataFrame:
    """Clean and deduplicate the window's raw rows, and upsert them into the staged table."""
    with lake.transaction():
        records = stage_records(
            lake.read(RAW).filter(in_arrival_window(run)), run.today
        )
        return lake.add(STAGED, with_last_updated(records, run.run_time))


def accept_window(lake: Lake, run: Run) -> DataFrame:
    """Merge each trade's highest valid staged version in the window into the book, and expire matured trades."""
    with lake.transaction():
        records = with_last_updated(_read_staged_window(lake, run), run.run_time)
        book = lake.read(VALID)
        return lake.add(
            VALID,
            build_book_changes(
                select_accepted_records(records, book), records, book, run.today
            ),
        )


def reject_window(lake: Lake, run: Run) -> DataFrame:
    """Upsert the window's records with invalid dates or stale versions into the rejected table, deleting no rows."""
    with lake.transaction():
        joined = with_existing_version(_read_staged_window(lake, run), lake.read(VALID))
        return lake.add(REJECTED, with_last_updated(refused(joined), run.run_time))


def process_window(lake: Lake, run: Run) -> None:
    """Stage, accept and reject. Equivalent to running the three stages separately, but cheaper."""
    with lake.lock.held():
        stored = _read_staged_window(lake, run)
        newly_staged = stage_window(lake, run)
        with materialized(
            stored.join(newly_staged, list(STAGED.key), "left_anti")
        ) as unchanged:
            accept_and_reject_records(
                lake, newly_staged.unionByName(unchanged), run.run_time
            )


def accept_and_reject_records(
    lake: Lake, records: DataFrame, run_time: datetime
) -> None:
    """Update the book and the rejected table from staged records, joining them to the book only once."""
    with lake.transaction():
        book = lake.read(VALID)
        with materialized(
            with_existing_version(records, book, has_buckets=lake.has_buckets(VALID))
        ) as joined:
            accepted = with_last_updated(joined.filter(~is_refused()), run_time)
            changes = build_book_changes(accepted, accepted, book, run_time.date())
            lake.add_together(
                {VALID: changes, REJECTED: with_last_updated(refused(joined), run_time)}
            )


def expire_matured(lake: Lake, today: date) -> DataFrame:
    """Mark matured trades as expired without processing a batch."""
    with lake.transaction():
        return lake.add(VALID, get_newly_expired_trades(lake.read(VALID), today))


def _read_staged_window(lake: Lake, run: Run) -> DataFrame:
    return lake.read(STAGED).filter(in_arrival_window(run))
