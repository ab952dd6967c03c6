"""The scheduled daily pipeline, from file ingestion to data quality checks."""

from __future__ import annotations

import logging
import time
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tradelake.functions.file_names import batch_file_name
from tradelake.plans.deliveries import upload
from tradelake.plans.gate import RunFailedError, enforce_quality
from tradelake.plans.load import load_window
from tradelake.plans.stages import process_window
from tradelake.runs import Run
from tradelake.schema import (
    LEADING_VERSIONS,
    LOAD_FAILURES,
    LOAD_HISTORY,
    RAW,
    REJECTED,
    STAGED,
    TRADE_FIELDS,
    VALID,
)
from tradelake.sources.batch_files import write_batch_files
from tradelake.sources.lake import Lake
from tradelake.sources.landing import LandingSource, LandingFolder, UploadFolder
from tradelake.sources.location import Location

log = logging.getLogger(__name__)

POLL_SECONDS = 60


class MissingBatchError(RunFailedError):
    """The day's main file was not delivered, so nothing was written."""


def run_day(
    lake: Lake,
    landing: LandingSource,
    batch_date: date | None = None,
    run_time: datetime | None = None,
    full_refresh: bool = False,
    wait: timedelta = timedelta(0),
    upload_folder: Location | None = None,
) -> list[Row]:
    """Load, stage, accept and reject one batch, then enforce the quality checks and return their results.

    The batch date defaults to today and the run time to now. Each stage commits separately and is
    idempotent, so retrying the same call completes an interrupted run. Other runs block until this one ends.
    With ``full_refresh``, the stages run through ``run_full_refresh``. With an ``upload_folder``, the landed
    files are first uploaded there, and the run loads from that folder.
    """
    run = Run.starting_now(lake.spark, batch_date, run_time)
    await_batch_file(landing, run.batch_date, wait)
    with lake.lock.held():
        if upload_folder:
            upload(landing, upload_folder)
            landing = UploadFolder(lake.spark, upload_folder)
        if full_refresh:
            run_full_refresh(lake, landing, run)
        else:
            _run_stages(lake, landing, run)
        return enforce_quality(lake)


def resend_records(
    lake: Lake, records: DataFrame, folder: Location, run: Run
) -> list[Row]:
    """Export raw records, such as repairs, as the run's batch in a dedicated landing folder, then run that day.

    Records containing line breaks are dropped because they cannot be loaded. An existing batch in the folder
    is not overwritten, so retrying the same call completes an interrupted run on the same files.
    """
    landing = LandingFolder(lake.spark, folder)
    if landing.has(batch_file_name(run.batch_date)):
        log.warning(
            "%s already holds batch %s, which is used as it is", folder, run.batch_date
        )
    else:
        loadable = records.filter(~F.concat_ws("", *TRADE_FIELDS).rlike(r"[\r\n]"))
        batch = loadable.withColumn("etl_date", F.lit(run.batch_date))
        write_batch_files(batch, folder, even_if_empty=[run.batch_date])
    return run_day(lake, landing, run.batch_date, run.run_time)


def run_full_refresh(lake: Lake, landing: LandingSource, run: Run) -> None:
    """Clear the four layers, the load history and all checkpoints, then rebuild from the window's files only.

    Everything is committed atomically, so readers never see the truncated tables.
    """
    with lake.transaction():
        lake.clear(
            RAW, LOAD_HISTORY, LOAD_FAILURES, STAGED, LEADING_VERSIONS, VALID, REJECTED
        )
        lake.clear_marks()
        _run_stages(lake, landing, run)


def await_batch_file(landing: LandingSource, batch_date: date, wait: timedelta) -> None:
    """Poll for the day's main file; raise ``MissingBatchError`` if it does not arrive within ``wait``."""
    name = batch_file_name(batch_date)
    deadline = time.monotonic() + wait.total_seconds()
    while not landing.has(name):
        remaining = deadline - time.monotonic()
        if remaining <= 0:
            raise MissingBatchError(f"{name} has not been delivered")
        time.sleep(min(POLL_SECONDS, remaining))


def _run_stages(lake: Lake, landing: LandingSource, run: Run) -> None:
    log.info("batch %s: loading files", run.batch_date)
    load_window(lake, landing, run)
    log.info("batch %s: staging and judging records", run.batch_date)
    process_window(lake, run)
