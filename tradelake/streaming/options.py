"""Source options, checkpointing and clock shared by all streams.

Each micro-batch is idempotent and applied in a single lake transaction. Spark can therefore safely
replay a batch after a restart without losing or duplicating rows.
"""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tradelake.runs import now
from tradelake.schema import RECORD_COLUMNS, Table
from tradelake.sources.lake import Lake
from tradelake.sources.location import Location

log = logging.getLogger(__name__)

IDLE_CHECK_SECONDS = 60
# By default, Spark ignores files over a week older than the newest one. Late files must never be dropped.
_UNLIMITED_FILE_AGE = "3650000d"


@dataclass(frozen=True)
class StreamOptions:
    """Trigger, micro-batch size and clock settings for a stream.

    With a trigger ``interval`` such as '1 minute', the stream keeps running; otherwise it processes the
    available data and stops. Micro-batches are limited to ``max_files`` if set, otherwise to ``max_bytes``.
    A fixed ``run_time`` overrides the current time.
    """

    interval: str | None = None
    max_files: int | None = None
    max_bytes: int = 256 * 1024**3
    run_time: datetime | None = None

    def clock(self, spark: SparkSession) -> datetime:
        return self.run_time or now(spark)

    def reader(self, spark: SparkSession) -> DataStreamReader:
        rate_limit = (
            {"maxFilesPerTrigger": self.max_files}
            if self.max_files
            else {"maxBytesPerTrigger": self.max_bytes}
        )
        return spark.readStream.options(maxFileAge=_UNLIMITED_FILE_AGE, **rate_limit)


def read_table_stream(
    spark: SparkSession,
    path: str | PathLike,
    table: Table,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Stream records from a Parquet file, or from files arriving in a folder or its partitions."""
    source = Location(spark, path)
    parent, _, name = source.qualified().pattern().rpartition("/")
    # The file source requires a folder or a glob, so wrap a single file name in a glob that matches only that file.
    pattern = f"{parent}/{{{name}}}" if source.is_file() else f"{parent}/{name}"
    schema = ", ".join(f"{column} {table.types[column]}" for column in RECORD_COLUMNS)
    return options.reader(spark).schema(schema).parquet(pattern)


def start(
    name: str,
    stream_df: DataFrame,
    lake: Lake,
    process_batch: Callable[[DataFrame], object],
    options: StreamOptions,
    when_idle: Callable[[], object] | None = None,
) -> StreamingQuery:
    """Start a streaming query that applies each micro-batch atomically and checkpoints to the lake.

    Spark does not trigger a micro-batch without data. Use ``when_idle`` for work that must run regardless: it is
    called on startup, then every ``IDLE_CHECK_SECONDS`` while a query with a trigger interval is active.
    """

    def process_batch_atomically(batch_df: DataFrame, _batch_id: int) -> None:
        with lake.transaction():
            process_batch(batch_df)

    if when_idle:
        with lake.transaction():
            when_idle()
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.option(
        "checkpointLocation", str(lake.root / "_streams" / name)
    )
    query = writer.trigger(**trigger).foreachBatch(process_batch_atomically).start()
    if when_idle and options.interval:
        threading.Thread(
            target=_run_idle_task_loop,
            args=(when_idle, lake, query),
            name=f"tradelake-{name}",
            daemon=True,
        ).start()
    return query


def _run_idle_task_loop(
    when_idle: Callable[[], object], lake: Lake, query: StreamingQuery
) -> None:
    time.sleep(IDLE_CHECK_SECONDS)
    while query.isActive:
        try:
            with lake.transaction():
                when_idle()
        except Exception:
            log.exception(
                "the work between micro-batches failed, and will be tried again"
            )
        time.sleep(IDLE_CHECK_SECONDS)
