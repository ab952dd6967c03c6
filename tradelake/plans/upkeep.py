"""Periodic maintenance jobs that compact tables for faster reads and refresh derived tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from tradelake.reports.history import build_version_history
from tradelake.schema import STAGED, VALID, VERSION_HISTORY, Table
from tradelake.sources.lake import Lake
from tradelake.sources.parallel import get_shuffle_partitions
from tradelake.sources.parquet import repartition_for_write

log = logging.getLogger(__name__)


def compact(lake: Lake, table: Table, buckets: int | None = None) -> None:
    """Compact a table's changes into a new base of evenly sized files, so that reads need no join.

    ``buckets`` sets the bucket count for this base and all later ones. Runs shuffle only their batch, not the
    bucketed base, provided that the number of shuffle partitions does not exceed the bucket count.
    """
    if buckets and buckets < get_shuffle_partitions(lake.spark):
        log.warning(
            "with fewer buckets than shuffle partitions, runs will still shuffle %s",
            table.name,
        )
    with lake.transaction():
        df = lake.read(table)
        lake.replace(
            table,
            (
                df
                if buckets or lake.bucket_count(table)
                else repartition_for_write(df, table)
            ),
            buckets,
        )


def publish_version_history(lake: Lake) -> DataFrame:
    """Overwrite the version history table with each trade version's effective period, and return it."""
    with lake.transaction():
        return lake.replace(
            VERSION_HISTORY, build_version_history(lake.read(STAGED), lake.read(VALID))
        )
