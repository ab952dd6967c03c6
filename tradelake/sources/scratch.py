"""Scratch space on shared storage, so that intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tradelake.sources.location import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, purpose: str) -> Location:
    """Create a folder under ``spark.checkpoint.dir`` that is deleted when the application exits."""
    folder = _get_unique_scratch_path(spark, purpose)
    folder.make_folder()
    folder.remove_on_exit()
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame for reuse. Storing it as Parquet preserves column pruning and size statistics."""
    return _write_and_read_back(
        create_scratch_folder(rows.sparkSession, "step") / "rows", rows
    )


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files when the block exits so long-running jobs do not leak storage."""
    folder = _get_unique_scratch_path(rows.sparkSession, "step")
    try:
        yield _write_and_read_back(folder, rows)
    finally:
        folder.remove()


def _get_unique_scratch_path(spark: SparkSession, purpose: str) -> Location:
    """Return a unique path in the checkpoint directory. Only local sessions fall back to the system temp directory."""
    base_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        base_dir = tempfile.gettempdir()
    return Location(spark, base_dir).fresh_child(f"tradelake-{purpose}")


def _write_and_read_back(folder: Location, rows: DataFrame) -> DataFrame:
    rows.write.parquet(str(folder))
    return rows.sparkSession.read.schema(rows.schema).parquet(str(folder))
