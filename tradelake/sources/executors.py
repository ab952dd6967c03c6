"""Helpers for running Python on executors: library distribution, row mapping and filesystem access."""

from __future__ import annotations

import io
import re
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tradelake
from tradelake.sources.scratch import create_scratch_folder

_ROWS_PER_BATCH = 256
_LIBRARY_ARCHIVE = "tradelake-library.zip"
_SHIP_LIBRARY_LOCK = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors where it is not installed. Subsequent calls are no-ops."""
    package = Path(tradelake.__file__).parent
    submitted_as_archive = not package.is_dir()
    with _SHIP_LIBRARY_LOCK:
        if submitted_as_archive or any(
            name.endswith(_LIBRARY_ARCHIVE) for name in spark.sparkContext.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        target = create_scratch_folder(spark, "library") / _LIBRARY_ARCHIVE
        target.create(buffer.getvalue())
        spark.sparkContext.addPyFile(str(target.qualified()))


def flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], output_schema: str
) -> DataFrame:
    """Call ``func`` with each row's values as positional arguments and flatten the results into a DataFrame."""
    ship_library(df.sparkSession)
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(output_schema)))

    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _ROWS_PER_BATCH):
                columns = (
                    column.to_pylist()
                    for column in batch.slice(offset, _ROWS_PER_BATCH).columns
                )
                output_rows = [row for values in zip(*columns) for row in func(*values)]
                yield pa.RecordBatch.from_struct_array(pa.array(output_rows, row_type))

    return df.mapInArrow(flat_map_batches, output_schema)


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style location to a PyArrow filesystem (shared mount, HDFS or object store) and path."""
    has_scheme = re.match(r"[a-z][a-z0-9]*:/", location)
    return fs.FileSystem.from_uri(
        quote(re.sub("^s3a:", "s3:", location), safe=":/@") if has_scheme else location
    )
