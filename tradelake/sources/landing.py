"""Listing and reading trade files delivered to a landing folder."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from itertools import chain
from os import PathLike
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradelake.sources.executors import resolve_filesystem
from tradelake.sources.file_lines import LineReader
from tradelake.sources.location import Location
from tradelake.sources.text_files import compress_files

log = logging.getLogger(__name__)

# Files that are still being written, and the staging and backup folders used by Spark and this library.
_IN_PROGRESS_FILE_PATTERN = re.compile(r"[_.].*|.*\._COPYING_", re.DOTALL)
_TEMP_FOLDER_PATTERN = re.compile(
    r"_temporary|\.spark-staging-.*|_(writing|replaced)-[0-9a-f]{32}"
)
_MAX_CONCURRENT_LISTINGS = 32
_LISTING_SCHEMA = pa.schema(
    {"stored_path": pa.string(), "size": pa.int64(), "modified_millis": pa.int64()}
)
_INSPECTION_FIELDS = {
    "compression": pa.string(),
    "data_lines": pa.int64(),
    "error_text": pa.string(),
}


class OpenFiles(NamedTuple):
    """Inspected files and their lines.

    ``files`` has the input columns plus compression, data_lines and error_text (set if the file is unreadable).
    ``lines`` has one row per line of each readable file: the input columns, then line_no and line_text.
    """

    files: DataFrame
    lines: DataFrame


class LandingSource(Protocol):
    """Interface that jobs use to access deliveries."""

    def has(self, file_path: str) -> bool:
        """Return whether a delivery exists for this path."""

    def files(self, days: Sequence[date] | None = None) -> DataFrame:
        """List deliveries with their delivery_id, file_path and arrived_at.

        If ``days`` is given, the result includes at least the deliveries named for those dates.
        """

    def open(self, files: DataFrame) -> OpenFiles:
        """Inspect and read the given files."""

    def compress(self, files: DataFrame, folder: Location) -> DataFrame:
        """Write each of the given files to its ``target`` path as gzip. Returns ``delivery_id`` and ``lines``."""


class LandingFolder:
    """Plain or compressed text files at any depth under a folder. Arrival time is the file's modification time.

    Senders should write a file under a name starting with '_' or '.' and rename it when done.
    """

    def __init__(self, spark: SparkSession, root: str | PathLike | Location):
        self.spark = spark
        self.root = Location(spark, root).qualified()

    def has(self, file_path: str) -> bool:
        """Return whether the path exists. Folders count too, because exports write each batch as a folder."""
        return (self.root / file_path).exists()

    def files(self, days: Sequence[date] | None = None) -> DataFrame:
        """Also ``stored_path`` and ``size``. A file that is delivered again gets a new id."""
        names = [""] if days is None else [f"trades_{day}" for day in days]
        matching = (
            entry for entry in self._walk() if any(name in entry[0] for name in names)
        )
        entries = [dict(zip(_LISTING_SCHEMA.names, entry)) for entry in matching]
        return self.spark.createDataFrame(
            pa.Table.from_pylist(entries, _LISTING_SCHEMA)
        ).selectExpr(
            "xxhash64(stored_path, timestamp_millis(modified_millis)) AS delivery_id",
            "stored_path AS file_path",
            "CAST(timestamp_millis(modified_millis) AS timestamp_ntz) AS arrived_at",
            "stored_path",
            "size",
        )

    def open(self, files: DataFrame) -> OpenFiles:
        """Inspect and read only the given files, so a run's cost does not grow with the folder's history."""
        reader = LineReader(self.spark, str(self.root))
        selected = files.toArrow()
        inspections = reader.inspect(
            self.spark,
            selected["stored_path"].to_pylist(),
            selected["size"].to_pylist(),
        )
        inspection_cols = [
            pa.array([getattr(result, name) for result in inspections], dtype)
            for name, dtype in _INSPECTION_FIELDS.items()
        ]
        inspected = pa.table(
            [*selected.columns, *inspection_cols], [*files.columns, *_INSPECTION_FIELDS]
        )
        schema = (
            StructType([*files.schema])
            .add("compression", "string")
            .add("data_lines", "long")
        )
        return OpenFiles(
            self.spark.createDataFrame(inspected, schema.add("error_text", "string")),
            reader.lines(files, selected, inspections),
        )

    def compress(self, files: DataFrame, folder: Location) -> DataFrame:
        return compress_files(files, self.root, folder)

    def _walk(self) -> Iterator[tuple[str, int, int]]:
        """List files recursively. Unlike Spark's listing, this includes empty files and folders named like ``_emea``.

        Folders at the same depth are listed concurrently, since each costs a round trip to storage.
        """
        filesystem, root = resolve_filesystem(str(self.root))

        def list_entries(prefix: str) -> list[tuple[str, fs.FileInfo]]:
            entries = filesystem.get_file_info(
                fs.FileSelector(f"{root}/{prefix}", allow_not_found=True)
            )
            return [(prefix, entry) for entry in entries]

        folders = [""]
        with ThreadPoolExecutor(_MAX_CONCURRENT_LISTINGS) as pool:
            while folders:
                listings, folders = pool.map(list_entries, folders), []
                for prefix, entry in chain.from_iterable(listings):
                    name, is_folder = (
                        entry.base_name,
                        entry.type == fs.FileType.Directory,
                    )
                    if (
                        _TEMP_FOLDER_PATTERN if is_folder else _IN_PROGRESS_FILE_PATTERN
                    ).fullmatch(name):
                        if is_folder or not (
                            name == "_SUCCESS" or name.endswith(".crc")
                        ):
                            log.warning(
                                "skipped %s%s, which is named as unfinished or replaced",
                                prefix,
                                name,
                            )
                    elif is_folder:
                        folders.append(f"{prefix}{name}/")
                    else:
                        yield prefix + name, entry.size or 0, (
                            entry.mtime_ns or 0
                        ) // 1_000_000


class UploadFolder(LandingFolder):
    """Lists uploaded files under their original delivery paths, so a load never ingests both copies."""

    def files(self, days: Sequence[date] | None = None) -> DataFrame:
        return (
            super()
            .files(days)
            .withColumn("file_path", F.regexp_replace("stored_path", r"\.gz\z", ""))
        )
