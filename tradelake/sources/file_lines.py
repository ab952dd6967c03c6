"""Distributed line reader for plain or compressed text files.

Spark's text reader infers compression from the file name, and a corrupt file either fails the whole job or is
silently truncated. Files are therefore read in two passes. The first scans every byte without parsing, to detect
compression and read errors and to count the lines in each split. The second uses those counts to number the lines.
"""

from __future__ import annotations

import io
import math
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructType

from tradelake.sources.executors import flat_map_rows, resolve_filesystem, ship_library
from tradelake.sources.parallel import get_shuffle_partitions, get_max_partition_bytes

UNCOMPRESSED = "none"
# Leading magic bytes that identify each compression codec.
_MAGIC_BYTE_PATTERNS = {
    "gzip": rb"\x1f\x8b",
    "bz2": rb"BZh[1-9](1AY&SY|\x17rE8P\x90)",
    "zstd": rb"\x28\xb5\x2f\xfd",
}
_CHUNK_BYTES = 4 * 1024 * 1024


class FileInspection(NamedTuple):
    """Result of inspecting a file. ``first_lines`` maps each split's byte offset to its first line number."""

    compression: str | None
    data_lines: int
    error_text: str | None
    first_lines: dict[int, int]


class LineReader:
    """Reads files under a root folder in splits. Compressed files are not splittable, so the first split reads it all."""

    def __init__(self, spark: SparkSession, root: str):
        ship_library(spark)
        self._root = root
        self._split_bytes = get_max_partition_bytes(spark)

    def inspect(
        self, spark: SparkSession, paths: Sequence[str], sizes: Sequence[int]
    ) -> list[FileInspection]:
        """Return one inspection per file. Data lines exclude the header and lines that are empty or only spaces."""
        splits = [
            (path, start)
            for path, size in zip(paths, sizes)
            for start in range(0, size or 1, self._split_bytes)
        ]
        if not splits:
            return []
        splits_df = spark.createDataFrame(
            pa.table(list(map(list, zip(*splits))), ["path", "start"])
        )
        schema = "path string, start bigint, compression string, lines bigint, data_lines bigint, error string"
        stats = flat_map_rows(
            self._in_tasks(splits_df, len(splits), sum(sizes)),
            self._inspect_split,
            schema,
        ).collect()

        results = {}
        line_offsets = dict.fromkeys(paths, 0)
        for path, start, compression, line_count, data_lines, error in sorted(stats):
            acc = results.get(path) or FileInspection(compression, 0, None, {})
            if line_count:
                acc.first_lines[start] = line_offsets[path] + 1
            results[path] = acc._replace(
                data_lines=acc.data_lines + data_lines,
                error_text=acc.error_text or error,
            )
            line_offsets[path] += line_count
        return [results[path] for path in paths]

    def lines(
        self, files: DataFrame, table: pa.Table, inspections: Sequence[FileInspection]
    ) -> DataFrame:
        """Return one row per line of each readable file: the file's columns, ``line_no`` and ``line_text``.

        ``table`` holds the rows of ``files`` as an Arrow table.
        """
        spark = files.sparkSession
        sizes = table["size"].to_pylist()
        splits = [
            (file_index, start, first_line)
            for file_index, inspection in enumerate(inspections)
            for start, first_line in inspection.first_lines.items()
            if not inspection.error_text
        ]
        file_indices, starts, first_lines = (
            pa.array([split[i] for split in splits], pa.int64()) for i in range(3)
        )
        table = (
            table.take(file_indices)
            .append_column("start", starts)
            .append_column("first_line", first_lines)
        )
        schema = (
            StructType([*files.schema]).add("start", "long").add("first_line", "long")
        )
        splits_df = self._in_tasks(
            spark.createDataFrame(table, schema), len(splits), sum(sizes)
        )
        chunks = splits_df.mapInArrow(
            self._read_splits,
            StructType([*schema]).add("lines", ArrayType(BinaryType())),
        )
        compressed_sizes = (
            size
            for result, size in zip(inspections, sizes)
            if result.compression != UNCOMPRESSED
        )
        if max(compressed_sizes, default=0) > self._split_bytes:
            # A large compressed file is decompressed by a single task, so repartition to parallelize parsing.
            chunks = chunks.repartition(
                get_shuffle_partitions(spark), "stored_path", "first_line"
            )
        exploded = chunks.select(*files.columns, "first_line", F.posexplode("lines"))
        return exploded.selectExpr(
            *files.columns, "first_line + pos AS line_no", "string(col) AS line_text"
        )

    def _in_tasks(
        self, splits: DataFrame, num_splits: int, total_bytes: int
    ) -> DataFrame:
        target_partitions = max(
            splits.sparkSession.sparkContext.defaultParallelism,
            total_bytes // self._split_bytes,
        )
        return splits.repartition(max(1, min(num_splits, target_partitions)))

    def _inspect_split(self, path: str, start: int) -> list[tuple]:
        line_count = data_lines = 0
        try:
            with self._opened(path, start) as (compression, chunks):
                for chunk in chunks:
                    body_lines = chunk.values[0 if start or line_count else 1 :]
                    data_lines += pc.match_substring_regex(
                        body_lines, "^ *$"
                    ).false_count
                    line_count += len(chunk.values)
        except (OSError, pa.ArrowException) as error:
            return [(path, start, None, 0, 0, str(error))]
        return [(path, start, compression, line_count, data_lines, None)]

    def _read_splits(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for split in (
            batch.slice(i, 1) for batch in batches for i in range(len(batch))
        ):
            path, start, line_no = (
                split[name][0].as_py()
                for name in ("stored_path", "start", "first_line")
            )
            with self._opened(path, start) as (_, chunks):
                for chunk in chunks:
                    columns = [
                        *split.columns[:-1],
                        pa.array([line_no], pa.int64()),
                        chunk,
                    ]
                    yield pa.record_batch(columns, [*split.schema.names, "lines"])
                    line_no += len(chunk.values)

    @contextmanager
    def _opened(
        self, path: str, start: int
    ) -> Iterator[tuple[str, Iterator[pa.ListArray]]]:
        """Open a split and yield the file's compression codec and chunks of the lines that start in the split."""
        filesystem, root = resolve_filesystem(self._root)
        with filesystem.open_input_file(f"{root}/{path}") as file:
            head = file.read(10)
            compression = next(
                (
                    name
                    for name, magic in _MAGIC_BYTE_PATTERNS.items()
                    if re.match(magic, head)
                ),
                UNCOMPRESSED,
            )
            file.seek(max(start - 1, 0))
            if compression == UNCOMPRESSED:
                stream = io.BufferedReader(file)
                length = self._split_bytes - (
                    len(stream.readline()) - 1 if start else 0
                )
            else:
                stream, length = io.BufferedReader(
                    pa.CompressedInputStream(file, compression)
                ), (0 if start else math.inf)
            yield compression, _iter_line_chunks(stream, length)


def _iter_line_chunks(
    stream: io.BufferedReader, length: float
) -> Iterator[pa.ListArray]:
    """Yield the lines that start within ``length`` bytes, without line endings, as single-element list arrays."""
    while length > 0 and (data := stream.read(min(_CHUNK_BYTES, length))):
        if not data.endswith(b"\n"):
            data += stream.readline().removesuffix(b"\n") + b"\n"
        length -= len(data)
        yield pc.split_pattern(
            pa.array([data.replace(b"\r\n", b"\n")[:-1]], pa.binary()), "\n"
        )
