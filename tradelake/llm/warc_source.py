"""A Python data source that reads and writes WARC files, under the format name ``warc``.

The reader plans partitions of about ``partitionBytes``: small files are grouped, and large files are split if they
have an ``.offsets`` sidecar index, created by the writer or ``index_warc``. Headers are parsed first and evaluated
against pushed-down predicates. The payload is read only if the predicates match and the schema includes it.

Corrupt data fails the job unless the schema has a ``damage`` column, in which case the error is reported as a row
and reading resumes after the corrupt range.

Files are opened with ``pyarrow.fs``, so they can be on a shared mount, HDFS or an object store.
"""

from __future__ import annotations

import base64
import io
import operator
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from http.client import responses
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as api
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tradelake.llm.warc_records import (
    DamagedArchiveError,
    Record,
    encode_head,
    encode_record,
    find_next_start,
    read_headers,
    read_records,
)
from tradelake.llm.workers import SLICE_BYTES
from tradelake.sources.executors import flat_map_rows, resolve_filesystem, ship_library
from tradelake.sources.location import Location
from tradelake.sources.parallel import get_shuffle_partitions, get_max_partition_bytes
from tradelake.sources.scratch import materialize

COLUMNS = {
    "file": "string",
    "offset": "bigint",
    "record_type": "string",
    "record_id": "string",
    "date": "string",
    "target_uri": "string",
    "content_type": "string",
    "content_length": "bigint",
    "payload_digest": "string",
    "refers_to": "string",
    "headers": "map<string, string>",
    "http_status": "int",
    "http_content_type": "string",
    "http_headers": "map<string, string>",
    "payload": "binary",
}
FILE_BYTES = 1024 * 1024 * 1024
SPLIT_BYTES = 1024 * 1024

# Maps column names to WARC header fields.
_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
    api.In: lambda value, choices: value in choices
    or (None if None in choices else False),
}
_CORRUPTION_COLUMN = "damage"
_SUFFIXES = (".warc", ".warc.gz")
_OFFSETS = ".offsets"
_UNFINISHED = ".open"
_BATCH_ROWS, _BUFFER_BYTES = 1024, 256 * 1024


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(COLUMNS),
    where: Column | str = "true",
    skip_damaged: bool = False,
) -> DataFrame:
    """Read records matching ``where`` from a file, or from all ``.warc`` and ``.warc.gz`` files under a directory.

    Omit ``payload`` from ``columns`` to read headers only. Missing headers are null, and keys in both header maps
    are lowercase. Digests are formatted as ``algorithm:hex``. A corrupt file fails the job with an error naming it.

    With ``skip_damaged``, reading resumes at the next apparent record boundary; use ``find_corrupt_ranges`` to list
    what was skipped. Near corrupt data, a record embedded in another's payload may be mistaken for a top-level record.
    """
    if skip_damaged:
        return (
            _load(spark, path, [*columns, _CORRUPTION_COLUMN], where)
            .where(F.isnull(_CORRUPTION_COLUMN))
            .drop(_CORRUPTION_COLUMN)
        )
    return _load(spark, path, columns, where)


def find_corrupt_ranges(spark: SparkSession, path: str) -> DataFrame:
    """Run a full scan and return one row per corrupt byte range.

    Each row has the ``file``, an ``offset`` at or before the corruption, and the error message in ``damage``.
    """
    return _load(
        spark,
        path,
        ["file", "offset", "payload", _CORRUPTION_COLUMN],
        F.isnotnull(_CORRUPTION_COLUMN),
    ).drop("payload")


def write_warc(
    df: DataFrame,
    output_dir: str,
    file_bytes: int = FILE_BYTES,
    split_bytes: int = SPLIT_BYTES,
) -> None:
    """Append rows with a subset of ``COLUMNS`` to a directory, as files splittable roughly every ``split_bytes``.

    A row with an ``http_status`` is stored as an HTTP response. Files become visible only after the whole job succeeds.
    """
    register(df.sparkSession)
    writer = (
        df.write.format("warc")
        .mode("append")
        .options(fileBytes=file_bytes, splitBytes=split_bytes)
    )
    writer.save(str(Location(df.sparkSession, output_dir).qualified()))


def index_warc(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Make completed files from other writers splittable by writing sidecar indexes of their record boundaries.

    Each unindexed file larger than ``split_bytes`` is scanned by a single task. Returns one row per ``file`` with its
    number of ``splits`` and any error in ``damage``. A file cannot be split beyond the first corruption, or at all if
    it is a single gzip member.
    """
    location = str(Location(spark, path).qualified())
    sizes, indexed = _list_archives(location)
    files = pa.array(
        [
            file
            for file, size in sizes.items()
            if size > split_bytes and file not in indexed
        ],
        pa.string(),
    )

    def index_file(file: str) -> list[tuple]:
        filesystem = resolve_filesystem(location)[0]
        offsets = [0]
        error_message = None
        with io.BufferedReader(
            filesystem.open_input_file(file), _BUFFER_BYTES
        ) as stream:
            try:
                for record in read_records(stream, 0, stream.raw.size()):
                    if record.offset - offsets[-1] >= split_bytes:
                        offsets.append(record.offset)
            except DamagedArchiveError as error:
                error_message = str(error)
        temp_path = f"{file}{_OFFSETS}-{uuid.uuid4().hex}{_UNFINISHED}"
        _write_offsets(filesystem, temp_path, offsets)
        filesystem.move(temp_path, file + _OFFSETS)
        return [(file, len(offsets), error_message)]

    files_df = spark.createDataFrame(pa.table({"file": files})).repartition(
        max(1, min(len(files), get_shuffle_partitions(spark)))
    )
    return materialize(
        flat_map_rows(
            files_df,
            index_file,
            f"file string, splits bigint, {_CORRUPTION_COLUMN} string",
        )
    )


def register(spark: SparkSession) -> None:
    """Register ``format("warc")`` and enable filter pushdown.

    When not using ``read_warc``, call ``load()`` again for each scan.
    """
    ship_library(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


class WarcDataSource(api.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{name} {data_type}" for name, data_type in COLUMNS.items())

    def reader(self, schema: StructType) -> WarcReader:
        sizes = int(self.options.get("partitionBytes", 128 * 1024 * 1024)), int(
            self.options.get("minPartitions", 1)
        )
        return WarcReader(self.options["path"], schema, *sizes)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "archives are only ever added to; write with mode('append')"
            )
        sizes = int(self.options.get("fileBytes", FILE_BYTES)), int(
            self.options.get("splitBytes", SPLIT_BYTES)
        )
        return WarcWriter(self.options["path"], *sizes)


class FileRange(NamedTuple):
    """A byte range of a file. The reading task aligns both ends to the next indexed record boundary."""

    path: str
    start: int
    end: int
    file_size: int


class WarcReader(api.DataSourceReader):
    def __init__(
        self,
        location: str,
        schema: StructType,
        partition_bytes: int,
        min_partitions: int,
    ):
        self._location = location
        self._schema = to_arrow_schema(schema)
        self._partition_bytes = partition_bytes
        self._min_partitions = min_partitions
        self._predicates: list[api.Filter] = []

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        self._predicates = [
            predicate for predicate in filters if _is_header_predicate(predicate)
        ]
        return [
            predicate for predicate in filters if not _is_header_predicate(predicate)
        ]

    def partitions(self) -> list[api.InputPartition]:
        sizes, indexed = _list_archives(self._location)
        target_bytes = min(
            self._partition_bytes,
            max(SPLIT_BYTES, sum(sizes.values()) // self._min_partitions),
        )

        groups, remaining_bytes = [[]], target_bytes
        for path, size in sizes.items():
            split_size = target_bytes if path in indexed else size
            for start in range(0, size, split_size):
                end = min(size, start + split_size)
                if groups[-1] and end - start > remaining_bytes:
                    groups.append([])
                    remaining_bytes = target_bytes
                groups[-1].append(FileRange(path, start, end, size))
                remaining_bytes -= end - start
        return [api.InputPartition(group) for group in groups]

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        filesystem, _ = resolve_filesystem(self._location)
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(
            self._rows(filesystem, split) for split in partition.value
        ):
            rows.append(row)
            batch_bytes += len(row.get("payload", b""))
            if len(rows) == _BATCH_ROWS or batch_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _rows(self, filesystem: fs.FileSystem, split: FileRange) -> Iterator[dict]:
        (start, end), error_reported = (
            _align_to_record_boundaries(filesystem, split),
            False,
        )
        with io.BufferedReader(
            filesystem.open_input_file(split.path), _BUFFER_BYTES
        ) as file:
            while start < end:
                try:
                    for record in read_records(file, start, end):
                        start = record.offset
                        yield from self._if_wanted(
                            {"file": split.path, **_read_header_columns(record)}, record
                        )
                        error_reported = False
                    return
                except DamagedArchiveError as error:
                    if _CORRUPTION_COLUMN not in self._schema.names:
                        raise DamagedArchiveError(f"{split.path}: {error}") from error
                    if not error_reported:
                        yield from self._if_wanted(
                            {
                                "file": split.path,
                                "offset": start,
                                _CORRUPTION_COLUMN: str(error),
                            }
                        )
                    start, error_reported = find_next_start(file, start, end), True

    def _if_wanted(self, row: dict, record: Record | None = None) -> Iterator[dict]:
        if all(_evaluate_predicate(predicate, row) for predicate in self._predicates):
            include_payload = record is not None and "payload" in self._schema.names
            yield (
                row | {"payload": _read_payload(record, row["http_headers"])}
                if include_payload
                else row
            )


@dataclass
class WrittenFiles(api.WriterCommitMessage):
    paths: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    """Writes each task attempt to its own temporary files, which readers ignore until they are renamed on commit."""

    def __init__(self, location: str, file_bytes: int, split_bytes: int):
        self._location = location
        self._file_bytes = file_bytes
        self._split_bytes = split_bytes

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        filesystem, output_dir = resolve_filesystem(self._location)
        filesystem.create_dir(output_dir)
        chunks = (
            batch.slice(start, _BATCH_ROWS)
            for batch in iterator
            for start in range(0, len(batch), _BATCH_ROWS)
        )
        members = (_encode_row(row) for chunk in chunks for row in chunk.to_pylist())
        message = WrittenFiles([])
        for first_member in members:
            path = f"{output_dir}/{uuid.uuid4().hex}.warc.gz"
            offsets = [0]
            bytes_written = 0
            with filesystem.open_output_stream(
                path + _UNFINISHED, None, _BUFFER_BYTES
            ) as file:
                for member in chain([first_member], members):
                    if bytes_written - offsets[-1] >= self._split_bytes:
                        offsets.append(bytes_written)
                    bytes_written += file.write(member)
                    if bytes_written >= self._file_bytes:
                        break
            _write_offsets(filesystem, path + _OFFSETS + _UNFINISHED, offsets)
            message.paths += [path + _OFFSETS, path]
        return message

    def commit(self, messages: list[WrittenFiles]) -> None:
        filesystem, output_dir = resolve_filesystem(self._location)
        filesystem.create_dir(output_dir)
        paths = [path for message in messages for path in message.paths]
        with ThreadPoolExecutor() as pool:
            list(
                pool.map(lambda path: filesystem.move(path + _UNFINISHED, path), paths)
            )

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        filesystem, _ = resolve_filesystem(self._location)
        temp_paths = [
            path + _UNFINISHED
            for message in messages
            if message
            for path in message.paths
        ]
        for entry in filesystem.get_file_info(temp_paths):
            if entry.is_file:
                filesystem.delete_file(entry.path)


def _load(
    spark: SparkSession, path: str, columns: Sequence[str], where: Column | str
) -> DataFrame:
    register(spark)
    reader = spark.read.format("warc").options(
        partitionBytes=get_max_partition_bytes(spark),
        minPartitions=spark.sparkContext.defaultParallelism,
    )
    column_types = COLUMNS | {_CORRUPTION_COLUMN: "string"}
    schema = ", ".join(f"{name} {column_types[name]}" for name in columns)
    records_df = (
        reader.schema(schema).load(str(Location(spark, path).qualified())).where(where)
    )
    # Spark 4.1 keeps one set of pushed predicates per load(), and applies the latest to every use of the DataFrame.
    # A non-deterministic filter blocks further pushdown, so this DataFrame is safe to reuse with different filters.
    return records_df.where("spark_partition_id() >= 0")


def _list_archives(location: str) -> tuple[dict[str, int], set[str]]:
    """Return archive sizes by path for a file or directory, and the set of paths that have a sidecar index."""
    filesystem, root = resolve_filesystem(location)
    is_file = filesystem.get_file_info(root).is_file
    entries = filesystem.get_file_info(
        [root, root + _OFFSETS] if is_file else fs.FileSelector(root, recursive=True)
    )
    all_sizes = {
        entry.path: entry.size for entry in entries if entry.is_file and entry.size
    }
    archive_sizes = {
        path: all_sizes[path]
        for path in sorted(all_sizes)
        if path == root or path.endswith(_SUFFIXES)
    }
    return archive_sizes, {
        path for path in archive_sizes if path + _OFFSETS in all_sizes
    }


def _write_offsets(
    filesystem: fs.FileSystem, path: str, offsets: Sequence[int]
) -> None:
    with filesystem.open_output_stream(path, None) as file:
        file.write("".join(f"{offset}\n" for offset in offsets).encode())


def _align_to_record_boundaries(
    filesystem: fs.FileSystem, split: FileRange
) -> tuple[int, int]:
    if split.end - split.start == split.file_size:
        return split.start, split.end
    with filesystem.open_input_stream(split.path + _OFFSETS, None) as file:
        offsets = [*map(int, file.read().split()), split.file_size]
    return (
        offsets[bisect_left(offsets, split.start)],
        offsets[bisect_left(offsets, split.end)],
    )


def _is_header_predicate(predicate: api.Filter) -> bool:
    if isinstance(predicate, api.Not):
        return _is_header_predicate(predicate.child)
    is_supported = isinstance(
        predicate, (*_COMPARISONS, api.IsNull, api.IsNotNull, api.EqualNullSafe)
    )
    return is_supported and COLUMNS.get(".".join(predicate.attribute)) in (
        "string",
        "int",
        "bigint",
    )


def _evaluate_predicate(predicate: api.Filter, row: dict) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic, where a comparison with null returns None."""
    if isinstance(predicate, api.Not):
        child_result = _evaluate_predicate(predicate.child, row)
        return None if child_result is None else not child_result
    value = row.get(predicate.attribute[0])
    if isinstance(predicate, api.IsNull | api.IsNotNull):
        return (value is None) == isinstance(predicate, api.IsNull)
    if isinstance(predicate, api.EqualNullSafe):
        return value == predicate.value
    return (
        None
        if value is None or predicate.value is None
        else _COMPARISONS[type(predicate)](value, predicate.value)
    )


def _read_header_columns(record: Record) -> dict:
    """Return the record's non-payload columns. Consumes the block up to the end of its HTTP headers, if any."""
    row = {
        column: record.headers.get(field.lower()) for column, field in _FIELDS.items()
    }
    if base32_match := re.fullmatch(
        "sha1:([A-Z2-7]{32})", row["payload_digest"] or "", re.IGNORECASE
    ):
        row["payload_digest"] = (
            f"sha1:{base64.b32decode(base32_match[1], casefold=True).hex()}"
        )
    status_match, http_headers = None, {}
    if (row["content_type"] or "").startswith("application/http"):
        status_match = re.match(
            rb"HTTP/\S+ +(\d{3})", record.block.readline(_BUFFER_BYTES)
        )
        http_headers = read_headers(record.block)
    return row | {
        "offset": record.offset,
        "content_length": int(record.headers["content-length"]),
        "headers": record.headers,
        "http_status": status_match and int(status_match[1]),
        "http_content_type": http_headers.get("content-type"),
        "http_headers": http_headers,
    }


def _read_payload(record: Record, http_headers: dict[str, str]) -> bytes:
    """Read the rest of the block, decoding any chunked transfer encoding.

    Falls back to the raw content if decoding fails, since some crawlers strip the chunk framing but keep the header.
    """
    content = record.block.read_rest()
    if "chunked" not in http_headers.get("transfer-encoding", "").lower():
        return content
    stream, chunks = io.BytesIO(content), []
    while size_match := re.fullmatch(
        rb"([0-9A-Fa-f]{1,12})[^\S\n]*(;.*)?\n", stream.readline()
    ):
        if not int(size_match[1], 16):
            return b"".join(chunks)
        chunks.append(stream.read(int(size_match[1], 16)))
        stream.readline()
    return content


def _encode_row(row: dict) -> bytes:
    headers = {
        field: row[column]
        for column, field in _FIELDS.items()
        if row.get(column) is not None
    }
    reserved = {"content-length", *map(str.lower, headers)}
    extra_headers = row.get("headers") or ()
    headers |= {
        k: v for k, v in extra_headers if v is not None and k.lower() not in reserved
    }
    block = row.get("payload") or b""
    if (status := row.get("http_status")) is not None:
        http_headers = {
            k: v
            for k, v in row.get("http_headers") or ()
            if k.lower() != "transfer-encoding"
        }
        block = (
            encode_head(f"HTTP/1.1 {status} {responses.get(status, '')}", http_headers)
            + block
        )
        headers["Content-Type"] = "application/http; msgtype=response"
    return encode_record(headers, block)
