"""Write single files of any size, either plain or gzip-compressed.

Tasks write part files in parallel. Concatenated gzip members form a valid gzip file, so one task can merge the
parts with a plain byte copy. Each file is published atomically by a rename and is never overwritten.
"""

from __future__ import annotations

import shutil
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.operators.hot_keys import join_lookup_table
from tradelake.sources.executors import flat_map_rows, resolve_filesystem, ship_library
from tradelake.sources.location import Location
from tradelake.sources.parallel import get_shuffle_partitions, get_max_partition_bytes
from tradelake.sources.scratch import materialize

_PART_FILE_SCHEMA = "delivery_id bigint, position bigint, piece string, lines bigint"
_COPY_BUFFER_BYTES = 4 * 1024 * 1024
_GZIP_LEVEL = 4


def write_files(
    files_df: DataFrame, lines_df: DataFrame, folder: Location
) -> DataFrame:
    """Write ``lines_df`` (delivery_id, position, content) in order to ``files_df`` (delivery_id, target, is_gzip).

    Each ``content`` value must include its line terminator. Returns the ``lines`` count per ``delivery_id``.
    """
    joined_df = join_lookup_table(
        lines_df,
        files_df.select("delivery_id", "is_gzip"),
        ["delivery_id"],
        spread_by="position",
    )
    partitioned_df = joined_df.repartitionByRange(
        get_shuffle_partitions(files_df.sparkSession), "delivery_id", "position"
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        "delivery_id", "position"
    ).withColumn("content", F.expr("binary(content)"))
    with _open_staging_area(folder) as staging:
        return staging.publish(
            files_df, sorted_df.mapInArrow(staging.write_lines, _PART_FILE_SCHEMA)
        )


def compress_files(files_df: DataFrame, root: Location, folder: Location) -> DataFrame:
    """Gzip the raw bytes of the files under ``root`` listed in ``files_df`` (delivery_id, stored_path, size, target).

    Returns the ``lines`` count per ``delivery_id``.
    """
    source_uri = str(root)
    split_bytes = get_max_partition_bytes(files_df.sparkSession)
    offsets_expr = (
        f"explode(sequence(0, greatest(size - 1, 0), {split_bytes})) AS start"
    )
    splits_df = files_df.selectExpr("delivery_id", "stored_path", offsets_expr)

    def compress_split(delivery_id: int, path: str, start: int) -> Iterator[tuple]:
        fs, source_folder = resolve_filesystem(source_uri)
        line_count, chunk = 0, b"\n"
        with fs.open_input_file(
            f"{source_folder}/{path}"
        ) as source_file, staging.new_piece() as (part_path, part_file):
            size = source_file.size()
            for offset in range(
                start, min(start + split_bytes, size), _COPY_BUFFER_BYTES
            ):
                chunk = source_file.read_at(
                    min(_COPY_BUFFER_BYTES, start + split_bytes - offset), offset
                )
                part_file.write(_compress_if_gzip(chunk, is_gzip=True))
                line_count += chunk.count(b"\n")
        yield delivery_id, start, part_path, line_count + (
            start + split_bytes >= size and not chunk.endswith(b"\n")
        )

    with _open_staging_area(folder) as staging:
        parts_df = flat_map_rows(
            splits_df.repartition(get_shuffle_partitions(files_df.sparkSession)),
            compress_split,
            _PART_FILE_SCHEMA,
        )
        return staging.publish(files_df.withColumn("is_gzip", F.lit(True)), parts_df)


@contextmanager
def _open_staging_area(folder: Location) -> Iterator[_StagingArea]:
    ship_library(folder.spark)
    staging_folder = folder.qualified().fresh_child("_writing")
    staging_folder.make_folder()
    try:
        yield _StagingArea(str(staging_folder))
    finally:
        staging_folder.remove()


def _compress_if_gzip(data: bytes, is_gzip: bool) -> bytes:
    return (
        pa.Codec("gzip", _GZIP_LEVEL).compress(data, asbytes=True) if is_gzip else data
    )


class _StagingArea:
    """Temporary folder for part files. Each task attempt uses unique file names, so retries are safe."""

    def __init__(self, location: str):
        self._location = location

    @contextmanager
    def new_piece(self) -> Iterator[tuple[str, pa.NativeFile]]:
        fs, folder = resolve_filesystem(self._location)
        part_path = f"{folder}/{uuid.uuid4().hex}"
        with fs.open_output_stream(part_path, compression=None) as part_file:
            yield part_path, part_file

    def write_lines(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Write one part file per delivery in a sorted partition and yield its metadata."""
        chunks = (
            batch.filter(pc.equal(batch["delivery_id"], key))
            for batch in batches
            for key in batch["delivery_id"].unique()
        )
        for delivery_id, delivery_chunks in groupby(
            chunks, lambda chunk: chunk["delivery_id"][0].as_py()
        ):
            line_count = 0
            with self.new_piece() as (part_path, part_file):
                for chunk in delivery_chunks:
                    data = pc.binary_join(
                        pa.ListArray.from_arrays([0, len(chunk)], chunk["content"]), b""
                    )[0].as_py()
                    part_file.write(
                        _compress_if_gzip(data, chunk["is_gzip"][0].as_py())
                    )
                    line_count, position = (
                        line_count + len(chunk),
                        chunk["position"][0].as_py(),
                    )
            part_metadata = {
                "delivery_id": delivery_id,
                "position": position,
                "piece": part_path,
                "lines": line_count,
            }
            yield pa.RecordBatch.from_pylist([part_metadata])

    def publish(self, files_df: DataFrame, parts_df: DataFrame) -> DataFrame:
        combined_df = files_df.select("delivery_id", "target", "is_gzip").unionByName(
            parts_df, allowMissingColumns=True
        )
        by_file = combined_df.repartition(
            get_shuffle_partitions(combined_df.sparkSession), "delivery_id"
        ).groupBy("delivery_id")
        manifest_df = by_file.agg(
            F.max("target").alias("target"),
            F.max("is_gzip").alias("is_gzip"),
            F.expr(
                "array_compact(sort_array(collect_list(struct(position, piece))).piece) AS pieces"
            ),
            F.expr("coalesce(sum(lines), 0) AS lines"),
        )
        return materialize(
            flat_map_rows(manifest_df, self._join, "delivery_id bigint, lines bigint")
        )

    def _join(
        self,
        delivery_id: int,
        target: str,
        is_gzip: bool,
        part_paths: list[str],
        line_count: int,
    ) -> Iterator[tuple]:
        fs, staging_folder = resolve_filesystem(self._location)
        target_path = f"{staging_folder.rpartition('/')[0]}/{target}"
        # A previous attempt of this task may have already completed the rename.
        if not fs.get_file_info(target_path).is_file:
            with self.new_piece() as (merged_path, merged_file):
                for part_path in part_paths:
                    with fs.open_input_file(part_path) as part_file:
                        shutil.copyfileobj(part_file, merged_file, _COPY_BUFFER_BYTES)
                if not merged_file.tell():
                    merged_file.write(_compress_if_gzip(b"", is_gzip))
            fs.move(merged_path, target_path)
        yield delivery_id, line_count
