"""Table storage: plain Parquet folders, plus a small manifest that tracks the current snapshot.

Parquet has no ``MERGE``, and rewriting a whole table for one day's trades is too expensive. Tables are
therefore merge-on-read: a job writes only the changed rows to a new folder, then commits the next
manifest. Readers apply those changes to the table's base with an anti-join. Writes are not visible
until the manifest is committed, so every job is safe to interrupt and rerun. Files are never
overwritten or deleted.
"""

from __future__ import annotations

import json
import posixpath
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import timedelta
from functools import partial, reduce
from itertools import groupby
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from tradelake.operators.upsert import upsert, upsert_in_order
from tradelake.schema import TABLES, Table
from tradelake.sources.location import Location
from tradelake.sources.lock import DEFAULT_LOCK_TIMEOUT, RunLock
from tradelake.sources.parallel import run_concurrently, get_shuffle_partitions
from tradelake.sources.parquet import (
    empty_table,
    read_parquet,
    repartition_for_write,
    write_parquet,
)

# Beyond this many change folders, a table's newest ones are compacted. The base is not rewritten.
MAX_CHANGE_FOLDERS = 32

RowFilter = Callable[[DataFrame], DataFrame]


def _no_filter(rows: DataFrame) -> DataFrame:
    return rows


@dataclass
class Manifest:
    """A snapshot of the lake. ``bases``, ``buckets`` and ``changes`` are keyed by table name.

    ``chosen_buckets`` holds explicitly configured bucket counts, which also apply to a table's future bases.
    """

    number: int = 0
    layer_folders: dict[str, str] = field(default_factory=dict)
    bases: dict[str, str] = field(default_factory=dict)
    buckets: dict[str, int] = field(default_factory=dict)
    changes: dict[str, list[str]] = field(default_factory=dict)
    chosen_buckets: dict[str, int] = field(default_factory=dict)
    marks: dict[str, str] = field(default_factory=dict)

    def by_table(self) -> tuple[dict, ...]:
        return self.bases, self.buckets, self.changes


class Lake:
    """All stored tables under one root folder. A table that was never written reads as empty."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | PathLike | Location,
        patience: timedelta = DEFAULT_LOCK_TIMEOUT,
    ):
        self.spark = spark
        self.root = Location(spark, root).qualified()
        self.lock = RunLock(self.root / "_locks", patience)
        self._thread = threading.local()

    def exists(self) -> bool:
        """Return whether any manifest has been committed."""
        return self._manifest_file(1).exists()

    def read(self, table: Table, key_filter: RowFilter = _no_filter) -> DataFrame:
        """Read the table's current snapshot. Later writes do not affect the returned DataFrame.

        ``key_filter`` may filter rows by key. It is applied before the changes are joined to the base.
        """
        return self._read(table, self._manifest(), key_filter)

    def read_together(self, *tables: Table) -> list[DataFrame]:
        """Read several tables from one consistent snapshot, even while a job is writing."""
        manifest = self._manifest()
        return [self._read(table, manifest) for table in tables]

    def stored_rows(self, table: Table) -> int:
        """Count the rows in the table's files, including superseded ones, without reading any columns."""
        manifest = self._manifest()
        if table.name not in manifest.bases:
            return 0
        base_count = read_parquet(self.spark, table, manifest.bases[table.name]).count()
        folders = manifest.changes.get(table.name)
        return (
            base_count + self._read_changes(table, folders).count()
            if folders
            else base_count
        )

    def has_buckets(self, table: Table) -> bool:
        """Return whether the table's current base is bucketed by key. Data from ``adopt`` is not until compacted."""
        return table.name in self._manifest().buckets

    def state_of(self, table: Table) -> str | None:
        """Return a version token that changes whenever the table does, or None if nothing has been written to it."""
        manifest = self._manifest()
        return (manifest.changes.get(table.name) or [manifest.bases.get(table.name)])[
            -1
        ]

    def mark(self, name: str) -> str | None:
        """Return a job's progress marker, or None if it is not set."""
        return self._manifest().marks.get(name)

    @contextmanager
    def transaction(self) -> Iterator[Manifest]:
        """Commit all writes in the block atomically, or none if it fails. Nested blocks join the outer transaction."""
        if pending := getattr(self._thread, "pending", None):
            yield pending
            return
        with self.lock.held():
            pending = self._thread.pending = self._published()
            initial_state = asdict(pending)
            try:
                yield pending
                if asdict(pending) != initial_state:
                    self._publish(pending)
            finally:
                self._thread.pending = None

    def add(self, table: Table, rows: DataFrame) -> DataFrame:
        """Upsert rows that are unique on the table's key, or append if it has no key. Returns the written rows."""
        with self.transaction() as manifest:
            if table.name not in manifest.bases:
                return self.replace(table, rows)
            folders = manifest.changes.get(table.name, [])
            if len(folders) >= MAX_CHANGE_FOLDERS and not table.is_bulky:
                folders = self._with_newest_merged(table, folders)
            new_folder = self._write(
                table,
                rows,
                _format_change_name(
                    _parse_change_no(folders[-1]) + 1 if folders else 1
                ),
            )
            manifest.changes[table.name] = [*folders, new_folder]
        return self._read_changes(table, [new_folder]).drop("change")

    def add_together(
        self, rows_by_table: Mapping[Table, DataFrame]
    ) -> dict[Table, DataFrame]:
        """Like ``add``, but write several tables concurrently and commit them in one transaction."""
        with self.transaction() as manifest:

            def add_in_transaction(table: Table) -> DataFrame:
                self._thread.pending = manifest
                return self.add(table, rows_by_table[table])

            writes = [partial(add_in_transaction, table) for table in rows_by_table]
            return dict(zip(rows_by_table, run_concurrently(self.spark, writes)))

    def replace(
        self, table: Table, rows: DataFrame, buckets: int | None = None
    ) -> DataFrame:
        """Replace the table's contents with ``rows`` and return the written rows.

        ``buckets`` also applies to future bases. Until it is set, bucketed tables get one per shuffle partition.
        """
        with self.transaction() as manifest:
            if buckets:
                manifest.chosen_buckets[table.name] = buckets
            buckets = self.bucket_count(table)
            self.adopt(table, self._write(table, rows, "base", buckets))
            if buckets:
                manifest.buckets[table.name] = buckets
            return self.read(table)

    def bucket_count(self, table: Table) -> int | None:
        """Return the bucket count for the table's next base."""
        default_buckets = (
            get_shuffle_partitions(self.spark) if table.is_bucketed else None
        )
        return self._manifest().chosen_buckets.get(table.name, default_buckets)

    def adopt(self, table: Table, parquet_path: str | PathLike | Location) -> None:
        """Register existing Parquet data as the table's entire contents. It is read in place and never modified."""
        with self.transaction() as manifest:
            self.clear(table)
            manifest.bases[table.name] = str(
                Location(self.spark, parquet_path).qualified()
            )

    def start_from(self, source_lake: Lake, *tables: Table) -> None:
        """Shallow-clone the tables from another lake. The source files are read in place and never modified."""
        source_manifest = source_lake._manifest()
        with self.transaction() as manifest:
            self.clear(*tables)
            for target, source in zip(manifest.by_table(), source_manifest.by_table()):
                target.update(
                    (table.name, source[table.name])
                    for table in tables
                    if table.name in source
                )

    def clear(self, *tables: Table) -> None:
        """Truncate the tables without deleting their files."""
        with self.transaction() as manifest:
            for table in tables:
                for entries in manifest.by_table():
                    entries.pop(table.name, None)

    def set_mark(self, name: str, value: str) -> None:
        with self.transaction() as manifest:
            manifest.marks[name] = value

    def clear_marks(self) -> None:
        """Clear all progress markers. A job must call this when it discards the tables they refer to."""
        with self.transaction() as manifest:
            manifest.marks.clear()

    def place_layer(self, layer: str, folder: str | PathLike | Location) -> None:
        """Direct a layer's future writes to a folder outside the root, for example one with different permissions."""
        with self.transaction() as manifest:
            manifest.layer_folders[layer] = str(
                Location(self.spark, folder).qualified()
            )

    def unused_folders(self) -> list[str]:
        """List folders that no table references. They can be deleted once their last reader has finished."""
        with self.transaction() as manifest:
            referenced = set(manifest.bases.values()).union(*manifest.changes.values())
            folders = (
                str(path / name)
                for path in map(self._table_folder, TABLES.values())
                for name in path.names()
            )
            return [folder for folder in folders if folder not in referenced]

    def _manifest(self) -> Manifest:
        return getattr(self._thread, "pending", None) or self._published()

    def _manifest_file(self, version: int) -> Location:
        return self.root / "_manifests" / f"{version:010d}.json"

    def _published(self) -> Manifest:
        """Load the latest committed manifest.

        Versions are contiguous, so exponential search finds it. Listing would get slower with every micro-batch.
        """
        version, step = 0, 1
        while step:
            if self._manifest_file(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        return (
            Manifest(**json.loads(self._manifest_file(version).read_bytes()))
            if version
            else Manifest()
        )

    def _publish(self, manifest: Manifest) -> None:
        """Commit the manifest as the next version.

        The rename fails if that version exists, so a run that lost its lock cannot overwrite another run's commit.
        """
        manifest.number += 1
        temp_file = self.root.fresh_child("_draft")
        temp_file.create(json.dumps(asdict(manifest), indent=1).encode())
        temp_file.move_to(self._manifest_file(manifest.number))

    def _table_folder(self, table: Table) -> Location:
        layer_folder = self._manifest().layer_folders.get(
            table.layer, self.root / table.layer
        )
        return Location(self.spark, layer_folder) / table.name

    def _write(
        self, table: Table, rows: DataFrame, name: str, buckets: int | None = None
    ) -> str:
        folder = str(self._table_folder(table) / f"{name}-{uuid.uuid4().hex}")
        write_parquet(rows, table, folder, buckets)
        return folder

    def _with_newest_merged(self, table: Table, folders: list[str]) -> list[str]:
        """Compact the newest change folders into one and return the updated folder list.

        To limit write amplification, leading folders with more changes than all later ones combined are skipped.
        """
        ends = [0, *map(_parse_change_no, folders)]
        start = 0
        while (
            start < len(folders) - 2
            and ends[start + 1] - ends[start] > ends[-1] - ends[start + 1]
        ):
            start += 1
        merged = self._with_changes(
            table, empty_table(self.spark, table), folders[start:]
        )
        return [
            *folders[:start],
            self._write(
                table,
                repartition_for_write(merged, table),
                _format_change_name(ends[-1]),
            ),
        ]

    def _read(
        self, table: Table, manifest: Manifest, key_filter: RowFilter = _no_filter
    ) -> DataFrame:
        if table.name not in manifest.bases:
            return empty_table(self.spark, table)
        base = read_parquet(
            self.spark,
            table,
            manifest.bases[table.name],
            manifest.buckets.get(table.name),
        )
        return self._with_changes(
            table, key_filter(base), manifest.changes.get(table.name, []), key_filter
        )

    def _with_changes(
        self,
        table: Table,
        base: DataFrame,
        folders: Sequence[str],
        key_filter: RowFilter = _no_filter,
    ) -> DataFrame:
        """Apply the change folders to ``base`` in order.

        Rows in the newest folder cannot be superseded, so only their keys are shuffled.
        """

        def load_changes(paths: Sequence[str]) -> DataFrame:
            return key_filter(self._read_changes(table, paths))

        if not folders:
            return base
        if not table.key:
            return base.unionByName(load_changes(folders).drop("change"))
        *earlier, latest = folders
        if len(earlier) > 1:
            base = upsert_in_order(base, load_changes(earlier), table.key, "change")
        elif earlier:
            base = upsert(base, load_changes(earlier).drop("change"), table.key)
        return upsert(base, load_changes([latest]).drop("change"), table.key)

    def _read_changes(self, table: Table, folders: Sequence[str]) -> DataFrame:
        """Read change folders with one scan per parent folder.

        There can be multiple parents after a layer has moved, or after ``start_from``.
        """
        scans = (
            self.spark.read.schema(f"{table.ddl}, change string")
            .option("basePath", parent)
            .parquet(*paths)
            for parent, paths in groupby(folders, key=posixpath.dirname)
        )
        return reduce(DataFrame.unionByName, scans).selectExpr(*table.columns, "change")


def _format_change_name(change_no: int) -> str:
    """Return a folder name that sorts in write order and that Spark reads as the partition column ``change``."""
    return f"change={change_no:010d}"


def _parse_change_no(folder: str) -> int:
    """Return the sequence number of the last change in a folder."""
    return int(folder.rpartition("=")[2].partition("-")[0])
