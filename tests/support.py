"""Helpers for writing small tables and files, and for comparing results."""

import gzip
import os
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tradelake.functions.csv_lines import HEADER_LINE
from tradelake.schema import (
    LANDING_FILES,
    LANDING_LINES,
    RAW,
    RECORD_COLUMNS,
    REJECTED,
    STAGED,
    VALID,
)

SNAPSHOT_TABLES = (LANDING_FILES, LANDING_LINES, RAW, STAGED, VALID, REJECTED)
ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,0)": pa.decimal128(10, 0),
    "decimal(18,2)": pa.decimal128(18, 2),
}


class Stopped(Exception):
    """Raised to simulate a failure partway through a job."""


@contextmanager
def stopping_at(lake, table, after_writes=0):
    """Inject a failure after a job writes to the table but before the write is committed."""
    original_write = lake._write
    write_counter = count()

    def write_and_fail(target_table, *args):
        output_dir = original_write(target_table, *args)
        if target_table is table and next(write_counter) == after_writes:
            raise Stopped
        return output_dir

    with patch.object(lake, "_write", write_and_fail):
        yield


def create_df(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def write_table(path, table, rows):
    columns = RECORD_COLUMNS if table is RAW else table.columns
    schema = pa.schema({name: ARROW_TYPES[table.types[name]] for name in columns})
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(columns, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_snapshot(snapshot_dir, rows_by_table):
    """Write a snapshot with the given rows and return its path. Unspecified tables are empty."""
    for table in SNAPSHOT_TABLES:
        write_table(
            Path(snapshot_dir) / f"{table.name}.parquet",
            table,
            rows_by_table.get(table, []),
        )
    return str(snapshot_dir)


def write_landing_file(landing_dir, name, lines, arrived_at: datetime | None = None):
    """Write a CSV file with a header and the given lines to the landing directory."""
    content = "".join(f"{line}\n" for line in [HEADER_LINE, *lines]).encode()
    path = Path(landing_dir) / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(content) if name.endswith(".gz") else content)
    if arrived_at:
        os.utime(path, (arrived_at.timestamp(), arrived_at.timestamp()))
    return path


def sql(snapshot_dir, query):
    """Run a DuckDB SQL query against a snapshot."""
    connection = duckdb.connect()
    for table in SNAPSHOT_TABLES:
        path = Path(snapshot_dir) / f"{table.name}.parquet"
        connection.execute(
            f"CREATE VIEW {table.name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection.sql(query)


def collect_tuples(df, *columns):
    """Collect rows as tuples via Arrow, which preserves dates that Spark's Row conversion would shift or reject."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def to_multiset(rows):
    """Convert rows to an unordered multiset, rounding floats to 10 significant digits."""
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    assert (
        actual == expected
    ), f"missing {list(expected - actual)[:3]}, unexpected {list(actual - expected)[:3]}"
