"""Helpers for building small test tables of edge-case texts. All texts are synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "7",
    "one",
    "Two Words",
    "three small words",
    "THREE\tSMALL\n\nWORDS ",
    "É ÉCOLE école İstanbul K no break wide\u0085next\x1cfile \x00nul",
    "日本語のテキスト、句読点。😀👩‍👩‍👧 é",
    "it's we'll 'quoted' 1,234.56 a.b,c ...  \n \n   x  ",
    "before<|endoftext|>after  <|endoftext|> \n<|endoftext|><|endoftext|",
    "again " * 3000,
    "x" * 20_000,
]
CONFLICTING_COLUMN_NAMES = (
    "key",
    "KEY_",
    "rank",
    "found",
    "score",
    "salt",
    "slices",
    "count",
    "length",
    "fingerprint",
    "states",
)


def generate_text(seed, num_words, vocabulary=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def documents(spark, texts, ids=None):
    """Create a DataFrame of up to three partitions, with extra columns named after operators' internal columns."""
    ids = range(len(texts)) if ids is None else ids
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    extra_columns = {
        name: pa.array([name] * len(texts), pa.string())
        for name in CONFLICTING_COLUMN_NAMES
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).coalesce(3)


def read_sample_rows(sample_dir, table_name):
    return pq.read_table(f"{sample_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir, query, *tables):
    connection = duckdb.connect()
    for name in tables:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.sql(query).fetchall()
