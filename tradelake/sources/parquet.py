"""Read and write a single folder of a table's Parquet files."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.schema import Table

# Each table partition is salted across this many tasks; adaptive query execution (AQE) splits large ones further.
WRITERS_PER_PARTITION = 16


def repartition_for_write(df: DataFrame, table: Table) -> DataFrame:
    """Rebalance rows to produce evenly sized files instead of one small file per task and partition."""
    if not table.partitioned_by:
        return df.hint("rebalance")
    salt = F.pmod(F.xxhash64(*table.columns), F.lit(WRITERS_PER_PARTITION))
    return df.withColumn("writer_no", salt).hint(
        "rebalance", *table.partitioned_by, "writer_no"
    )


def write_parquet(
    df: DataFrame, table: Table, folder: str, num_buckets: int | None = None
) -> None:
    """Write the table's columns to a new folder. Set ``num_buckets`` to avoid a shuffle in joins on the table's key."""
    typed_df = df.selectExpr(
        *(
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in table.types.items()
        )
    )
    if not num_buckets:
        typed_df.write.partitionBy(*table.partitioned_by).parquet(folder)
        return
    if not table.key or table.partitioned_by:
        raise ValueError(
            f"{table.name} cannot be bucketed: that takes a key and no partitions"
        )
    writer = (
        typed_df.repartition(num_buckets, *table.key)
        .write.bucketBy(num_buckets, *table.key)
        .sortBy(*table.key)
    )
    writer.saveAsTable(
        _get_catalog_table_name(table, folder), format="parquet", path=folder
    )


def read_parquet(
    spark: SparkSession, table: Table, path: str, num_buckets: int | None = None
) -> DataFrame:
    """Read a Parquet file or folder with the table's schema. Missing columns are read as null."""
    if not num_buckets:
        return spark.read.schema(table.ddl).parquet(path).selectExpr(*table.columns)
    table_name = _get_catalog_table_name(table, path)
    bucket_columns = ", ".join(table.key)
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {table_name} ({table.ddl}) USING parquet
            CLUSTERED BY ({bucket_columns}) SORTED BY ({bucket_columns}) INTO {num_buckets} BUCKETS LOCATION :path""",
        args={"path": path},
    )
    return spark.table(table_name)


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's schema that the optimizer can prune from joins and unions."""
    null_columns = ", ".join(
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in table.types.items()
    )
    return spark.sql(f"SELECT {null_columns} LIMIT 0")


def _get_catalog_table_name(table: Table, folder: str) -> str:
    """Return the external table name for a bucketed folder. Spark keeps bucketing metadata only in its catalog."""
    return f"tradelake_{table.name}_{hashlib.sha256(folder.encode()).hexdigest()[:16]}"
