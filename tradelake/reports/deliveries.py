"""Reports on delivered files and their lines, for teams that work with upstream data providers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.csv_lines import (
    HEADER_FIELDS,
    extract_field,
    is_data_line,
    is_well_formed,
    split_fields,
)
from tradelake.functions.file_names import batch_date_of
from tradelake.operators.hot_keys import join_lookup_table
from tradelake.operators.loading import ARRIVAL_ORDER, days_late
from tradelake.schema import QUARANTINE


def build_delivery_manifest(files: DataFrame, lines: DataFrame) -> DataFrame:
    """List each delivery with its batch date, data line count, and whether it met an arrival window."""
    line_counts = lines.filter(is_data_line()).groupBy("delivery_id").count()
    deliveries = files.select(
        "delivery_id",
        "file_path",
        batch_date_of(F.col("file_path")).alias("etl_date"),
        F.row_number()
        .over(Window.partitionBy("file_path").orderBy(*ARRIVAL_ORDER))
        .alias("delivery_no"),
        days_late().alias("days_late"),
    )
    delivery_status = (
        F.when(F.col("delivery_no") > 1, "REDELIVERED")
        .when(F.col("etl_date").isNull(), "UNDATED")
        .when(F.col("days_late") <= 0, "ON_TIME")
        .when(F.col("days_late") == 1, "LATE")
        .otherwise("MISSED")
    )
    return deliveries.join(line_counts, "delivery_id", "left").select(
        *deliveries.columns,
        delivery_status.alias("verdict"),
        F.coalesce("count", F.lit(0)).alias("data_lines"),
    )


def find_bad_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Find lines the permissive load would skip, pad, truncate or mistake for data, each with its first problem."""
    line = F.col("line_text")
    field_count = F.col("field_count")
    is_header = extract_field(F.col("fields"), 0) == HEADER_FIELDS[0]
    problem = (
        F.when(field_count.isNull(), "MALFORMED")
        .when(field_count < len(HEADER_FIELDS), "TOO_FEW_FIELDS")
        .when(field_count > len(HEADER_FIELDS), "TOO_MANY_FIELDS")
        .when(is_header, "REPEATED_HEADER")
    )
    # Fast path: nearly all lines have seven unquoted fields, so one regex match rules them out without splitting.
    is_plain_record = line.rlike(
        rf'\A(?!{HEADER_FIELDS[0]},)(?:[^",\r\n]*+,){{{len(HEADER_FIELDS) - 1}}}[^",\r\n]*+\z'
    )
    bad_lines = (
        lines.filter(is_data_line() & ~is_plain_record)
        .withColumn("fields", F.when(is_well_formed(line), split_fields(line)))
        .withColumn("field_count", F.array_size("fields"))
        .withColumn("problem", problem)
        .filter("problem IS NOT NULL")
    )
    paths = files.select("delivery_id", "file_path")
    return join_lookup_table(
        bad_lines, paths, ["delivery_id"], spread_by="line_no", how="left"
    ).select(*QUARANTINE.columns)


def find_duplicate_deliveries(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Find deliveries with the same data lines as an earlier one, regardless of line order or file name.

    Content is fingerprinted by its line count and 192 bits of summed line hashes. The sums ignore order but
    not duplicates, and are partially aggregated map-side, so no lines are shuffled however large a file is.
    """
    digests = {
        f"digest_{seed}": F.xxhash64(F.lit(seed), "line_text").cast("decimal(20,0)")
        for seed in range(3)
    }
    fingerprints = (
        lines.filter(is_data_line())
        .groupBy("delivery_id")
        .agg(
            F.count("*").alias("data_lines"),
            *(F.sum(digest).alias(name) for name, digest in digests.items()),
        )
    )
    fingerprint_window = Window.partitionBy("data_lines", *digests).orderBy(
        *ARRIVAL_ORDER
    )
    return (
        files.join(fingerprints, "delivery_id")
        .select(
            "delivery_id",
            "file_path",
            F.first("delivery_id")
            .over(fingerprint_window)
            .alias("original_delivery_id"),
            F.first("file_path").over(fingerprint_window).alias("original_path"),
            "data_lines",
        )
        .filter("delivery_id != original_delivery_id")
        .withColumn("same_path", F.col("file_path") == F.col("original_path"))
    )
