"""Lossless export and import of the raw table as daily CSV files in the landing format."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions.csv_lines import HEADER_LINE
from tradelake.functions.file_names import batch_date_of, batch_file_name
from tradelake.schema import TRADE_FIELDS
from tradelake.sources.location import Location

# Values may contain line breaks, so these files are not splittable. Cap the rows per file instead.
ROWS_PER_FILE = 2_000_000

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and surrounding whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_batch_files(
    raw_df: DataFrame,
    folder: Location,
    rows_per_file: int = ROWS_PER_FILE,
    even_if_empty: Sequence[date] = (),
) -> list[str]:
    """Write each batch to a ``trades_<date>.csv`` folder of CSV files with headers, and return the folder names.

    A single job stages all dates without a shuffle, then each partition is renamed into place. An existing
    export of a date is replaced, and its files are moved under ``_replaced-*``, which readers ignore.
    Rows with a null batch date are skipped. Dates in ``even_if_empty`` get a header-only file if they have no rows.
    """
    fields = [F.col(name).alias(name.upper()) for name in TRADE_FIELDS]
    batches = raw_df.filter(F.col("etl_date").isNotNull()).select(*fields, "etl_date")
    staging = folder.fresh_child("_writing")
    backup = folder.fresh_child("_replaced")
    names = []
    try:
        writer = batches.write.partitionBy("etl_date")
        writer.options(
            emptyValue="", maxRecordsPerFile=rows_per_file, **_CSV_OPTIONS
        ).csv(str(staging))
        for partition in {f"etl_date={day}" for day in even_if_empty}.difference(
            staging.names()
        ):
            (staging / partition / "part-00000.csv").create(f"{HEADER_LINE}\n".encode())
        for partition in staging.names():
            name = batch_file_name(partition.removeprefix("etl_date="))
            if (folder / name).exists():
                (folder / name).move_to(backup / name)
            (staging / partition).move_to(folder / name)
            names.append(name)
    finally:
        staging.remove()
    return names


def read_batch_files(folder: Location) -> DataFrame:
    """Read all exported batches as seven string columns, plus ``etl_date`` parsed from the path.

    Empty values are read as null.
    """
    paths = [
        str(folder / name)
        for name in folder.names()
        if name.startswith("trades_") and name.endswith(".csv")
    ]
    schema = ", ".join(f"{name} string" for name in TRADE_FIELDS)
    df = (
        folder.spark.read.schema(schema)
        .options(multiLine=True, **_CSV_OPTIONS)
        .csv(paths)
    )
    day_folder_and_file = F.substring_index("_metadata.file_path", "/", -2)
    return df.withColumn("etl_date", batch_date_of(day_folder_and_file))
