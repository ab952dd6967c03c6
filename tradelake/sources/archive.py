"""Table-backed archive of deliveries, which can be unpacked to files to replay or audit a run."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.functions.csv_lines import is_data_line
from tradelake.operators.hot_keys import join_lookup_table
from tradelake.schema import LANDING_FILES
from tradelake.sources.landing import LandingFolder, OpenFiles
from tradelake.sources.location import Location
from tradelake.sources.scratch import materialize
from tradelake.sources.text_files import write_files


class LandingArchive:
    """Landing source backed by two tables: one of files (including redeliveries) and one of their lines."""

    def __init__(self, files: DataFrame, lines: DataFrame):
        self._files = files
        self._lines = lines

    def has(self, file_path: str) -> bool:
        return not self._files.filter(F.col("file_path") == file_path).isEmpty()

    def files(self, days: Sequence[date] | None = None) -> DataFrame:
        return self._files

    def open(self, files: DataFrame) -> OpenFiles:
        selected = materialize(files)
        lines = join_lookup_table(
            self._lines, selected, ["delivery_id"], spread_by="line_no"
        )
        counts = lines.groupBy("delivery_id").agg(
            F.count_if(is_data_line()).alias("data_lines")
        )
        null_cols = dict.fromkeys(
            ("compression", "error_text"), F.lit(None).cast("string")
        )
        return OpenFiles(
            selected.join(counts, "delivery_id", "left")
            .fillna(0, "data_lines")
            .withColumns(null_cols),
            lines,
        )

    def compress(self, files: DataFrame, folder: Location) -> DataFrame:
        lines = self._lines.selectExpr(
            "delivery_id", "line_no AS position", r"concat(line_text, '\n') AS content"
        )
        return write_files(files.withColumn("is_gzip", F.lit(True)), lines, folder)

    def unpack(
        self, files: DataFrame, folder: Location, is_gzip: Column | None = None
    ) -> UnpackedFolder:
        """Write the given deliveries to a new folder as files. By default, paths ending in '.gz' are compressed."""
        name_expr = "concat('no', delivery_id, '-', regexp_replace(right(file_path, 100), '[^A-Za-z0-9_.-]', '+'))"
        delivery_log = materialize(
            files.selectExpr(*LANDING_FILES.columns, f"{name_expr} AS target")
        )
        # An embedded LF would split an archived line in two, and a trailing CR would be read as part of a CRLF.
        single_line = F.replace("line_text", F.lit("\n"), F.lit("\r"))
        text = F.when(
            single_line.endswith("\r"), F.concat(single_line, F.lit("\r"))
        ).otherwise(single_line)
        # Prefix every line except the header with LF, so a delivery missing line 1 starts with a blank line.
        content = F.when(F.col("line_no") == 1, text).otherwise(
            F.concat(F.lit("\n"), text)
        )
        position = F.expr(f"IF(line_no < 1, line_no + {2**62}, line_no) AS position")
        lines = self._lines.select("delivery_id", position, content.alias("content"))
        should_compress = (
            F.col("file_path").endswith(".gz") if is_gzip is None else is_gzip
        )
        write_files(delivery_log.withColumn("is_gzip", should_compress), lines, folder)
        return UnpackedFolder(
            folder, delivery_log.withColumnRenamed("target", "stored_path")
        )


class UnpackedFolder(LandingFolder):
    """Landing folder of files named by delivery ID, with a log of their original paths and arrival times.

    The log is needed because a folder cannot hold two deliveries of the same path, and object stores
    cannot backdate a file.
    """

    def __init__(self, root: Location, delivery_log: DataFrame):
        super().__init__(root.spark, root)
        self._log = delivery_log

    def has(self, file_path: str) -> bool:
        return not self._log.filter(F.col("file_path") == file_path).isEmpty()

    def files(self, days: Sequence[date] | None = None) -> DataFrame:
        return (
            super().files().select("stored_path", "size").join(self._log, "stored_path")
        )
