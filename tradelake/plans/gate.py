"""The data quality gate at the end of every daily run."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, Row

from tradelake.operators.quality import CHECKS, NOT_NULL, quality_report, suspect_rows
from tradelake.schema import Table
from tradelake.sources.lake import Lake
from tradelake.sources.parquet import empty_table

log = logging.getLogger(__name__)


class RunFailedError(RuntimeError):
    """A run failed because of its data rather than its infrastructure; retrying will not help."""


class QualityGateError(RunFailedError):
    """Quality checks failed. The run's writes are not rolled back, so they can be inspected."""

    def __init__(self, failed: list[Row]):
        super().__init__(
            "quality checks failed: " + "; ".join(map(_format_check_result, failed))
        )
        self.failed = failed


def enforce_quality(lake: Lake) -> list[Row]:
    """Evaluate and log all checks, then raise ``QualityGateError`` if any failed. No table is changed."""
    results = sorted(quality_report(partial(_read_rows_to_check, lake)).collect())
    for result in results:
        log.log(
            logging.INFO if result.passed else logging.WARNING,
            "check %s",
            _format_check_result(result),
        )
    if failed := [result for result in results if not result.passed]:
        raise QualityGateError(failed)
    return results


def _read_rows_to_check(lake: Lake, table: Table) -> DataFrame:
    """Read the table, or return an empty DataFrame if it has only not-null checks and contains no nulls.

    Merging a table's changes reads and shuffles all their keys, while Parquet statistics rule out nulls without
    reading a row. The pre-check may also find nulls in superseded rows, so only an empty result is conclusive.
    """
    checks = [check for check in CHECKS if check.table is table]
    has_only_null_checks = all(check.name == NOT_NULL for check in checks)
    if (
        has_only_null_checks
        and lake.read(table, partial(suspect_rows, checks=checks)).isEmpty()
    ):
        return empty_table(lake.spark, table)
    return lake.read(table)


def _format_check_result(result: Row) -> str:
    status = (
        "passed"
        if result.passed
        else f"{result.failures} failures in {result.failing_rows} rows"
    )
    return f"{result.check_name} on {result.table_name}.{result.column_name}: {status}"
