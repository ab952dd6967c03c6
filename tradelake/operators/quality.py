"""Declarative data quality checks on the stored tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.schema import (
    ACCEPTED_CURRENCIES,
    ACTIVE,
    EXPIRED,
    REJECTED,
    STAGED,
    VALID,
    Table,
)

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"


@dataclass(frozen=True)
class QualityCheck:
    """A data quality check on one column. Nulls fail only the ``not_null`` check."""

    name: str
    table: Table
    column: str
    accepted: tuple[str, ...] = ()

    def is_broken(self) -> Column:
        """Return whether a row fails a row-level check."""
        value = F.col(self.column)
        return value.isNull() if self.name == NOT_NULL else ~value.isin(*self.accepted)

    def is_suspect(self) -> Column:
        """Return whether a row is a candidate violation: it fails a row-level check or could be a duplicate."""
        return (
            F.col(self.column).isNotNull() if self.name == UNIQUE else self.is_broken()
        )


CHECKS = (
    QualityCheck(NOT_NULL, STAGED, "trade_id"),
    QualityCheck(NOT_NULL, STAGED, "version"),
    QualityCheck(NOT_NULL, VALID, "trade_id"),
    QualityCheck(NOT_NULL, VALID, "maturity_date"),
    QualityCheck(UNIQUE, VALID, "trade_id"),
    QualityCheck(ACCEPTED_VALUES, VALID, "currency", ACCEPTED_CURRENCIES),
    QualityCheck(ACCEPTED_VALUES, VALID, "trade_status", (ACTIVE, EXPIRED)),
    QualityCheck(NOT_NULL, REJECTED, "trade_id"),
    QualityCheck(NOT_NULL, REJECTED, "rejection_reason"),
)

_LABEL_COLUMNS = ["check_name", "table_name", "column_name"]


def failing_values(
    read_table: Callable[[Table], DataFrame], checks: Sequence[QualityCheck] = CHECKS
) -> DataFrame:
    """Return each value that fails a check, cast to string, with its row count.

    All checks on a table share one filtered scan and one aggregation.
    """
    failures_per_table = [
        _find_candidate_violations(
            read_table(table), [check for check in checks if check.table is table]
        )
        for table in dict.fromkeys(check.table for check in checks)
    ]
    return reduce(DataFrame.unionByName, failures_per_table)


def quality_report(
    read_table: Callable[[Table], DataFrame], checks: Sequence[QualityCheck] = CHECKS
) -> DataFrame:
    """Return one row per check, with the overall result. ``failures`` counts rows for not_null, otherwise values."""
    violations = failing_values(read_table, checks)
    check_labels = F.inline(
        F.array(*(F.struct(*_build_label_columns(check)) for check in checks))
    )
    all_checks = violations.sparkSession.range(1, numPartitions=1).select(check_labels)
    failures = F.when(F.col("check_name") == NOT_NULL, F.col("failing_rows")).otherwise(
        F.col("failing_values")
    )
    return (
        all_checks.unionByName(violations, allowMissingColumns=True)
        .groupBy(*_LABEL_COLUMNS)
        .agg(
            F.count("row_count").alias("failing_values"),
            F.expr("coalesce(sum(row_count), 0) AS failing_rows"),
        )
        .select(
            *_LABEL_COLUMNS,
            failures.alias("failures"),
            "failing_rows",
            (failures == 0).alias("passed"),
        )
        .selectExpr(
            "collect_list(struct(*)) AS checks", "bool_and(passed) AS gate_passed"
        )
        .select(F.inline("checks"), "gate_passed")
    )


def suspect_rows(rows: DataFrame, checks: Sequence[QualityCheck]) -> DataFrame:
    """Return the candidate violations, a superset of the rows that fail any of the checks."""
    return rows.filter(
        reduce(
            lambda left, right: left | right, (check.is_suspect() for check in checks)
        )
    )


def _build_label_columns(check: QualityCheck) -> list[Column]:
    return [
        F.lit(text).alias(label)
        for label, text in zip(
            _LABEL_COLUMNS, (check.name, check.table.name, check.column)
        )
    ]


def _build_violation_columns(check: QualityCheck, check_no: int) -> list[Column]:
    return [
        F.when(check.is_suspect(), value)
        for value in (check_no, F.col(check.column).cast("string"))
    ]


def _find_candidate_violations(
    rows: DataFrame, checks: Sequence[QualityCheck]
) -> DataFrame:
    """Count rows per failing value. Checks are keyed by index until after aggregation to keep shuffled rows narrow."""
    exprs = (
        expr
        for check_no, check in enumerate(checks)
        for expr in _build_violation_columns(check, check_no)
    )
    stacked = suspect_rows(rows, checks).select(
        F.stack(F.lit(len(checks)), *exprs).alias("check_no", "failing_value")
    )
    counts = (
        stacked.filter("check_no IS NOT NULL")
        .groupBy(*stacked.columns)
        .agg(F.count("*").alias("row_count"))
    )
    labels = F.array(*(F.struct(*_build_label_columns(check)) for check in checks))[
        F.col("check_no")
    ]
    return _filter_failing_values(
        counts.withColumn("labels", labels).select(
            "labels.*", "failing_value", "row_count"
        )
    )


def _filter_failing_values(counts: DataFrame) -> DataFrame:
    """Keep only duplicate values for ``unique`` checks, and all values for other checks."""
    return counts.filter((F.col("check_name") != UNIQUE) | (F.col("row_count") > 1))
