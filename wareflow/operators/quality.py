"""Data-quality checks.

Row-level checks return the violating rows and pass when there are none. Summary checks
compute all their counts in one aggregation pass over the table and return one row per
column or table. ``run_checks`` turns a list of checks into a one-row-per-test report.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wareflow.operators.joins import orphans


def unique(df: DataFrame, col: str) -> DataFrame:
    """Non-null values of ``col`` found on more than one row, with their row count ``n``."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def not_null(df: DataFrame, *cols: str) -> DataFrame:
    """Rows with a null in any of ``cols``."""
    cond = None
    for c in cols:
        clause = F.col(c).isNull()
        cond = clause if cond is None else cond | clause
    return df.where(cond)


def null_counts(df: DataFrame, table_name: str, cols: Sequence[str]) -> DataFrame:
    """One row per column of ``cols``: ``table_name, column_name, null_rows`` (one pass)."""
    counts = df.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)]
    )
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").cast("bigint").alias("null_rows"))
        for i, c in enumerate(cols)
    ]
    return counts.select(F.explode(F.array(*entries)).alias("e")).select(
        F.lit(table_name).alias("table_name"), "e.column_name", "e.null_rows"
    )


def relationships(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-null ``col`` has no parent ``field`` (nulls pass)."""
    return orphans(child, col, parent, field)


def orphan_counts(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """One row: ``orphan_rows`` and ``orphan_values`` of ``col`` against ``field``.

    The child column is first reduced to (value, rows) pairs, combined map-side, so the
    anti-join shuffles one row per distinct value; a value held by a third of the rows costs
    no more than any other.
    """
    values = child.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("__rows"))
    missing = orphans(values, col, parent, field)
    return missing.agg(
        F.coalesce(F.sum("__rows"), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count(F.lit(1)).cast("bigint").alias("orphan_values"),
    )


def accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Distinct non-null values of ``col`` outside ``values``, with row count ``n``."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def date_range(df: DataFrame, col: str, lo: _dt.date | str, as_of: _dt.date | str | Column) -> DataFrame:
    """Rows whose calendar date of ``col`` is before ``lo`` or after ``as_of`` (bounds pass)."""
    day = F.to_date(F.col(col))
    hi = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")
    return df.where(day.isNotNull() & ~day.between(F.lit(lo).cast("date"), hi))


def violates(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows for which ``predicate`` is true (null counts as passing)."""
    return df.where(predicate)


def primary_key(df: DataFrame, table_name: str, keys: Sequence[str]) -> DataFrame:
    """Null and duplicate counts of a single or composite key, as one row.

    ``null_keys``: rows with a null in any key column. ``duplicate_keys``: distinct non-null
    keys found on more than one row. ``duplicate_rows``: the rows carrying them.
    """
    any_null = None
    for k in keys:
        clause = F.col(k).isNull()
        any_null = clause if any_null is None else any_null | clause
    per_key = (
        df.select(*keys, any_null.alias("__null"))
        .groupBy(*keys, "__null")
        .agg(F.count(F.lit(1)).alias("__rows"))
    )
    return per_key.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum(F.when(F.col("__null"), F.col("__rows"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_if(~F.col("__null") & (F.col("__rows") > 1)).cast("bigint").alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(~F.col("__null") & (F.col("__rows") > 1), F.col("__rows"))), F.lit(0))
        .cast("bigint")
        .alias("duplicate_rows"),
    )


def type_bounds(df: DataFrame, table_name: str, limits: dict[str, int]) -> DataFrame:
    """One row per column in ``limits``: non-null values longer than the limit (code points)."""
    counts = df.agg(
        *[
            F.count_if(F.col(c).isNotNull() & (F.char_length(F.col(c)) > n)).alias(f"__n{i}")
            for i, (c, n) in enumerate(limits.items())
        ]
    )
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(n).cast("int").alias("max_length"),
            F.col(f"__n{i}").cast("bigint").alias("too_long"),
        )
        for i, (c, n) in enumerate(limits.items())
    ]
    return counts.select(F.explode(F.array(*entries)).alias("e")).select(
        F.lit(table_name).alias("table_name"), "e.column_name", "e.max_length", "e.too_long"
    )


def decimal_bounds(df: DataFrame, col: str, precision: int, scale: int) -> DataFrame:
    """Rows whose non-null ``col`` does not fit ``decimal(precision, scale)``."""
    fitted = F.col(col).try_cast(f"decimal({precision},{scale})")
    return df.where(F.col(col).isNotNull() & fitted.isNull())


@dataclass(frozen=True)
class Check:
    """A named test: ``failures`` builds a one-value DataFrame (column ``failures``)."""

    name: str
    severity: str
    failures: Callable[[], DataFrame]


def count_rows(df: DataFrame) -> DataFrame:
    """One row, ``failures`` = number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("failures"))


def run_checks(spark: SparkSession, checks: Sequence[Check]) -> DataFrame:
    """One row per check: ``test_name, severity, failures, status``.

    ``status`` is ``pass`` without failures, else ``fail`` for severity ``error`` and ``warn``
    for severity ``warn``.
    """
    parts = []
    for check in checks:
        if check.severity not in ("error", "warn"):
            raise ValueError(f"unknown severity {check.severity!r} for {check.name}")
        parts.append(
            check.failures().select(
                F.lit(check.name).alias("test_name"),
                F.lit(check.severity).alias("severity"),
                F.col("failures").cast("bigint").alias("failures"),
            )
        )
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    status = (
        F.when(F.col("failures") == 0, F.lit("pass"))
        .when(F.col("severity") == "warn", F.lit("warn"))
        .otherwise(F.lit("fail"))
    )
    return report.withColumn("status", status)


class ChecksFailed(RuntimeError):
    """Raised when a test of severity ``error`` found failures."""


def assert_passing(report: DataFrame) -> None:
    """Raise ``ChecksFailed`` when a report row has status ``fail``; warnings only report.

    The report has one row per test, so collecting it is bounded by the number of tests.
    """
    failed = [r["test_name"] for r in report.where(F.col("status") == "fail").select("test_name").collect()]
    if failed:
        raise ChecksFailed("data tests failed: " + ", ".join(sorted(failed)))
