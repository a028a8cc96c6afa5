"""Keyed upserts on Parquet tables.

Parquet has no ``MERGE``, so an upsert is a full outer join of the existing rows with the
incoming versions, written back with dynamic partition overwrite. Only the partitions the
incoming rows touch are read and rewritten; every other partition stays as it was.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wareflow import session
from wareflow.operators.windows import latest_per_key
from wareflow.sources import tables


def update_columns(df: DataFrame, assignments: dict[str, Column]) -> DataFrame:
    """Recompute columns of every row from the row's old values (``UPDATE ... SET``)."""
    return df.withColumns(assignments)


def _matched(
    target: DataFrame, updates: DataFrame, keys: Sequence[str], version: Sequence[str], how: str
) -> tuple[DataFrame, Column, Column]:
    """Stored rows (``__t_`` columns) joined with incoming ones (``__u_``), whether a row is stored, and
    whether its incoming values count."""
    t = target.select(*[F.col(c).alias(f"__t_{c}") for c in target.columns], F.lit(True).alias("__t_present"))
    u = updates.select(
        *[F.col(c).alias(f"__u_{c}") for c in target.columns if c in updates.columns],
        F.lit(True).alias("__u_present"),
    )
    cond = None
    for k in keys:
        clause = F.col(f"__t_{k}") == F.col(f"__u_{k}")
        cond = clause if cond is None else cond & clause
    incoming = F.col("__u_present").isNotNull()
    stored = F.col("__t_present").isNotNull()
    if version:
        old, new = (F.struct(*[F.col(f"__{side}_{c}").alias(c) for c in version]) for side in "tu")
        incoming = incoming & (~stored | (new >= old))
    return t.join(u, cond, how), stored, incoming


def changed_partitions(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    partition_col: str,
    version: Sequence[str] = (),
) -> list:
    """The partitions in which ``merge`` would add a row or change one."""
    joined, stored, incoming = _matched(target, updates, keys, version, "right_outer")
    differs = ~stored
    for c in [*update_cols, *version]:
        differs = differs | ~F.col(f"__t_{c}").eqNullSafe(F.col(f"__u_{c}"))
    return [row[0] for row in joined.where(incoming & differs).select(f"__u_{partition_col}").distinct().collect()]


def merge(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    order_by: Sequence[str | Column] | None = None,
    version: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``updates`` into ``target`` and return the merged rows.

    New keys are inserted with their incoming values. On a match only ``update_cols`` are
    overwritten, nulls included (a presence flag decides, not ``coalesce``); every other
    column keeps the stored value. Keys absent from ``updates`` are kept unchanged; nothing
    is deleted. With ``order_by``, the latest incoming version per key wins. With ``version``,
    columns of both sides that are updated too, a stored row with a higher version stays as it
    is, so the order in which versions arrive doesn't matter; a null is the lowest version.
    """
    if order_by:
        updates = latest_per_key(updates, list(keys), order_by)
    cols = target.columns
    joined, stored, incoming = _matched(target, updates, keys, version, "full_outer")
    update_cols = [*update_cols, *version]
    out = []
    for c in cols:
        if c in keys:
            expr = F.when(stored, F.col(f"__t_{c}")).otherwise(F.col(f"__u_{c}"))
        elif c in update_cols:
            expr = F.when(incoming, F.col(f"__u_{c}")).otherwise(F.col(f"__t_{c}"))
        elif c in updates.columns:
            expr = F.when(stored, F.col(f"__t_{c}")).otherwise(F.col(f"__u_{c}"))
        else:
            expr = F.col(f"__t_{c}")
        out.append(expr.alias(c))
    return joined.select(*out)


def upsert_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    updates: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    partition_col: str,
    order_by: Sequence[str | Column] | None = None,
    version: Sequence[str] = (),
) -> None:
    """Upsert ``updates`` into the partitioned table at ``path`` (created when absent).

    ``updates`` must carry ``partition_col``, a function of the key. One small job lists the
    touched partition values (dates) and checks that no incoming key is null; nothing is
    written when one is. Only touched partitions in which a row is new or changes are merged and
    replaced, so a replay writes nothing. They are replaced by a dynamic partition overwrite: Spark writes the new partitions to a staging folder and
    swaps them in at commit, so reading the partitions being replaced is safe, and a failed
    job leaves them as they were.
    """
    existed = tables.ensure_table(spark, path, schema, [partition_col])
    if order_by:
        updates = latest_per_key(updates, list(keys), order_by)
    updates = updates.select(*[c for c in schema.fieldNames() if c in updates.columns]).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        null_key = F.greatest(*[F.col(k).isNull() for k in keys]) if len(keys) > 1 else F.col(keys[0]).isNull()
        touched = updates.groupBy(partition_col).agg(F.count_if(null_key).alias("null_keys")).collect()
        if any(r["null_keys"] for r in touched):
            raise ValueError(f"refusing to upsert rows with a null key {list(keys)} into {path}")
        values = [r[partition_col] for r in touched]
        stored = spark.read.schema(schema).parquet(path)
        if existed and values:
            touched_rows = stored.where(F.col(partition_col).isin(values))
            values = changed_partitions(touched_rows, updates, keys, update_cols, partition_col, version)
        if not values:
            return
        changing = F.col(partition_col).isin(values)
        merged = merge(stored.where(changing), updates.where(changing), keys, update_cols, version=version).select(*schema.fieldNames())
        tables.overwrite_partitions(merged, path, [partition_col])
    finally:
        updates.unpersist()


def replace_table(spark: SparkSession, path: str, schema: StructType, rows: DataFrame) -> None:
    """Rewrite the unpartitioned table at ``path`` with ``rows``, which may read that table.

    ``tables.materialize`` writes them aside first, so nothing reads the files it replaces.
    """
    tables.materialize(rows.select(*schema.fieldNames()), path)


def upsert_whole_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    updates: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    order_by: Sequence[str | Column] | None = None,
    version: Sequence[str] = (),
) -> None:
    """Upsert into an unpartitioned table whose size is bounded by its key domain (for
    example one row per country). The merged rows are written aside before the overwrite."""
    tables.ensure_table(spark, path, schema)
    stored = spark.read.schema(schema).parquet(path)
    replace_table(spark, path, schema, merge(stored, updates, keys, update_cols, order_by, version))
