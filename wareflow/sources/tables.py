"""Reading and writing Parquet tables.

A table lives at ``<base>/<name>.parquet`` (a file or a folder of part files). Rebuilds write a new
version beside it and then switch names, so a failed job leaves the previous table in place. On a
file system whose renames aren't atomic, a reader may find no table for the length of the switch.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wareflow import session


# Endings of the folders beside a table: for the version being written or last replaced, and, while two
# versions switch names, for the old one.
SPARE, REPLACED = ".spare", ".replaced"


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read table ``name`` from ``base``; with ``schema`` the columns are read as declared."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def load_tables(spark: SparkSession, base: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Read several tables of ``base`` into a name -> DataFrame mapping."""
    return {name: load(spark, base, name) for name in names}


def _rebalanced(df: DataFrame, partition_by: list[str] | None) -> DataFrame:
    """Route each output partition's rows to few tasks before a partitioned write.

    Without this, every task writes a file into every partition it holds rows for. The
    ``rebalance`` hint lets adaptive execution split large partitions and merge small ones.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def materialize(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    sort_by: list[Column | str] | None = None,
) -> None:
    """Rebuild the table at ``path`` from ``df`` in full; ``df`` may read that table.

    The new version is written to a folder of its own, ``<path>.spare``, and takes the table's name
    only when it is complete. The version that it replaces becomes the spare one, which the next
    rebuild overwrites. A rebuild that fails at any point leaves the old rows in the table.

    ``sort_by`` range-partitions and sorts the output, so files carry tight min/max
    statistics on those columns and readers get the rows in that order.
    """
    spark = df.sparkSession
    _settle(spark, path)
    df = df.orderBy(*sort_by) if sort_by else _rebalanced(df, partition_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path + SPARE)
    try:
        if _exists(spark, path):
            _rename(spark, path, path + REPLACED)
        _rename(spark, path + SPARE, path)
    finally:
        _settle(spark, path)
        spark.catalog.refreshByPath(path)


def _settle(spark: SparkSession, path: str) -> None:
    """Finish or undo a switch of versions that was cut off, so that ``path`` holds a whole table."""
    if _exists(spark, path + REPLACED):
        _rename(spark, path + REPLACED, path + SPARE if _exists(spark, path) else path)


def append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append ``df`` to the table at ``path`` without deduplicating; a rerun repeats rows."""
    writer = _rebalanced(df, partition_by).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for; keep all others."""
    (
        _rebalanced(df, partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def _at(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it takes it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _at(spark, path)
    return fs.exists(hadoop_path)


def _rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, hadoop_path = _at(spark, path)
    if not fs.rename(hadoop_path, _at(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a table has been written at ``path``, also if its last rebuild was cut off."""
    _settle(spark, path)
    return _exists(spark, path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder, such as a table of part files."""
    fs, hadoop_path = _at(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def ensure_table(spark: SparkSession, path: str, schema: StructType, partition_by: list[str] | None = None) -> bool:
    """Create an empty table with ``schema`` at ``path`` when none exists yet; tell whether one did."""
    if table_exists(spark, path):
        return True
    empty = spark.createDataFrame([], schema)
    writer = empty.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return False


def conform(df: DataFrame, schema: StructType, defaults: dict[str, Column] | None = None) -> DataFrame:
    """Select ``schema``'s columns in order, cast to their declared types.

    Columns missing from ``df`` take the expression in ``defaults`` (for example
    ``{"inserted_at": F.current_timestamp()}``) or null.
    """
    defaults = defaults or {}
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            expr = F.col(field.name)
        elif field.name in defaults:
            expr = defaults[field.name]
        else:
            expr = F.lit(None)
        cols.append(expr.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def as_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` under ``name`` as a temporary view, evaluated whenever it is read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
