"""Join building blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child rows whose non-null ``child_col`` equals no ``parent_col`` value (exact match)."""
    keys = parent.select(F.col(parent_col).alias("__parent_key")).where(F.col("__parent_key").isNotNull())
    return child.where(F.col(child_col).isNotNull()).join(
        keys, F.col(child_col) == F.col("__parent_key"), "left_anti"
    )
