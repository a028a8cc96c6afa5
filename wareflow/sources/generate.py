"""Generated sample users for BI sandboxes: ``uid`` 1..n with a login and a display name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareflow.functions.strings import display_name, login


def generate_users(spark: SparkSession, n: int = 100, seed: int = 0, partitions: int | None = None) -> DataFrame:
    """``uid, login, name`` for ``uid`` 1..n; the rows depend only on ``n`` and ``seed``."""
    ids = spark.range(1, n + 1, numPartitions=partitions) if partitions else spark.range(1, n + 1)
    uid = F.col("id").cast("int")
    return ids.select(uid.alias("uid"), login(uid, seed).alias("login"), display_name(uid, seed).alias("name"))
