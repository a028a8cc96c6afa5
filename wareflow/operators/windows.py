"""Per-key selections and window statistics.

"Latest row per key" is an aggregate (``max_by`` over a struct), not a window: it combines
map-side, so a key holding a large share of the rows is reduced before the shuffle instead
of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wareflow import session


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` tuple (``DISTINCT ON``).

    Ties on the whole ``order_by`` tuple are broken arbitrarily, so pass a unique ordering
    (for example arrival time, then file, then position).
    """
    values = [c for c in df.columns if c not in keys]
    order = F.struct(*_cols(order_by))
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*values), order).alias("__row"))
    return picked.select(*keys, *[F.col("__row")[c].alias(c) for c in values])


def with_partition_stats(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Add whole-partition ``avg_<col>``, ``min_<col>`` and ``max_<col>`` to every row."""
    w = Window.partitionBy(*keys)
    return df.select(
        "*",
        F.avg(col).over(w).alias(f"avg_{col}"),
        F.min(col).over(w).alias(f"min_{col}"),
        F.max(col).over(w).alias(f"max_{col}"),
    )


def with_latest(df: DataFrame, keys: Sequence[str], ts: str, cols: Sequence[str]) -> DataFrame:
    """Add the newest row's ``cols`` (and ``ts``) as ``latest_<col>`` to every row of its key."""
    newest = df.groupBy(*keys).agg(
        F.max_by(F.struct(ts, *cols), F.col(ts)).alias("__newest")
    )
    newest = newest.select(
        *keys, *[F.col("__newest")[c].alias(f"latest_{c}") for c in [ts, *cols]]
    )
    return df.join(newest, list(keys), "left")


def top_n(
    df: DataFrame,
    n: int,
    order_by: Sequence[Column],
    per: Sequence[str] | None = None,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``n`` rows by ``order_by``, within each ``per`` group when given.

    Ranks start at 1 and are unique (``row_number``); put a tiebreaker last in ``order_by``.
    Spark applies the limit per group before the shuffle (``WindowGroupLimit``).
    """
    if per:
        w = Window.partitionBy(*per).orderBy(*order_by)
        return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
    # The limit keeps the n best rows per partition and merges them (TakeOrderedAndProject),
    # so the unpartitioned ranking window below only ever sees n rows.
    ranked = df.orderBy(*order_by).limit(n)
    w = Window.orderBy(*order_by)
    return ranked.withColumn(rank_col, F.row_number().over(w))


def number_rows(df: DataFrame, order_by: Sequence[str | Column], name: str) -> DataFrame:
    """Add ``name``, each row's place in the order of the whole table, from 1.

    No task sees the whole table: rows are sorted into ranges and numbered within each from the end of
    the one before. The ranges are checkpointed, so that every use sees the same ones.
    """
    session.checkpoint_root(df.sparkSession)
    ranges = df.repartitionByRange(*_cols(order_by)).withColumn("__range", F.spark_partition_id()).checkpoint()
    earlier = F.coalesce(F.sum("__rows").over(Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    before = ranges.groupBy("__range").agg(F.count(F.lit(1)).alias("__rows")).select("__range", earlier.alias("__before"))
    place = F.row_number().over(Window.partitionBy("__range").orderBy(*_cols(order_by)))
    return ranges.join(before, "__range").withColumn(name, F.col("__before") + place).drop("__range", "__before")


def count_below(df: DataFrame, value: str) -> DataFrame:
    """Each distinct ``value`` with ``below``, the number of rows whose value is strictly lower.

    The exact form of a rank over the whole table without sorting it in one task: equal values are
    counted, sorted into ranges, and counted on within each range from the sum of the ranges before.
    The ranges are checkpointed, so that every use sees the same ones. Null values are left out.
    """
    session.checkpoint_root(df.sparkSession)
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("__rows"))
    ranges = counts.repartitionByRange(value).withColumn("__range", F.spark_partition_id()).checkpoint()
    earlier = F.coalesce(F.sum("__total").over(Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    before = ranges.groupBy("__range").agg(F.sum("__rows").alias("__total")).select("__range", earlier.alias("__before"))
    lower = Window.partitionBy("__range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    below = F.col("__before") + F.coalesce(F.sum("__rows").over(lower), F.lit(0))
    return ranges.join(before, "__range").select(value, below.alias("below"))


def trailing_range_stats(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    width_seconds: int,
    aggregates: dict[str, Column],
) -> DataFrame:
    """For every row, ``aggregates`` over the rows of its key with ``ts - width <= t <= ts``.

    The time axis is cut into buckets of ``width_seconds``. A row's window reaches back at
    most into the previous bucket, so each row is also copied into the next bucket as
    context. Windows then run per (key, bucket): a key with a huge history is spread over
    many small partitions instead of one. The copies are dropped after the window.
    """
    epoch = F.unix_seconds(F.col(ts))
    bucket = F.floor(epoch / F.lit(width_seconds))
    base = df.withColumn("__epoch", epoch).withColumn("__bucket", bucket)
    own = base.withColumn("__own", F.lit(True))
    context = base.withColumn("__bucket", F.col("__bucket") + 1).withColumn("__own", F.lit(False))
    both = own.unionByName(context)
    w = (
        Window.partitionBy(*keys, "__bucket")
        .orderBy("__epoch")
        .rangeBetween(-width_seconds, 0)
    )
    out = both.select("*", *[agg.over(w).alias(name) for name, agg in aggregates.items()])
    return out.where(F.col("__own")).drop("__epoch", "__bucket", "__own")


def preview(df: DataFrame, n: int = 5, order_by: Sequence[Column] | None = None) -> DataFrame:
    """``n`` rows for a look at a table; ordered first when ``order_by`` is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
