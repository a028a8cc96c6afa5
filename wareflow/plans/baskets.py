"""Which dishes go together: in one order, or with one customer.

Dishes are menu item names; a name is shared by every size of a dish. The menu is small, so an order or
a customer is one short set of names. Equal sets are counted once, before any pairs are made.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wareflow import session
from wareflow.plans import restaurant

# Likenesses that one task adds up to scores, about; this bounds its memory.
LIKENESSES_PER_TASK = 4_000_000


def _baskets(order_lines: DataFrame, menu_items: DataFrame, holder: str) -> DataFrame:
    """Per non-null ``holder`` (an order-line column): ``dishes``, its distinct item names in order."""
    names = menu_items.where("item_name is not null").select("item_id", "item_name")
    held = order_lines.where(F.col(holder).isNotNull()).select(holder, "item_id").join(names, "item_id")
    return held.groupBy(holder).agg(F.array_sort(F.collect_set("item_name")).alias("dishes"))


def _pair_counts(baskets: DataFrame) -> DataFrame:
    """``item_a``, ``item_b``, ``together``, ``with_a`` and ``with_b``: how many baskets hold both dishes
    and each of them, for every two dishes that share a basket, ``item_a`` before ``item_b``."""
    sets = baskets.groupBy("dishes").agg(F.count(F.lit(1)).alias("times"))
    # Each dish with itself and the later ones of its set; the pair of a dish with itself counts the dish.
    rest = F.transform("dishes", lambda dish, k: F.struct(dish.alias("item_a"), F.slice("dishes", k + 1, F.size("dishes")).alias("others")))
    pairs = (
        sets.select("times", F.inline(rest))
        .select("times", "item_a", F.explode("others").alias("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.sum("times").alias("together"))
    )
    single = pairs.where("item_a = item_b")
    return (
        pairs.where("item_a <> item_b")
        .join(single.select("item_a", F.col("together").alias("with_a")), "item_a")
        .join(single.select("item_b", F.col("together").alias("with_b")), "item_b")
    )


def items_bought_together(order_lines: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Every two dishes that an order holds, with the orders that hold both and each of them, and the
    lift: how many times more orders hold both than if dishes were picked by chance."""
    orders = _baskets(order_lines, menu_items, "order_id")
    total = orders.agg(F.count(F.lit(1)).cast("double")).scalar()
    return _pair_counts(orders).select(
        "item_a",
        "item_b",
        F.col("together").alias("orders_together"),
        F.col("with_a").alias("orders_a"),
        F.col("with_b").alias("orders_b"),
        (F.col("together") * total / (F.col("with_a").cast("double") * F.col("with_b"))).alias("lift"),
    )


def dish_recommendations(order_lines: DataFrame, menu_items: DataFrame, n: int = 5) -> DataFrame:
    """Up to ``n`` dishes for every customer, none of which they have ordered, best first.

    Two dishes are alike by the customers that they share (the cosine of their customer sets). A dish
    scores the sum of its likeness to all dishes that the customer has. Ties go by name.

    The customers' dishes and the likenesses are written first. A customer is scored within one task,
    and the number of tasks follows from the likenesses to add up.
    """
    spark = order_lines.sparkSession
    folder = session.new_run_dir(spark, "dish_recommendations")
    _baskets(order_lines, menu_items, "cust_id").write.parquet(f"{folder}/customers")
    customers = spark.read.parquet(f"{folder}/customers")
    likeness = (F.col("together") / F.sqrt(F.col("with_a").cast("double") * F.col("with_b"))).alias("likeness")
    counts = _pair_counts(customers)
    one_way = counts.select(F.col("item_a").alias("dish"), F.col("item_b").alias("item_name"), likeness, F.col("with_a").alias("holders"))
    other_way = counts.select("item_b", "item_a", likeness, "with_b")
    one_way.union(other_way).write.parquet(f"{folder}/alike")
    alike = spark.read.parquet(f"{folder}/alike")
    to_add = alike.agg(F.sum("holders")).first()[0] or 0
    scored = (
        customers.repartition(math.ceil(to_add / LIKENESSES_PER_TASK) or 1, "cust_id")
        .select("cust_id", "dishes", F.explode("dishes").alias("dish"))
        .join(alike, "dish")
        .where(~F.array_contains("dishes", F.col("item_name")))
        .groupBy("cust_id", "item_name")
        .agg(F.round(F.sum("likeness"), 6).alias("score"))
        .where("score > 0")
    )
    best_first = Window.partitionBy("cust_id").orderBy(F.desc("score"), "item_name")
    return scored.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= n).select("cust_id", "rank", "item_name", "score")


def run_items_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dishes ordered together, to plan menus and offers."""
    t = restaurant.load(spark, tables_dir)
    return items_bought_together(t["order_lines"], t["menu_items"])


def run_dish_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five dishes for every customer that go with what they order, for personal offers."""
    t = restaurant.load(spark, tables_dir)
    return dish_recommendations(t["order_lines"], t["menu_items"])


# Reference SQL (DuckDB).

ITEMS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT order_id, item_name FROM order_lines JOIN menu_items USING (item_id)
              WHERE order_id IS NOT NULL AND item_name IS NOT NULL),
single AS (SELECT item_name, count(*) AS orders FROM held GROUP BY 1),
pairs AS (SELECT a.item_name AS item_a, b.item_name AS item_b, count(*) AS together
          FROM held a JOIN held b ON a.order_id = b.order_id AND a.item_name < b.item_name GROUP BY 1, 2)
SELECT item_a, item_b, together AS orders_together, a.orders AS orders_a, b.orders AS orders_b,
       CAST(together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM held) / (CAST(a.orders AS DOUBLE) * b.orders) AS lift
FROM pairs JOIN single a ON a.item_name = item_a JOIN single b ON b.item_name = item_b
"""

DISH_RECOMMENDATIONS_SQL = """
WITH held AS (SELECT DISTINCT cust_id, item_name FROM order_lines JOIN menu_items USING (item_id)
              WHERE cust_id IS NOT NULL AND item_name IS NOT NULL),
single AS (SELECT item_name, count(*) AS customers FROM held GROUP BY 1),
alike AS (SELECT a.item_name AS dish, b.item_name AS item_name,
                 count(*) / sqrt(CAST(any_value(x.customers) AS DOUBLE) * any_value(y.customers)) AS likeness
          FROM held a JOIN held b ON a.cust_id = b.cust_id AND a.item_name <> b.item_name
          JOIN single x ON x.item_name = a.item_name JOIN single y ON y.item_name = b.item_name GROUP BY 1, 2),
scored AS (SELECT h.cust_id, l.item_name, round(sum(likeness), 6) AS score
           FROM held h JOIN alike l ON l.dish = h.item_name
           WHERE NOT EXISTS (SELECT 1 FROM held o WHERE o.cust_id = h.cust_id AND o.item_name = l.item_name)
           GROUP BY 1, 2 HAVING round(sum(likeness), 6) > 0)
SELECT cust_id, CAST(row_number() OVER (PARTITION BY cust_id ORDER BY score DESC, item_name) AS INTEGER) AS rank, item_name, score
FROM scored QUALIFY row_number() OVER (PARTITION BY cust_id ORDER BY score DESC, item_name) <= 5
"""
