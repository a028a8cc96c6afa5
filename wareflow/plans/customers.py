"""Customers of the restaurant over time: who comes back, and who is worth winning back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wareflow import session
from wareflow.operators.windows import count_below
from wareflow.plans import restaurant

GRADES = 5


def _priced_lines(order_lines: DataFrame, menu_items: DataFrame, columns: list[str]) -> DataFrame:
    """Each dated line of a known customer once: ``columns`` and ``sales``, its quantity times price."""
    dated = order_lines.where("cust_id is not null and created_at is not null")
    lines = restaurant.distinct_lines(dated, [*columns, "item_id", "quantity"])
    return restaurant.line_sales(lines.join(menu_items.select("item_id", "item_price"), "item_id", "left")).select(*columns, "sales")


def _money(sales: Column) -> Column:
    return sales.cast("decimal(38,2)")


def customer_retention(order_lines: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Per month of first order and later month: how many of these customers order then, and for how much.

    Lines become one row per customer and month first. A cohort's size is the number of its customers
    in month 0, as every customer is active in the month of their first order.
    """
    lines = _priced_lines(order_lines, menu_items, ["cust_id", "created_at"])
    months = lines.groupBy("cust_id", F.trunc("created_at", "month").alias("month")).agg(F.sum("sales").alias("sales"))
    first = F.min("month").over(Window.partitionBy("cust_id"))
    later = (
        months.withColumn("cohort_month", first)
        .groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"), _money(F.sum("sales")).alias("sales"))
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return later.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "sales",
    )


def customer_scores(order_lines: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Grades from 1 to 5 for how recently, how often and for how much every customer orders.

    A grade tells which fifth of all customers has less: 1 + floor(5 * w / n), where w of n customers
    have a strictly lower value.
    """
    session.checkpoint_root(order_lines.sparkSession)
    lines = _priced_lines(order_lines.where("order_id is not null"), menu_items, ["cust_id", "created_at", "order_id"])
    customers = lines.groupBy("cust_id", "order_id").agg(F.max("created_at").alias("last"), F.sum("sales").alias("sales")).groupBy("cust_id").agg(
        F.to_date(F.max("last")).alias("last_order_day"),
        F.count(F.lit(1)).alias("orders"),
        _money(F.coalesce(F.sum("sales"), F.lit(0))).alias("sales"),
    ).checkpoint()
    total = customers.count()
    for value, score in (("last_order_day", "recency_score"), ("orders", "orders_score"), ("sales", "sales_score")):
        grade = (1 + F.floor(F.col("below") * GRADES / F.lit(total))).cast("int")
        grades = count_below(customers, value).select(value, grade.alias(score))
        customers = customers.join(grades, value)
    return customers.select("cust_id", "last_order_day", "orders", "sales", "recency_score", "orders_score", "sales_score")


def run_customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers come back in each month after their first order, and what they spend."""
    t = restaurant.load(spark, tables_dir)
    return customer_retention(t["order_lines"], t["menu_items"])


def run_customer_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and spending grades, to choose whom to win back or reward."""
    t = restaurant.load(spark, tables_dir)
    return customer_scores(t["order_lines"], t["menu_items"])


# Reference SQL (DuckDB).

CUSTOMER_RETENTION_SQL = """
WITH lines AS (SELECT DISTINCT row_id, cust_id, item_id, quantity, created_at FROM order_lines
               WHERE cust_id IS NOT NULL AND created_at IS NOT NULL),
months AS (SELECT cust_id, CAST(date_trunc('month', created_at) AS DATE) AS month, sum(quantity * item_price) AS sales
           FROM lines LEFT JOIN menu_items USING (item_id) GROUP BY 1, 2),
cohorts AS (SELECT cust_id, min(month) AS cohort_month FROM months GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, any_value(cohort_size) AS cohort_size,
       count(*) AS active_customers, count(*) / any_value(cohort_size) AS retention, CAST(sum(sales) AS DECIMAL(38,2)) AS sales
FROM months JOIN cohorts USING (cust_id) JOIN sizes USING (cohort_month) GROUP BY 1, 2
"""

CUSTOMER_SCORES_SQL = """
WITH lines AS (SELECT DISTINCT row_id, cust_id, order_id, item_id, quantity, created_at FROM order_lines
               WHERE cust_id IS NOT NULL AND created_at IS NOT NULL AND order_id IS NOT NULL),
c AS (SELECT cust_id, CAST(max(created_at) AS DATE) AS last_order_day, count(DISTINCT order_id) AS orders,
             CAST(coalesce(sum(quantity * item_price), 0) AS DECIMAL(38,2)) AS sales
      FROM lines LEFT JOIN menu_items USING (item_id) GROUP BY 1)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_order_day) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS orders_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY sales) - 1) // count(*) OVER () AS INTEGER) AS sales_score
FROM c
"""
