"""Order marts: staging views, order items, per-order summary and the order fact table.

Lineage: ``orders -> stg_orders``, ``lineitem -> stg_line_items``; both feed ``order_items``,
which is summed per order into ``order_items_summary``; ``stg_orders`` joined to the summary
is ``fct_orders``. The daily build writes the three marts as tables and then runs the nine
order-mart data tests (see ``order_mart_checks``).

Scale notes: every join and aggregate here is keyed on ``order_key``. The summary is
aggregated from the lines *before* it meets the orders (map-side partial sums), so the
shuffle carries one partial row per order and map task rather than every line.
"""

from __future__ import annotations

import datetime as _dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareflow import session
from wareflow.functions.pricing import discounted_amount, money, surrogate_key
from wareflow.operators import quality
from wareflow.sources import tables



def _by_order_date() -> list:
    """Order date ascending, nulls last; the key splits a day with many orders between tasks."""
    return [F.col("order_date").asc_nulls_last(), F.col("order_key").asc()]

# Accepted order status codes (open, fulfilled, partially fulfilled).
ACCEPTED_STATUS_CODES = ["P", "O", "F"]

# Earliest order date the date test accepts.
EARLIEST_ORDER_DATE = "1990-01-01"


def stg_orders(orders: DataFrame) -> DataFrame:
    """Staged orders: renamed columns, total price as ``decimal(12,2)``."""
    return orders.select(
        F.col("o_orderkey").alias("order_key"),
        F.col("o_custkey").alias("customer_key"),
        F.col("o_orderstatus").alias("status_code"),
        money(F.col("o_totalprice")).alias("total_price"),
        F.col("o_orderdate").alias("order_date"),
    )


def stg_line_items(lineitem: DataFrame) -> DataFrame:
    """Staged lines: hashed ``order_item_key`` and amounts as ``decimal(12,2)``.

    The key is not unique (repeated lines keep repeating); nothing is deduplicated.
    """
    return lineitem.select(
        surrogate_key("l_orderkey", "l_linenumber").alias("order_item_key"),
        F.col("l_orderkey").alias("order_key"),
        F.col("l_partkey").alias("part_key"),
        F.col("l_linenumber").alias("line_number"),
        money(F.col("l_quantity")).alias("quantity"),
        money(F.col("l_extendedprice")).alias("extended_price"),
        money(F.col("l_discount")).alias("discount_percentage"),
        money(F.col("l_tax")).alias("tax_rate"),
    )


def order_items(orders_stg: DataFrame, lines_stg: DataFrame, sort: bool = True) -> DataFrame:
    """Lines joined to their orders (inner), with each line's negative discount amount."""
    lines = lines_stg.select(
        "order_item_key",
        "part_key",
        "line_number",
        "extended_price",
        "order_key",
        discounted_amount(F.col("extended_price"), F.col("discount_percentage")).alias("item_discount_amount"),
    )
    orders = orders_stg.select("order_key", "customer_key", "order_date")
    out = lines.join(orders, "order_key", "inner").select(
        "order_item_key",
        "part_key",
        "line_number",
        "extended_price",
        "order_key",
        "customer_key",
        "order_date",
        "item_discount_amount",
    )
    return out.orderBy(*_by_order_date()) if sort else out


def summarize_items(items: DataFrame) -> DataFrame:
    """Per order: summed ``extended_price`` and summed per-line rounded discounts."""
    return items.groupBy("order_key").agg(
        F.sum("extended_price").alias("gross_item_sales_amount"),
        F.sum("item_discount_amount").alias("item_discount_amount"),
    )


def summarize_lines(lines_stg: DataFrame) -> DataFrame:
    """Per order key of the staged lines: gross sales and summed per-line discounts."""
    per_line = lines_stg.select(
        "order_key",
        "extended_price",
        discounted_amount(F.col("extended_price"), F.col("discount_percentage")).alias("item_discount_amount"),
    )
    return summarize_items(per_line)


def order_items_summary(orders_stg: DataFrame, lines_stg: DataFrame) -> DataFrame:
    """Per order with lines: gross sales and total discount.

    Equal to summing ``order_items`` per order: the lines are summed per order key and then
    kept only where the order exists.
    """
    return summarize_lines(lines_stg).join(orders_stg.select("order_key"), "order_key", "left_semi")


def fct_orders(orders_stg: DataFrame, summary: DataFrame, sort: bool = True) -> DataFrame:
    """Each order that has lines: its staged columns plus gross sales and discount totals.

    ``summary`` may be ``summarize_lines`` of all staged lines: the inner join with the orders
    drops keys without an order, so the lines need no separate semi-join.
    """
    out = orders_stg.join(summary, "order_key", "inner").select(
        "order_key",
        "customer_key",
        "status_code",
        "total_price",
        "order_date",
        "gross_item_sales_amount",
        "item_discount_amount",
    )
    return out.orderBy(*_by_order_date()) if sort else out


def order_mart_checks(
    orders: DataFrame,
    lineitem: DataFrame,
    orders_stg: DataFrame,
    fct: DataFrame,
    as_of: _dt.date | None = None,
) -> list[quality.Check]:
    """The nine order-mart data tests (source tests, model tests and two custom tests).

    Unique tests count offending values; accepted values counts distinct failing values;
    the others count failing rows. Only the fact-to-staging relationship is a warning.
    """
    as_of = as_of or _dt.date.today()
    # unique() and accepted_values() return one row per offending value, so counting their
    # rows counts distinct values; the other checks return the failing rows themselves.
    rows = quality.count_rows
    return [
        quality.Check("source_orders_o_orderkey_unique", "error",
                      lambda: rows(quality.unique(orders, "o_orderkey"))),
        quality.Check("source_orders_o_orderkey_not_null", "error",
                      lambda: rows(quality.not_null(orders, "o_orderkey"))),
        quality.Check("source_lineitem_l_orderkey_relationships", "error",
                      lambda: quality.orphan_counts(lineitem, "l_orderkey", orders, "o_orderkey")
                      .select(F.col("orphan_rows").alias("failures"))),
        quality.Check("fct_orders_order_key_unique", "error",
                      lambda: rows(quality.unique(fct, "order_key"))),
        quality.Check("fct_orders_order_key_not_null", "error",
                      lambda: rows(quality.not_null(fct, "order_key"))),
        quality.Check("fct_orders_order_key_relationships", "warn",
                      lambda: rows(quality.relationships(fct, "order_key", orders_stg, "order_key"))),
        quality.Check("fct_orders_status_code_accepted_values", "error",
                      lambda: rows(quality.accepted_values(fct, "status_code", ACCEPTED_STATUS_CODES))),
        quality.Check("fct_orders_date_valid", "error",
                      lambda: rows(quality.date_range(fct, "order_date", EARLIEST_ORDER_DATE, as_of))),
        quality.Check("fct_orders_discount", "error",
                      lambda: rows(quality.violates(fct, F.col("item_discount_amount") > 0))),
    ]


def revenue_by_nation_monthly(facts: DataFrame, customer: DataFrame, nation: DataFrame) -> DataFrame:
    """Orders, customers and revenue of the order facts per month and nation of the customer.

    The facts become one row per customer and month before they meet the customers. Orders without a
    date, customer or nation form groups of their own, so all orders are counted.
    """
    months = facts.groupBy("customer_key", F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("gross_item_sales_amount").alias("gross"),
        F.sum("item_discount_amount").alias("discount"),
    )
    names = nation.groupBy(F.col("n_nationkey").alias("c_nationkey")).agg(F.min("n_name").alias("nation"))
    nations = customer.select(F.col("c_custkey").alias("customer_key"), "c_nationkey").join(names, "c_nationkey", "left")
    gross, discount = (F.sum(c).cast("decimal(38,2)") for c in ("gross", "discount"))
    return (
        months.join(nations, "customer_key", "left")
        .groupBy("month", "nation")
        .agg(
            F.sum("orders").alias("orders"),
            F.count("customer_key").alias("customers"),
            gross.alias("gross_sales"),
            discount.alias("discount_amount"),
            (gross + discount).cast("decimal(38,2)").alias("net_sales"),
        )
    )


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    session.configure(spark)
    return tables.load(spark, tables_dir, "orders"), tables.load(spark, tables_dir, "lineitem")


def run_stg_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging view of ``orders`` under ``tables_dir``."""
    orders, _ = _inputs(spark, tables_dir)
    return stg_orders(orders)


def run_stg_line_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging view of ``lineitem`` under ``tables_dir``."""
    _, lineitem = _inputs(spark, tables_dir)
    return stg_line_items(lineitem)


def _rebuilt(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` as a new table, in full, and return the table."""
    path = tables.table_path(session.new_run_dir(spark, name), name)
    tables.materialize(rows, path)
    return spark.read.parquet(path)


def run_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the order items of the tables under ``tables_dir``; the table in order-date order."""
    orders, lineitem = _inputs(spark, tables_dir)
    items = order_items(stg_orders(orders), stg_line_items(lineitem), sort=False)
    return _rebuilt(spark, items, "order_items").orderBy(*_by_order_date())


def run_order_items_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the per-order sums of the tables under ``tables_dir``."""
    orders, lineitem = _inputs(spark, tables_dir)
    return _rebuilt(spark, order_items_summary(stg_orders(orders), stg_line_items(lineitem)), "order_items_summary")


def run_fct_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the order fact table of the tables under ``tables_dir``; the table in order-date order."""
    orders, lineitem = _inputs(spark, tables_dir)
    facts = fct_orders(stg_orders(orders), summarize_lines(stg_line_items(lineitem)), sort=False)
    return _rebuilt(spark, facts, "fct_orders").orderBy(*_by_order_date())


def run_revenue_by_nation_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue per customer nation from the order fact table."""
    orders, lineitem = _inputs(spark, tables_dir)
    facts = fct_orders(stg_orders(orders), summarize_lines(stg_line_items(lineitem)), sort=False)
    return revenue_by_nation_monthly(facts, tables.load(spark, tables_dir, "customer"), tables.load(spark, tables_dir, "nation"))


def run_check_suite(spark: SparkSession, tables_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """Report of the nine order-mart data tests over the tables under ``tables_dir``.

    Five tests read the fact rows; they are computed once and kept for the run (each test
    prunes them differently, so Spark would not reuse one computation by itself). The report
    has one row per test, so it is collected and returned as a small DataFrame. A failing
    ``error`` test raises ``ChecksFailed``.
    """
    orders, lineitem = _inputs(spark, tables_dir)
    orders_stg = stg_orders(orders)
    fct = fct_orders(orders_stg, summarize_lines(stg_line_items(lineitem)), sort=False).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        report = quality.run_checks(spark, order_mart_checks(orders, lineitem, orders_stg, fct, as_of))
        rows = report.collect()
        quality.assert_passing(report)
    finally:
        fct.unpersist()
    return spark.createDataFrame(rows, report.schema)


def build_order_marts(
    spark: SparkSession,
    orders: DataFrame,
    lineitem: DataFrame,
    target_dir: str,
    as_of: _dt.date | None = None,
) -> DataFrame:
    """The daily order-mart job.

    Defines the ``stg_orders`` and ``stg_line_items`` views, rebuilds ``order_items``,
    ``order_items_summary`` and ``fct_orders`` as tables under ``target_dir`` in dependency
    order (each read back from its written table), then runs the nine data tests. A failing
    ``error`` test raises ``ChecksFailed`` after the tables are written; warnings only report.
    Returns the test report.
    """
    orders_stg = tables.as_view(stg_orders(orders), "stg_orders")
    lines_stg = tables.as_view(stg_line_items(lineitem), "stg_line_items")

    items_path = tables.table_path(target_dir, "order_items")
    tables.materialize(order_items(orders_stg, lines_stg, sort=False), items_path, sort_by=_by_order_date())
    items = spark.read.parquet(items_path)

    summary_path = tables.table_path(target_dir, "order_items_summary")
    tables.materialize(summarize_items(items), summary_path)
    summary = spark.read.parquet(summary_path)

    fct_path = tables.table_path(target_dir, "fct_orders")
    tables.materialize(fct_orders(orders_stg, summary, sort=False), fct_path, sort_by=_by_order_date())
    fct = spark.read.parquet(fct_path)

    report = quality.run_checks(spark, order_mart_checks(orders, lineitem, orders_stg, fct, as_of))
    report_path = tables.table_path(target_dir, "order_mart_tests")
    tables.materialize(report, report_path)
    report = spark.read.parquet(report_path)
    quality.assert_passing(report)
    return report


def run_order_marts_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the order-mart build into a fresh folder; return the written fact table."""
    orders, lineitem = _inputs(spark, tables_dir)
    target = session.new_run_dir(spark, "order_marts")
    build_order_marts(spark, orders, lineitem, target)
    return spark.read.parquet(tables.table_path(target, "fct_orders")).orderBy(*_by_order_date())


# Reference SQL (DuckDB) for the order marts over tables registered as views by name.
STG_ORDERS_SQL = """
SELECT o_orderkey AS order_key, o_custkey AS customer_key, o_orderstatus AS status_code,
       CAST(o_totalprice AS DECIMAL(12,2)) AS total_price, o_orderdate AS order_date
FROM orders
"""

STG_LINE_ITEMS_SQL = """
SELECT md5(coalesce(CAST(l_orderkey AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
           coalesce(CAST(l_linenumber AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS order_item_key,
       l_orderkey AS order_key, l_partkey AS part_key, l_linenumber AS line_number,
       CAST(l_quantity AS DECIMAL(12,2)) AS quantity,
       CAST(l_extendedprice AS DECIMAL(12,2)) AS extended_price,
       CAST(l_discount AS DECIMAL(12,2)) AS discount_percentage,
       CAST(l_tax AS DECIMAL(12,2)) AS tax_rate
FROM lineitem
"""

ORDER_ITEMS_SQL = f"""
WITH o AS ({STG_ORDERS_SQL}), l AS ({STG_LINE_ITEMS_SQL})
SELECT l.order_item_key, l.part_key, l.line_number, l.extended_price, o.order_key,
       o.customer_key, o.order_date,
       CAST(-1 * l.extended_price * l.discount_percentage AS DECIMAL(16,2)) AS item_discount_amount
FROM l JOIN o ON l.order_key = o.order_key
ORDER BY o.order_date NULLS LAST
"""

ORDER_ITEMS_SUMMARY_SQL = f"""
WITH items AS ({ORDER_ITEMS_SQL})
SELECT order_key,
       CAST(sum(extended_price) AS DECIMAL(22,2)) AS gross_item_sales_amount,
       CAST(sum(item_discount_amount) AS DECIMAL(26,2)) AS item_discount_amount
FROM items GROUP BY order_key
"""

FCT_ORDERS_SQL = f"""
WITH o AS ({STG_ORDERS_SQL}), s AS ({ORDER_ITEMS_SUMMARY_SQL})
SELECT o.order_key, o.customer_key, o.status_code, o.total_price, o.order_date,
       s.gross_item_sales_amount, s.item_discount_amount
FROM o JOIN s ON o.order_key = s.order_key
ORDER BY o.order_date NULLS LAST
"""

REVENUE_BY_NATION_MONTHLY_SQL = f"""
WITH f AS ({FCT_ORDERS_SQL}), n AS (SELECT n_nationkey, min(n_name) AS nation FROM nation GROUP BY 1)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, nation, count(*) AS orders, count(DISTINCT customer_key) AS customers,
       CAST(sum(gross_item_sales_amount) AS DECIMAL(38,2)) AS gross_sales, CAST(sum(item_discount_amount) AS DECIMAL(38,2)) AS discount_amount,
       CAST(sum(gross_item_sales_amount) + sum(item_discount_amount) AS DECIMAL(38,2)) AS net_sales
FROM f LEFT JOIN customer ON c_custkey = customer_key LEFT JOIN n ON n_nationkey = c_nationkey
GROUP BY 1, 2
"""

CHECK_SUITE_SQL = f"""
WITH o AS ({STG_ORDERS_SQL}), f AS ({FCT_ORDERS_SQL}),
tests AS (
  SELECT 'source_orders_o_orderkey_unique' AS test_name, 'error' AS severity,
         (SELECT count(*) FROM (SELECT o_orderkey FROM orders WHERE o_orderkey IS NOT NULL
                                GROUP BY o_orderkey HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'source_orders_o_orderkey_not_null', 'error',
         (SELECT count(*) FROM orders WHERE o_orderkey IS NULL)
  UNION ALL SELECT 'source_lineitem_l_orderkey_relationships', 'error',
         (SELECT count(*) FROM lineitem l WHERE l_orderkey IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM orders x WHERE x.o_orderkey = l.l_orderkey))
  UNION ALL SELECT 'fct_orders_order_key_unique', 'error',
         (SELECT count(*) FROM (SELECT order_key FROM f WHERE order_key IS NOT NULL
                                GROUP BY order_key HAVING count(*) > 1))
  UNION ALL SELECT 'fct_orders_order_key_not_null', 'error',
         (SELECT count(*) FROM f WHERE order_key IS NULL)
  UNION ALL SELECT 'fct_orders_order_key_relationships', 'warn',
         (SELECT count(*) FROM f WHERE order_key IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM o WHERE o.order_key = f.order_key))
  UNION ALL SELECT 'fct_orders_status_code_accepted_values', 'error',
         (SELECT count(DISTINCT status_code) FROM f
          WHERE status_code IS NOT NULL AND status_code NOT IN ('P', 'O', 'F'))
  UNION ALL SELECT 'fct_orders_date_valid', 'error',
         (SELECT count(*) FROM f WHERE CAST(order_date AS DATE) < DATE '1990-01-01'
            OR CAST(order_date AS DATE) > current_date)
  UNION ALL SELECT 'fct_orders_discount', 'error',
         (SELECT count(*) FROM f WHERE item_discount_amount > 0)
)
SELECT test_name, severity, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM tests
"""
