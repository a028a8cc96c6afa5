"""Data-quality reports over the order-mart and restaurant tables.

Each report computes all of a table's counts in one aggregation pass and returns one row
per checked column, relationship or table (including those without failures), so the
report's size is fixed by the schema, not the data.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareflow import session
from wareflow.operators import quality
from wareflow.plans import marts
from wareflow.plans.restaurant_schema import PRIMARY_KEYS, RELATIONSHIPS, REQUIRED, SCHEMAS, TEXT_LIMITS
from wareflow.sources import tables

MARKET_KEYS = {"rate_facts": ["coin_id", "snapshot_ts"]}


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _fct(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    orders = tables.load(spark, tables_dir, "orders")
    lineitem = tables.load(spark, tables_dir, "lineitem")
    orders_stg = marts.stg_orders(orders)
    fct = marts.fct_orders(orders_stg, marts.summarize_lines(marts.stg_line_items(lineitem)), sort=False)
    return orders_stg, fct


def _restaurant(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: tables.load(spark, tables_dir, name) for name in SCHEMAS}


def unique_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values that must be unique but repeat: ``target, value, n``."""
    session.configure(spark)
    _, fct = _fct(spark, tables_dir)
    targets = [
        ("orders.o_orderkey", tables.load(spark, tables_dir, "orders"), "o_orderkey"),
        ("fct_orders.order_key", fct, "order_key"),
        ("menu_items.sku", tables.load(spark, tables_dir, "menu_items"), "sku"),
    ]
    return _union(
        [
            quality.unique(df.select(col), col).select(
                F.lit(target).alias("target"), F.col(col).cast("string").alias("value"), F.col("n").cast("bigint")
            )
            for target, df, col in targets
        ]
    )


def not_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls per required column: ``table_name, column_name, null_rows``."""
    session.configure(spark)
    _, fct = _fct(spark, tables_dir)
    t = _restaurant(spark, tables_dir)
    parts = [
        quality.null_counts(tables.load(spark, tables_dir, "orders"), "orders", ["o_orderkey"]),
        quality.null_counts(fct, "fct_orders", ["order_key"]),
    ]
    parts += [quality.null_counts(t[name], name, REQUIRED[name]) for name in SCHEMAS]
    return _union(parts)


def relationship_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphans per relationship: ``child, parent, orphan_rows, orphan_values``."""
    session.configure(spark)
    orders_stg, fct = _fct(spark, tables_dir)
    t = _restaurant(spark, tables_dir)
    t["lineitem"] = tables.load(spark, tables_dir, "lineitem")
    t["orders"] = tables.load(spark, tables_dir, "orders")
    t["fct_orders"] = fct
    t["stg_orders"] = orders_stg
    rels = [("lineitem", "l_orderkey", "orders", "o_orderkey"), ("fct_orders", "order_key", "stg_orders", "order_key")]
    rels += RELATIONSHIPS
    parts = []
    for child, ccol, parent, pcol in rels:
        counts = quality.orphan_counts(t[child].select(ccol), ccol, t[parent].select(pcol), pcol)
        parts.append(
            counts.select(
                F.lit(f"{child}.{ccol}").alias("child"),
                F.lit(f"{parent}.{pcol}").alias("parent"),
                "orphan_rows",
                "orphan_values",
            )
        )
    return _union(parts)


def accepted_status_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order status codes outside the accepted set, with counts: ``status_code, n``."""
    session.configure(spark)
    _, fct = _fct(spark, tables_dir)
    return quality.accepted_values(fct, "status_code", marts.ACCEPTED_STATUS_CODES).select(
        "status_code", F.col("n").cast("bigint")
    )


def order_dates_out_of_range(spark: SparkSession, tables_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """Fact orders dated before 1990 or after ``as_of`` (default today)."""
    session.configure(spark)
    _, fct = _fct(spark, tables_dir)
    return quality.date_range(fct, "order_date", marts.EARLIEST_ORDER_DATE, as_of or _dt.date.today()).select(
        "order_key", "order_date"
    )


def positive_discounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact orders whose total discount amount is positive."""
    session.configure(spark)
    _, fct = _fct(spark, tables_dir)
    return quality.violates(fct, F.col("item_discount_amount") > 0).select("order_key", "item_discount_amount")


def primary_key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null and duplicate keys per table: ``table_name, null_keys, duplicate_keys, duplicate_rows``."""
    session.configure(spark)
    keys = {**MARKET_KEYS, **PRIMARY_KEYS}
    return _union(
        [quality.primary_key(tables.load(spark, tables_dir, name).select(*cols), name, cols) for name, cols in keys.items()]
    )


def text_length_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts longer than their declared limit: ``table_name, column_name, max_length, too_long``."""
    session.configure(spark)
    t = _restaurant(spark, tables_dir)
    return _union([quality.type_bounds(t[name], name, limits) for name, limits in TEXT_LIMITS.items()])


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB)

_FCT = f"fct AS ({marts.FCT_ORDERS_SQL.replace('ORDER BY o.order_date NULLS LAST', '')})"
_STG = f"stg AS ({marts.STG_ORDERS_SQL})"

CHECK_UNIQUE_SQL = f"""WITH {_STG}, {_FCT}
SELECT 'orders.o_orderkey' AS target, CAST(o_orderkey AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n
FROM orders WHERE o_orderkey IS NOT NULL GROUP BY o_orderkey HAVING count(*) > 1
UNION ALL
SELECT 'fct_orders.order_key', CAST(order_key AS VARCHAR), CAST(count(*) AS BIGINT)
FROM fct WHERE order_key IS NOT NULL GROUP BY order_key HAVING count(*) > 1
UNION ALL
SELECT 'menu_items.sku', sku, CAST(count(*) AS BIGINT)
FROM menu_items WHERE sku IS NOT NULL GROUP BY sku HAVING count(*) > 1
"""


def _not_null_sql() -> str:
    parts = [
        "SELECT 'orders' AS table_name, 'o_orderkey' AS column_name, CAST(count_if(o_orderkey IS NULL) AS BIGINT) AS null_rows FROM orders",
        "SELECT 'fct_orders', 'order_key', CAST(count_if(order_key IS NULL) AS BIGINT) FROM fct",
    ]
    for name in SCHEMAS:
        for col in REQUIRED[name]:
            parts.append(f"SELECT '{name}', '{col}', CAST(count_if({col} IS NULL) AS BIGINT) FROM {name}")
    return f"WITH {_STG}, {_FCT}\n" + "\nUNION ALL\n".join(parts)


CHECK_NOT_NULL_SQL = _not_null_sql()


def _relationships_sql() -> str:
    rels = [("lineitem", "l_orderkey", "orders", "o_orderkey"), ("fct_orders", "order_key", "stg_orders", "order_key")]
    rels += RELATIONSHIPS
    alias = {"fct_orders": "fct", "stg_orders": "stg"}
    parts = []
    for child, ccol, parent, pcol in rels:
        c, p = alias.get(child, child), alias.get(parent, parent)
        parts.append(
            f"SELECT '{child}.{ccol}' AS child, '{parent}.{pcol}' AS parent, "
            f"CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT x.{ccol}) AS BIGINT) AS orphan_values "
            f"FROM {c} x WHERE x.{ccol} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pcol} = x.{ccol})"
        )
    return f"WITH {_STG}, {_FCT}\n" + "\nUNION ALL\n".join(parts)


CHECK_RELATIONSHIPS_SQL = _relationships_sql()

CHECK_ACCEPTED_VALUES_SQL = f"""WITH {_STG}, {_FCT}
SELECT status_code, CAST(count(*) AS BIGINT) AS n FROM fct
WHERE status_code IS NOT NULL AND status_code NOT IN ('P', 'O', 'F') GROUP BY status_code
"""

CHECK_DATE_RANGE_SQL = f"""WITH {_STG}, {_FCT}
SELECT order_key, order_date FROM fct
WHERE CAST(order_date AS DATE) < DATE '1990-01-01' OR CAST(order_date AS DATE) > current_date
"""

CHECK_DISCOUNT_SIGN_SQL = f"""WITH {_STG}, {_FCT}
SELECT order_key, item_discount_amount FROM fct WHERE item_discount_amount > 0
"""


def _primary_key_sql() -> str:
    parts = []
    for name, cols in {**MARKET_KEYS, **PRIMARY_KEYS}.items():
        any_null = " OR ".join(f"{c} IS NULL" for c in cols)
        key = ", ".join(cols)
        parts.append(
            f"SELECT '{name}' AS table_name, "
            f"(SELECT CAST(count(*) AS BIGINT) FROM {name} WHERE {any_null}) AS null_keys, "
            f"(SELECT CAST(count(*) AS BIGINT) FROM (SELECT {key} FROM {name} WHERE NOT ({any_null}) "
            f"GROUP BY {key} HAVING count(*) > 1)) AS duplicate_keys, "
            f"(SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM {name} WHERE NOT ({any_null}) "
            f"GROUP BY {key} HAVING count(*) > 1)) AS duplicate_rows"
        )
    return "\nUNION ALL\n".join(parts)


CHECK_PRIMARY_KEY_SQL = _primary_key_sql()


def _type_bounds_sql() -> str:
    parts = []
    for name, limits in TEXT_LIMITS.items():
        for col, n in limits.items():
            parts.append(
                f"SELECT '{name}' AS table_name, '{col}' AS column_name, CAST({n} AS INTEGER) AS max_length, "
                f"CAST(count_if({col} IS NOT NULL AND length({col}) > {n}) AS BIGINT) AS too_long FROM {name}"
            )
    return "\nUNION ALL\n".join(parts)


CHECK_TYPE_BOUNDS_SQL = _type_bounds_sql()
