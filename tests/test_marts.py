"""Order marts against their reference SQL, plus hand-computed edge cases."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from wareflow.operators import quality
from wareflow.plans import marts

CASES = [
    (marts.run_stg_orders, marts.STG_ORDERS_SQL, False),
    (marts.run_stg_line_items, marts.STG_LINE_ITEMS_SQL, False),
    (marts.run_order_items, marts.ORDER_ITEMS_SQL, False),
    (marts.run_order_items_summary, marts.ORDER_ITEMS_SUMMARY_SQL, False),
    (marts.run_fct_orders, marts.FCT_ORDERS_SQL, False),
    (marts.run_check_suite, marts.CHECK_SUITE_SQL, False),
]


@pytest.mark.parametrize("run,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_against_reference_sql(spark, request, which, run, sql, ordered):
    tables_dir = request.getfixturevalue(which)
    assert_same(run(spark, tables_dir), duck(tables_dir, sql), ordered=ordered)


def test_fct_orders_sorted_by_date(spark, tiny):
    dates = [r[0] for r in marts.run_fct_orders(spark, tiny).select("order_date").collect()]
    present = [d for d in dates if d is not None]
    assert present == sorted(present)
    assert all(d is None for d in dates[len(present):])


def _orders(spark, rows):
    return spark.createDataFrame(
        rows, "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, o_orderdate timestamp_ntz"
    )


def _lines(spark, rows):
    return spark.createDataFrame(
        rows,
        "l_orderkey bigint, l_partkey bigint, l_linenumber int, l_quantity double, "
        "l_extendedprice double, l_discount double, l_tax double",
    )


def test_discount_rounded_per_line(spark):
    day = _dt.datetime(1996, 1, 2)
    orders = _orders(spark, [(1, 7, "O", 200.2, day), (2, 8, "F", 5.0, day)])
    lines = _lines(spark, [(1, 1, 1, 1.0, 100.10, 0.05, 0.0), (1, 2, 2, 1.0, 100.10, 0.05, 0.0), (9, 1, 1, 1.0, 5.0, 0.0, 0.0)])
    stg = marts.stg_orders(orders)
    fct = marts.fct_orders(stg, marts.order_items_summary(stg, marts.stg_line_items(lines))).collect()
    assert len(fct) == 1
    assert fct[0]["gross_item_sales_amount"] == Decimal("200.20")
    assert fct[0]["item_discount_amount"] == Decimal("-10.02")
    orphans = quality.relationships(lines, "l_orderkey", orders, "o_orderkey").collect()
    assert [r["l_orderkey"] for r in orphans] == [9]


def test_surrogate_key_matches_known_hash(spark):
    lines = _lines(spark, [(1, 1, 1, 1.0, 1.0, 0.0, 0.0), (None, 1, None, 1.0, 1.0, 0.0, 0.0)])
    keys = [r[0] for r in marts.stg_line_items(lines).select("order_item_key").collect()]
    assert keys[0] == "ea66c06c1e1c05fa9f1aa39d98dc5bc1"
    assert keys[1] == spark.range(1).select(
        F.md5(F.lit("_dbt_utils_surrogate_key_null_-_dbt_utils_surrogate_key_null_"))
    ).first()[0]


def test_checks_catch_seeded_faults(spark):
    day = _dt.datetime(1996, 1, 2)
    orders = _orders(
        spark,
        [
            (1, 1, "P", 1.0, day),
            (2, 1, "X", 1.0, _dt.datetime(1989, 12, 31)),
            (3, 1, None, 1.0, day),
            (4, 1, "F", 1.0, _dt.datetime(2031, 1, 1)),
            (4, 1, "F", 1.0, day),
            (None, 1, "F", 1.0, day),
        ],
    )
    lines = _lines(spark, [(1, 1, 1, 1.0, 10.0, -0.01, 0.0), (2, 1, 1, 1.0, 10.0, 0.0, 0.0), (3, 1, 1, 1.0, 1.0, 0.5, 0.0),
                           (4, 1, 1, 1.0, 1.0, 0.0, 0.0), (77, 1, 1, 1.0, 1.0, 0.0, 0.0)])
    stg = marts.stg_orders(orders)
    fct = marts.fct_orders(stg, marts.order_items_summary(stg, marts.stg_line_items(lines)), sort=False)
    report = {
        r["test_name"]: (r["failures"], r["status"])
        for r in quality.run_checks(
            spark, marts.order_mart_checks(orders, lines, stg, fct, _dt.date(2030, 1, 1))
        ).collect()
    }
    assert report["source_orders_o_orderkey_unique"] == (1, "fail")
    assert report["source_orders_o_orderkey_not_null"] == (1, "fail")
    assert report["source_lineitem_l_orderkey_relationships"] == (1, "fail")
    assert report["fct_orders_order_key_unique"] == (1, "fail")
    assert report["fct_orders_status_code_accepted_values"] == (1, "fail")
    assert report["fct_orders_date_valid"] == (2, "fail")
    assert report["fct_orders_discount"] == (1, "fail")
    assert report["fct_orders_order_key_relationships"] == (0, "pass")


def test_warn_does_not_fail_the_run(spark):
    report = spark.createDataFrame(
        [("a", "warn", 3, "warn"), ("b", "error", 0, "pass")], "test_name string, severity string, failures bigint, status string"
    )
    quality.assert_passing(report)
    failing = spark.createDataFrame([("c", "error", 1, "fail")], report.schema)
    with pytest.raises(quality.ChecksFailed):
        quality.assert_passing(failing)


def test_order_marts_build_writes_tables(spark, tiny):
    fct = marts.run_order_marts_build(spark, tiny)
    assert_same(fct, duck(tiny, marts.FCT_ORDERS_SQL))
