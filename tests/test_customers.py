"""Customers, their baskets and addresses, on rows made up for the test and against reference SQL."""

from __future__ import annotations

import datetime as _dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from wareflow.operators.windows import count_below
from wareflow.plans import addresses, baskets, customers

CASES = [
    (baskets.run_items_bought_together, baskets.ITEMS_BOUGHT_TOGETHER_SQL),
    (baskets.run_dish_recommendations, baskets.DISH_RECOMMENDATIONS_SQL),
    (customers.run_customer_retention, customers.CUSTOMER_RETENTION_SQL),
    (customers.run_customer_scores, customers.CUSTOMER_SCORES_SQL),
    (addresses.run_addresses_clean, addresses.ADDRESSES_CLEAN_SQL),
]
LINES = "row_id long, order_id string, cust_id long, item_id string, quantity int, created_at timestamp_ntz"


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_against_reference_sql(spark, request, which, run, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(run(spark, tables_dir), duck(tables_dir, sql))


@pytest.fixture
def menu(spark):
    rows = [("a", "A", Decimal("10.00")), ("a2", "A", Decimal("12.00")), ("b", "B", Decimal("5.00")), ("c", "C", None), ("x", None, Decimal("1.00"))]
    return spark.createDataFrame(rows, "item_id string, item_name string, item_price decimal(10,2)")


def _lines(spark, rows):
    return spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], LINES)


def test_lift_is_one_for_dishes_that_meet_by_chance(spark, menu):
    """Of four orders two hold A, two hold B and one holds both; sizes and repeats don't matter."""
    held = {"o1": ["a", "a2", "a", "b"], "o2": ["a2"], "o3": ["b", "b"], "o4": ["c", "x", "?"], None: ["a", "c"], "o5": ["x"]}
    lines = _lines(spark, [(order, 1, item, 0, None) for order, items in held.items() for item in items])
    assert [tuple(r) for r in baskets.items_bought_together(lines, menu).collect()] == [("A", "B", 1, 2, 2, 1.0)]
    assert baskets.items_bought_together(lines.limit(0), menu).count() == 0


def test_recommendations_leave_out_what_the_customer_has(spark, menu):
    has = {1: "ab", 2: "ab", 3: "a", 4: "c", 5: ""}
    lines = _lines(spark, [(None, who, item, 1, None) for who, items in has.items() for item in items])
    # Three customers have A, two have B, and two have both.
    assert [tuple(r) for r in baskets.dish_recommendations(lines, menu).collect()] == [(3, 1, "B", round(2 / 6**0.5, 6))]


def test_more_customers_are_scored_in_more_tasks(spark, menu, monkeypatch):
    monkeypatch.setattr(baskets, "LIKENESSES_PER_TASK", 500)
    has = {who: "ab" if who % 2 else "a" for who in range(2000)}
    lines = _lines(spark, [(None, who, item, 1, None) for who, items in has.items() for item in items])
    found = baskets.dish_recommendations(lines, menu)
    # 2,000 customers have A and 1,000 have B, each with one dish alike.
    assert found.rdd.getNumPartitions() == 6
    assert sorted(row.cust_id for row in found.collect()) == list(range(0, 2000, 2))


def test_retention_follows_each_cohort(spark, menu):
    def day(month, d=1):
        return _dt.datetime(2024, month, d, 23)

    rows = [("o", 1, "a", 2, day(1)), ("o", 1, "c", 1, day(3)), ("o", 2, "b", 0, day(1, 31)), ("o", 2, "b", 1, day(3)), ("o", 3, "?", 1, day(3)), ("o", None, "a", 1, day(1)), ("o", 4, "a", 1, None)]
    lines = _lines(spark, rows)
    found = customers.customer_retention(lines.union(lines), menu)
    jan, mar = _dt.date(2024, 1, 1), _dt.date(2024, 3, 1)
    assert sorted(map(tuple, found.collect())) == [(jan, 0, 2, 2, 1.0, Decimal("20.00")), (jan, 2, 2, 2, 1.0, Decimal("5.00")), (mar, 0, 1, 1, 1.0, None)]


def test_scores_grade_by_the_share_with_less(spark, menu):
    orders = [9, 1, 3, 1, 2]
    rows = [(f"{who}-{k}", who, "b", 1, _dt.datetime(2024, 1, 1)) for who, n in enumerate(orders) for k in range(n)]
    found = {r.cust_id: r for r in customers.customer_scores(_lines(spark, rows), menu).collect()}
    assert [found[who].orders_score for who in range(5)] == [5, 1, 4, 1, 3] == [found[who].sales_score for who in range(5)]
    assert {r.recency_score for r in found.values()} == {1}


def test_count_below_equals_a_plain_count(spark):
    values = [random.Random(7).choice([None, *range(40)]) for _ in range(500)]
    found = count_below(spark.createDataFrame([(v,) for v in values], "v int"), "v")
    known = [v for v in values if v is not None]
    assert {r.v: r.below for r in found.collect()} == {v: sum(w < v for w in known) for v in known}


ADDRESSES = "add_id long, delivery_address1 string, delivery_address2 string, delivery_city string, delivery_zipcode string"


def test_spelling_does_not_change_the_place(spark):
    rows = [
        (5, "1  Rue é", None, " Marrowby ", "04410"), (3, " 1 rue É ", " ", "MARROWBY", "4410"), (7, "1 RUE É", "", "marrowby", "04 410"),
        (2, "1 RUE É", "flat 2", "MARROWBY", "04410"), (9, "1 RUE É", None, "  ", "04410"), (8, "1 RUE É", None, None, "04410"), (10, "1 RUE É", None, "MARROWBY", "4410a"),
    ]
    found = {r.add_id: r for r in addresses.clean_addresses(spark.createDataFrame(rows, ADDRESSES)).collect()}
    assert {k: r.master_id for k, r in found.items()} == {5: 3, 3: 3, 7: 3, 2: 2, 9: 9, 8: 8, 10: 10}
    assert tuple(found[3]) == (3, 3, "1 RUE É", None, "MARROWBY", "04410")
    assert found[10].delivery_zipcode == "4410A"


def test_one_common_address_is_split_over_tasks(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    rows = spark.range(0, 60_000, 1, 8).select(
        F.col("id").alias("add_id"), F.when(F.col("id") % 3 > 0, "counter").otherwise(F.concat(F.lit("road "), "id")).alias("delivery_address1"),
        F.lit(None).cast("string").alias("delivery_address2"), F.lit("town").alias("delivery_city"), F.lit("12345").alias("delivery_zipcode"),
    )
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        found = addresses.clean_addresses(rows)
        assert found.where("delivery_address1 = 'COUNTER'").select("master_id").distinct().count() == 1
        found.collect()
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
