"""Typed restaurant load: counts against reference SQL, and the loaded tables obey the schema."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from wareflow.operators import quality
from wareflow.plans import restaurant_load as rl
from wareflow.plans.restaurant_schema import PRIMARY_KEYS, SCHEMAS


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_counts_against_reference_sql(spark, request, scratch, which):
    tables_dir = request.getfixturevalue(which)
    target = os.path.join(scratch, f"load-{uuid.uuid4().hex}")
    report = rl.load_restaurant(spark, tables_dir, target)
    assert_same(report, duck(tables_dir, rl.RESTAURANT_LOAD_SQL))
    for row in report.collect():
        assert row["rows_read"] == row["repeats_dropped"] + row["rows_quarantined"] + row["rows_loaded"]
    for name, keys in PRIMARY_KEYS.items():
        loaded = spark.read.parquet(os.path.join(target, f"{name}.parquet"))
        assert loaded.schema.fieldNames() == SCHEMAS[name].fieldNames()
        pk = quality.primary_key(loaded, name, keys).first()
        assert (pk["null_keys"], pk["duplicate_keys"]) == (0, 0)
    rules = {r["rule"] for r in spark.read.parquet(os.path.join(target, "restaurant_quarantine.parquet"))
             .select("rule").distinct().collect()}
    assert rules <= {"not_null", "too_long", "duplicate_key", "duplicate_sku", "orphan_item_id", "orphan_add_id",
                     "orphan_recipe_id", "orphan_ing_id", "orphan_staff_id", "orphan_shift_id"}


def test_rerun_does_not_double(spark, scratch, tiny):
    target = os.path.join(scratch, f"load-{uuid.uuid4().hex}")
    first = sorted(rl.load_restaurant(spark, tiny, target).collect())
    second = sorted(rl.load_restaurant(spark, tiny, target).collect())
    assert first == second
    lines = spark.read.parquet(os.path.join(target, "order_lines.parquet"))
    assert lines.count() == [r for r in second if r["table_name"] == "order_lines"][0]["rows_loaded"]
    assert lines.where(F.col("row_id").isNull()).count() == 0
