"""Data-quality reports against their reference SQL, and checks seen to fail on seeded faults."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same, duck
from wareflow.operators import quality
from wareflow.plans import quality_reports as q

CASES = [
    (q.unique_values, q.CHECK_UNIQUE_SQL),
    (q.not_null_counts, q.CHECK_NOT_NULL_SQL),
    (q.relationship_counts, q.CHECK_RELATIONSHIPS_SQL),
    (q.accepted_status_codes, q.CHECK_ACCEPTED_VALUES_SQL),
    (q.order_dates_out_of_range, q.CHECK_DATE_RANGE_SQL),
    (q.positive_discounts, q.CHECK_DISCOUNT_SIGN_SQL),
    (q.primary_key_counts, q.CHECK_PRIMARY_KEY_SQL),
    (q.text_length_counts, q.CHECK_TYPE_BOUNDS_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_against_reference_sql(spark, request, which, run, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(run(spark, tables_dir), duck(tables_dir, sql))


def test_primary_key_counts_on_seeded_faults(spark):
    df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (1, "b"), (2, "c"), (None, "d"), (3, None)], "k bigint, v string"
    )
    r = quality.primary_key(df, "t", ["k"]).first()
    assert (r["null_keys"], r["duplicate_keys"], r["duplicate_rows"]) == (1, 1, 3)
    composite = quality.primary_key(df, "t", ["k", "v"]).first()
    assert (composite["null_keys"], composite["duplicate_keys"], composite["duplicate_rows"]) == (2, 1, 2)


def test_type_bounds_count_code_points(spark):
    df = spark.createDataFrame([("ab",), ("abc",), ("äöü",), ("ab ",), (None,)], "s string")
    r = quality.type_bounds(df, "t", {"s": 2}).first()
    assert r["too_long"] == 3


def test_accepted_values_null_passes(spark):
    df = spark.createDataFrame([("P",), ("X",), (None,), ("X",), ("p",)], "status_code string")
    got = {r["status_code"]: r["n"] for r in quality.accepted_values(df, "status_code", ["P", "O", "F"]).collect()}
    assert got == {"X": 2, "p": 1}
