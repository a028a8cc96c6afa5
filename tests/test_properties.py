"""Properties of the building blocks, checked against brute force on generated rows."""

from __future__ import annotations

import datetime as _dt
import math
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from wareflow.operators.upsert import merge
from wareflow.operators.windows import (
    latest_per_key,
    preview,
    top_n,
    with_latest,
    with_partition_stats,
)
from wareflow.plans import rates

T0 = _dt.datetime(2024, 1, 1, tzinfo=_dt.timezone.utc)
FACT_ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 4 * 24 * 60), st.integers(1, 10_000)),
    min_size=1,
    max_size=40,
    unique_by=lambda r: (r[0], r[1]),
)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _facts(spark, rows):
    return spark.createDataFrame(
        [(T0 + _dt.timedelta(minutes=m), c, c.upper(), f"Coin {c}", Decimal(p) / 100) for c, m, p in rows],
        "snapshot_ts timestamp, coin_id string, symbol string, name string, price decimal(20,8)",
    )


@SETTINGS
@given(rows=FACT_ROWS)
def test_rolling_stats_match_brute_force(spark, rows):
    got = {
        (r["coin_id"], r["snapshot_ts"]): r
        for r in rates.rate_stats_rolling(_facts(spark, rows)).collect()
    }
    for c, m, _ in rows:
        window = [p for c2, m2, p in rows if c2 == c and m - 24 * 60 <= m2 <= m]
        r = got[(c, (T0 + _dt.timedelta(minutes=m)).replace(tzinfo=None))]
        assert r["n_snapshots"] == len(window)
        assert math.isclose(r["avg_price_24h"], sum(window) / len(window) / 100, rel_tol=1e-9)
        assert r["min_price_24h"] == Decimal(min(window)) / 100
        assert r["max_price_24h"] == Decimal(max(window)) / 100


@SETTINGS
@given(rows=FACT_ROWS, hours_back=st.integers(1, 96))
def test_rate_stats_equal_window_composition(spark, rows, hours_back):
    facts = _facts(spark, rows)
    as_of = T0 + _dt.timedelta(hours=hours_back)
    direct = {r["coin_id"]: r for r in rates.rate_stats(facts, as_of).collect()}
    window = rates.trailing_window(facts, as_of)
    composed = latest_per_key(
        with_latest(with_partition_stats(window, ["coin_id"], "price"), ["coin_id"], "snapshot_ts", ["price"]),
        ["coin_id"],
        ["snapshot_ts"],
    ).collect()
    assert set(direct) == {r["coin_id"] for r in composed}
    for r in composed:
        d = direct[r["coin_id"]]
        assert d["current_ts"] == r["latest_snapshot_ts"] and d["current_price"] == r["latest_price"]
        assert (d["min_price_24h"], d["max_price_24h"]) == (r["min_price"], r["max_price"])
        assert math.isclose(d["avg_price_24h"], float(r["avg_price"]), rel_tol=1e-12)


@SETTINGS
@given(
    stored=st.dictionaries(st.integers(0, 9), st.integers(0, 99), max_size=8),
    incoming=st.lists(st.tuples(st.integers(0, 12), st.one_of(st.none(), st.integers(0, 99))), max_size=10),
)
def test_merge_matches_dictionary_upsert_and_is_idempotent(spark, stored, incoming):
    target = spark.createDataFrame([(k, v, "old") for k, v in stored.items()], "k int, v int, tag string")
    updates = spark.createDataFrame(
        [(k, v, "new", i) for i, (k, v) in enumerate(incoming)], "k int, v int, tag string, seq int"
    )
    once = merge(target, updates, ["k"], ["v"], order_by=["seq"])
    want = {k: (v, "old") for k, v in stored.items()}
    for k, v in incoming:
        want[k] = (v, want.get(k, (None, "new"))[1])
    assert {r["k"]: (r["v"], r["tag"]) for r in once.collect()} == want
    twice = merge(once, updates, ["k"], ["v"], order_by=["seq"])
    assert sorted(twice.collect()) == sorted(once.collect())


def test_top_n_and_preview(spark):
    df = spark.createDataFrame([(g, i) for g in "ab" for i in range(5)], "g string, i int")
    got = top_n(df, 2, [F.col("i").desc()], per=["g"]).collect()
    assert sorted((r["g"], r["i"], r["rank"]) for r in got) == [("a", 3, 2), ("a", 4, 1), ("b", 3, 2), ("b", 4, 1)]
    overall = top_n(df, 3, [F.col("i").desc(), F.col("g").asc()]).collect()
    assert [(r["rank"], r["g"], r["i"]) for r in overall] == [(1, "a", 4), (2, "b", 4), (3, "a", 3)]
    assert [r["i"] for r in preview(df, 3, [F.col("i").asc(), F.col("g").asc()]).collect()] == [0, 0, 1]


def test_decimal_bounds_and_clock(spark):
    from wareflow.functions.time import seconds_to_clock
    from wareflow.operators.quality import decimal_bounds

    df = spark.createDataFrame([("1.5",), ("123456.7",), (None,), ("99999.99",)], "v string")
    too_big = [r["v"] for r in decimal_bounds(df, "v", 7, 2).collect()]
    assert too_big == ["123456.7"]
    clock = spark.createDataFrame([(0,), (37800,), (86399,)], "s int").select(seconds_to_clock(F.col("s")).alias("c"))
    assert [r["c"] for r in clock.collect()] == ["00:00:00", "10:30:00", "23:59:59"]
