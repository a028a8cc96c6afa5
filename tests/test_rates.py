"""Market-rate statistics against their reference SQL; payload loading against hand-made payloads."""

from __future__ import annotations

import datetime as _dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from wareflow.plans import rates

CASES = [
    (rates.run_rate_stats_24h, rates.RATE_STATS_24H_SQL),
    (rates.run_latest_rate_per_coin, rates.LATEST_RATE_PER_COIN_SQL),
    (rates.run_top_coins_by_market_cap, rates.TOP_COINS_BY_MARKET_CAP_SQL),
    (rates.run_rate_stats_rolling_24h, rates.RATE_STATS_ROLLING_24H_SQL),
    (rates.run_rate_stats_daily, rates.RATE_STATS_DAILY_SQL),
    (rates.run_rate_volatility_daily, rates.RATE_VOLATILITY_DAILY_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_against_reference_sql(spark, request, which, run, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(run(spark, tables_dir), duck(tables_dir, sql))


# Payloads below are made up for the tests: coin names, prices and times are invented.

T0 = _dt.datetime(2024, 1, 30, 12, 0, tzinfo=_dt.timezone.utc)


def _coin(cid, price=1.0, **extra):
    out = {"id": cid, "symbol": cid.upper() if cid else "x", "name": f"Coin {cid}", "current_price": price,
           "market_cap": 1000, "total_volume": 50, "high_24h": 1.5, "low_24h": 0.5, "price_change_24h": 0.1,
           "price_change_percentage_24h": 1.25}
    out.update(extra)
    return out


def _payload_frame(spark, rows):
    """rows: (payload_id, snapshot minute offset, landed seconds offset, body text)."""
    data = [
        (pid, T0 + _dt.timedelta(minutes=snap), T0 + _dt.timedelta(minutes=snap, seconds=landed), f"p{pid}.json", 1, body)
        for pid, snap, landed, body in rows
    ]
    return spark.createDataFrame(
        data, "payload_id bigint, snapshot_ts timestamp, landed_at timestamp, landing_path string, page int, body string"
    )


def test_refusals(spark):
    frame = _payload_frame(spark, [
        (1, 0, 1, json.dumps({"status": {"error_code": 429}})),
        (2, 0, 2, '[{"id": "a", "current_price": 1'),
        (3, 0, 3, json.dumps([_coin("a"), {"symbol": "b"}])),
        (4, 0, 4, json.dumps([_coin("a"), {"id": None}])),
        (5, 0, 5, "[]"),
        (6, 0, 6, json.dumps([_coin("")])),
        (7, 0, 7, json.dumps([_coin("a"), 5])),
    ])
    got = {r["payload_id"]: r["reason"] for r in rates.payload_rejects(frame).collect()}
    assert got == {1: "not_array", 2: "malformed", 3: "null_id", 4: "null_id", 7: "null_id"}
    scanned = rates.scan_payloads(frame).collect()
    assert sorted({r["payload_id"] for r in scanned}) == [3, 4, 6, 7]


def test_fact_rules(spark):
    coins = [
        _coin("bet", "2.5", symbol="BET", market_cap="n/a"),
        _coin("tiny", 1e-9),
        _coin("zero", 0), _coin("neg", -1), _coin("junk", "abc"), _coin("nan", "NaN"), _coin("inf", "Infinity"),
        {k: v for k, v in _coin("missing").items() if k != "current_price"},
        _coin("nosym", symbol=None), _coin("noname", name=""), _coin(""), _coin("blank", name=" "),
    ]
    frame = _payload_frame(spark, [(1, 0, 1, json.dumps(coins))])
    staged = rates.stage(rates.coin_versions(frame))
    assert staged.count() == len(coins)
    facts = {r["coin_id"]: r for r in rates.rate_facts(staged).collect()}
    assert set(facts) == {"bet", "tiny", "blank"}
    assert (facts["bet"]["symbol"], facts["bet"]["price"], facts["bet"]["market_cap"]) == ("bet", Decimal("2.50000000"), None)
    assert facts["tiny"]["price"] == Decimal("0E-8")
    assert facts["blank"]["name"] == " "
    reasons = {r["coin_id"]: r["reason"] for r in rates.staged_rejects(staged).collect()}
    assert reasons == {"zero": "price", "neg": "price", "junk": "price", "nan": "price", "inf": "price",
                       "missing": "price", "nosym": "symbol", "noname": "name", "": "coin_id"}


def test_overflow_fails(spark):
    frame = _payload_frame(spark, [(1, 0, 1, json.dumps([_coin("big", price_change_percentage_24h=1234567)]))])
    with pytest.raises(Exception):
        rates.rate_facts(rates.stage(rates.coin_versions(frame))).collect()


def _replay(stored, payloads):
    """Brute force: apply each accepted payload as its own run, in landing order."""
    staging, facts, counts = {}, dict(stored), {}
    for pid, snap, landed, body in sorted(payloads, key=lambda p: (p[1] * 60 + p[2], p[0])):
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if not isinstance(doc, list) or any(not isinstance(e, dict) or e.get("id") is None for e in doc):
            continue
        last = {}
        for e in doc:
            last[str(e["id"])] = e
        for cid, e in last.items():
            staging[(cid, snap)] = e
        n = 0
        for (cid, s), e in staging.items():
            if s != snap:
                continue
            fact = _fact(cid, e)
            if fact is not None:
                facts[(cid, s)] = fact
                n += 1
        counts[pid] = (len(last), n)
    return facts, counts


def _fact(cid, e):
    p = e.get("current_price")
    try:
        p = float(p)
    except (TypeError, ValueError):
        return None
    if not (p == p and abs(p) != float("inf") and p > 0):
        return None
    if cid == "" or not e.get("symbol") or not e.get("name"):
        return None
    return (e["symbol"].lower(), e["name"], round(Decimal(str(e["current_price"])), 8))


def test_upsert_and_counts_match_sequential_runs(spark, scratch):
    payloads = [
        (1, 0, 10, json.dumps([_coin("a", 1.0), _coin("b", 2.0), _coin("a", 1.5)])),
        (2, 0, 20, json.dumps([_coin("a", "abc"), _coin("c", 3.0)])),
        (3, 0, 5, json.dumps([_coin("d", 4.0, symbol=None)])),
        (4, 1, 1, json.dumps([_coin("a", 7.0)])),
        (5, 0, 30, json.dumps({"error": "rate limited"})),
        (6, 0, 40, json.dumps([_coin("d", 4.5)])),
        (7, 1, 2, "[]"),
        (8, 0, 50, json.dumps([_coin("b", 0)])),
    ]
    stored_rows = [("b", 0, "b", "Old b", Decimal("9.0")), ("z", 0, "z", "Old z", Decimal("5.0"))]
    stored = spark.createDataFrame(
        [(T0 + _dt.timedelta(minutes=s), cid, sym, name, price, None, None, None, None, None, None, "coingecko",
          _dt.datetime(2024, 1, 1, tzinfo=_dt.timezone.utc)) for cid, s, sym, name, price in stored_rows],
        rates.FACT_SCHEMA,
    )
    warehouse = rates.MarketWarehouse(f"{scratch}/market-{_dt.datetime.now().timestamp()}")
    rates.seed_facts(spark, stored, warehouse)
    frame = _payload_frame(spark, payloads)
    rates.load_payloads(spark, frame, warehouse)
    got = {(r["coin_id"], r["snapshot_ts"]): r for r in rates.read_facts(spark, warehouse).collect()}

    want, counts = _replay({(cid, s): (sym, name, price) for cid, s, sym, name, price in stored_rows}, payloads)
    got_simple = {}
    for (cid, ts), r in got.items():
        minute = int((ts.replace(tzinfo=None) - T0.replace(tzinfo=None)).total_seconds() // 60)
        got_simple[(cid, minute)] = (r["symbol"], r["name"], r["price"])
    assert got_simple == want
    assert got[("z", T0.replace(tzinfo=None))]["inserted_at"] == _dt.datetime(2024, 1, 1)

    counted = {r["payload_id"]: (r["staged_rows"], r["fact_rows"]) for r in rates.load_counts(frame).collect()}
    assert counted == counts

    # Replaying the same payloads changes nothing.
    before = sorted(rates.read_facts(spark, warehouse).drop("inserted_at").collect())
    rates.load_payloads(spark, frame, warehouse)
    assert sorted(rates.read_facts(spark, warehouse).drop("inserted_at").collect()) == before

    # Neither does loading the later payloads first.
    apart = rates.MarketWarehouse(f"{warehouse.root}-apart")
    rates.seed_facts(spark, stored, apart)
    for part in ("payload_id > 5", "payload_id between 2 and 5", "payload_id = 1"):
        rates.load_payloads(spark, frame.where(part), apart)
    assert sorted(rates.read_facts(spark, apart).drop("inserted_at").collect()) == before
    staged = [sorted(rates.read_staging(spark, w).drop("inserted_at").collect()) for w in (warehouse, apart)]
    assert staged[0] == staged[1]


def test_rate_stats_example(spark):
    as_of = _dt.datetime(2024, 1, 31, tzinfo=_dt.timezone.utc)
    rows = [(_dt.datetime(2024, 1, 29, 23, 59), 999.0), (_dt.datetime(2024, 1, 30, 0, 0), 90.0),
            (_dt.datetime(2024, 1, 30, 12, 0), 100.0), (_dt.datetime(2024, 1, 30, 23, 0), 120.0)]
    facts = spark.createDataFrame(
        [(ts.replace(tzinfo=_dt.timezone.utc), "c1", "c", "C", Decimal(str(p))) for ts, p in rows],
        "snapshot_ts timestamp, coin_id string, symbol string, name string, price decimal(20,8)",
    )
    r = rates.rate_stats(facts, as_of).first()
    assert r["current_price"] == Decimal("120.00000000")
    assert (r["min_price_24h"], r["max_price_24h"]) == (Decimal("90.00000000"), Decimal("120.00000000"))
    assert abs(r["avg_price_24h"] - 103.33333333) < 1e-6
    assert r["deviation_pct_from_avg_24h"] == 16.129
    zero = facts.withColumn("price", F.lit(Decimal("0")).cast("decimal(20,8)"))
    assert rates.rate_stats(zero, as_of).first()["deviation_pct_from_avg_24h"] is None


def test_quantiles_within_rank_tolerance(spark, tiny):
    got = {r["coin_id"]: r for r in rates.run_rate_price_quantiles_24h_approx(spark, tiny).collect()}
    facts = spark.read.parquet(f"{tiny}/rate_facts.parquet")
    window = rates.trailing_window(facts, rates.default_as_of(facts)).select("coin_id", "price").toPandas()
    import math

    for cid, prices in window.groupby("coin_id")["price"]:
        values = sorted(prices)
        n = len(values)
        assert got[cid]["n_snapshots"] == n
        for q, col in ((0.5, "median_price"), (0.95, "p95_price")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[cid][col]]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)
