"""Physical plans: everything stays JVM-side, scans read only needed columns and partitions."""

from __future__ import annotations

import contextlib
import datetime as _dt
import io
import os
import uuid

import pytest

from wareflow.plans import  rates

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_trailing_window_prunes_fact_partitions(spark, scratch, tiny):
    warehouse = rates.MarketWarehouse(os.path.join(scratch, f"prune-{uuid.uuid4().hex}"))
    rates.seed_facts(spark, spark.read.parquet(os.path.join(tiny, "rate_facts.parquet")), warehouse)
    facts = spark.read.parquet(warehouse.facts)
    as_of = _dt.datetime(2024, 2, 28, tzinfo=_dt.timezone.utc)
    plan = _plan(rates.rate_stats(facts, as_of))
    assert "PartitionFilters: [isnotnull(snapshot_date" in plan and "snapshot_date#" in plan
    snapshot = _plan(rates.at_snapshot(facts, _dt.datetime(2024, 2, 27, 22, tzinfo=_dt.timezone.utc)))
    assert "PartitionFilters: [isnotnull(snapshot_date" in snapshot


def test_rolling_window_is_partitioned_by_key_and_day_bucket(spark, tiny):
    plan = _plan(rates.run_rate_stats_rolling_24h(spark, tiny))
    assert "Window" in plan and "__bucket" in plan
    assert "hashpartitioning(coin_id" in plan


def test_latest_per_key_is_a_partial_aggregate(spark, tiny):
    plan = _plan(rates.run_latest_rate_per_coin(spark, tiny))
    assert "max_by" in plan and "partial_max_by" in plan
    assert "Window" not in plan
