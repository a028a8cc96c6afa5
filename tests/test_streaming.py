"""Streaming loaders: stop and restart from the checkpoint, replays, and equality with batch."""

from __future__ import annotations

import os
import uuid

import pyarrow.parquet as pq

from tests.oracle import assert_same, duck
from wareflow.plans import countries, rates
from wareflow.streaming import loaders


def _land(table, landing: str, groups: list[list[int]], start: int = 0) -> None:
    """Write row groups of ``table`` as numbered files with increasing modification times."""
    os.makedirs(landing, exist_ok=True)
    for i, rows in enumerate(groups, start=start):
        path = os.path.join(landing, f"part-{i:04d}.parquet")
        pq.write_table(table.take(rows), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _stream(spark, landing, schema, per_trigger):
    return loaders.file_stream(spark, landing, schema, max_files_per_trigger=per_trigger)


def _fresh(scratch: str) -> str:
    return os.path.join(scratch, f"stream-{uuid.uuid4().hex}")


def test_order_lines_restart_and_replay(spark, scratch, odd):
    table = pq.read_table(os.path.join(odd, "order_lines.parquet"))
    n = table.num_rows
    third = n // 3
    # The last file repeats the first rows again: a re-export that must add nothing.
    groups = [list(range(0, third)), list(range(third, 2 * third)), list(range(2 * third, n)) + list(range(0, 50))]
    root = _fresh(scratch)
    landing, path, ckpt = f"{root}/landing", f"{root}/lines", f"{root}/ckpt"
    _land(table, landing, groups[:2])
    loaders.load_order_lines(spark, _stream(spark, landing, loaders.LINE_SCHEMA, 1), path, ckpt)
    _land(table, landing, groups[2:], start=2)
    loaders.load_order_lines(spark, _stream(spark, landing, loaders.LINE_SCHEMA, 1), path, ckpt)
    expected = duck(odd, "SELECT DISTINCT * FROM order_lines")
    assert_same(loaders.read_lines(spark, path), expected)
    # Everything processed: a rerun adds nothing; replaying a batch by hand adds nothing.
    loaders.load_order_lines(spark, _stream(spark, landing, loaders.LINE_SCHEMA, 1), path, ckpt)
    batch = spark.read.parquet(os.path.join(landing, "part-0001.parquet"))
    loaders.append_new_lines(spark, batch, path)
    assert_same(loaders.read_lines(spark, path), expected)


def test_sales_by_category_stream_equals_batch(spark, scratch, odd):
    table = pq.read_table(os.path.join(odd, "order_lines.parquet"))
    n = table.num_rows
    groups = [list(range(0, n // 2)), list(range(n // 2, n)), list(range(0, 100))]
    root = _fresh(scratch)
    landing = f"{root}/landing"
    _land(table, landing, groups[:1])
    menu = spark.read.parquet(os.path.join(odd, "menu_items.parquet"))
    args = (menu, f"{root}/lines", f"{root}/sales", f"{root}/ckpt")
    loaders.stream_sales_by_category(spark, _stream(spark, landing, loaders.LINE_SCHEMA, 1), *args)
    _land(table, landing, groups[1:], start=1)
    loaders.stream_sales_by_category(spark, _stream(spark, landing, loaders.LINE_SCHEMA, 1), *args)
    assert_same(loaders.read_sales(spark, f"{root}/sales"), duck(odd, loaders.SALES_BY_CATEGORY_STREAM_SQL))


def test_countries_stream_appends_each_payload_once(spark, scratch, odd):
    table = pq.read_table(os.path.join(odd, "country_payloads.parquet")).sort_by([("fetched_at", "ascending"),
                                                                                 ("payload_id", "ascending")])
    n = table.num_rows
    root = _fresh(scratch)
    landing = f"{root}/landing"
    _land(table, landing, [[i] for i in range(n // 2)])
    target = loaders.CountryTables(f"{root}/warehouse")
    loaders.ingest_countries(spark, _stream(spark, landing, loaders.COUNTRY_PAYLOAD_SCHEMA, 1), target, f"{root}/ckpt")
    _land(table, landing, [[i] for i in range(n // 2, n)], start=n // 2)
    loaders.ingest_countries(spark, _stream(spark, landing, loaders.COUNTRY_PAYLOAD_SCHEMA, 1), target, f"{root}/ckpt")
    loaders.ingest_countries(spark, _stream(spark, landing, loaders.COUNTRY_PAYLOAD_SCHEMA, 1), target, f"{root}/ckpt")
    batch = countries.flatten_countries(spark.read.parquet(os.path.join(odd, "country_payloads.parquet")))
    assert_same(loaders.read_countries(spark, target), batch.toPandas())
    # A replayed batch rewrites its own partition instead of appending again.
    replayed = spark.read.parquet(os.path.join(landing, "part-0000.parquet"))
    loaders.country_batch(spark, replayed, loaders.load_number(f"{root}/ckpt", 0), target)
    assert_same(loaders.read_countries(spark, target), batch.toPandas())


def test_market_stream_equals_batch_load(spark, scratch, tiny):
    table = pq.read_table(os.path.join(tiny, "market_payloads.parquet")).sort_by([("landed_at", "ascending"),
                                                                                 ("payload_id", "ascending")])
    n = table.num_rows
    root = _fresh(scratch)
    landing = f"{root}/landing"
    _land(table, landing, [[i] for i in range(n // 2)])
    warehouse = rates.MarketWarehouse(f"{root}/warehouse")
    stored = spark.read.parquet(os.path.join(tiny, "rate_facts.parquet"))
    rates.seed_facts(spark, stored, warehouse)
    loaders.ingest_market(spark, _stream(spark, landing, loaders.MARKET_PAYLOAD_SCHEMA, 2), warehouse, f"{root}/ckpt")
    _land(table, landing, [[i] for i in range(n // 2, n)], start=n // 2)
    loaders.ingest_market(spark, _stream(spark, landing, loaders.MARKET_PAYLOAD_SCHEMA, 2), warehouse, f"{root}/ckpt")
    streamed = rates.read_facts(spark, warehouse).drop("inserted_at")
    batch = rates.run_rate_facts_upsert(spark, tiny).drop("inserted_at")
    assert_same(streamed, batch.toPandas())
