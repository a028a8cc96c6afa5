"""Loads keep all rows whatever the table's layout, and failed rebuilds keep the old table."""

from __future__ import annotations

import os
import uuid
from decimal import Decimal

import datetime as _dt
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from wareflow.plans import rates
from wareflow.sources import payloads, tables
from wareflow.streaming import loaders


@pytest.mark.parametrize("run", [loaders.run_countries_ingest_stream, loaders.run_order_lines_stream_load])
def test_streams_read_folders_of_part_files(spark, tiny, scratch, run):
    parts = os.path.join(scratch, uuid.uuid4().hex)
    for name in ("country_payloads", "order_lines"):
        tables.load(spark, tiny, name).repartition(3).write.parquet(tables.table_path(parts, name))
    expected = run(spark, tiny).count()
    assert expected > 0
    assert run(spark, parts).count() == expected


def test_second_countries_stream_keeps_the_first(spark, tiny, scratch):
    root = os.path.join(scratch, uuid.uuid4().hex)
    target = loaders.CountryTables(root)
    found = tables.load(spark, tiny, "country_payloads")
    for half in (0, 1):
        found.where(F.col("payload_id") % 2 == half).write.parquet(f"{root}/landing{half}")
        stream = loaders.file_stream(spark, f"{root}/landing{half}", loaders.COUNTRY_PAYLOAD_SCHEMA)
        loaders.ingest_countries(spark, stream, target, f"{root}/checkpoint{half}")
    assert loaders.read_countries(spark, target).count() == loaders.run_countries_ingest_stream(spark, tiny).count()


def test_failed_rebuild_keeps_the_table(spark, scratch):
    path = os.path.join(scratch, uuid.uuid4().hex)
    tables.materialize(spark.range(5), path)
    with pytest.raises(Exception):
        tables.materialize(spark.range(9).select(F.when(F.col("id") > 7, F.raise_error(F.lit("made up"))).otherwise(F.col("id")).alias("id")), path)
    assert spark.read.parquet(path).count() == 5
    tables.materialize(spark.read.parquet(path).where("id < 3"), path)
    assert spark.read.parquet(path).count() == 3


@pytest.mark.parametrize("failing", [1, 2, 3])
def test_rebuild_that_fails_while_versions_switch_keeps_a_whole_table(spark, scratch, monkeypatch, failing):
    """Each of the three renames fails once, be it for good (the job dies) or just that time."""
    rename, calls = tables._rename, []

    def broken(*args):
        calls.append(args)
        if len(calls) == failing or (dies and len(calls) > failing):
            raise OSError("made up")
        rename(*args)

    for dies in (False, True):
        path = os.path.join(scratch, uuid.uuid4().hex)
        tables.materialize(spark.range(5), path)
        calls.clear()
        monkeypatch.setattr(tables, "_rename", broken)
        with pytest.raises(OSError):
            tables.materialize(spark.range(9), path)
        monkeypatch.setattr(tables, "_rename", rename)
        assert tables.table_exists(spark, path)
        assert spark.read.parquet(path).count() == (9 if failing == 3 else 5)
        tables.materialize(spark.range(7), path)
        assert spark.read.parquet(path).count() == 7


def test_sales_stream_recovers_every_day_after_a_failed_rebuild(spark, odd, scratch, monkeypatch):
    """The second batch fails in the last step of its rebuild and is replayed."""
    root = os.path.join(scratch, uuid.uuid4().hex)
    lines, menu = tables.load(spark, odd, "order_lines"), tables.load(spark, odd, "menu_items")
    first, second = (lines.where(F.coalesce(F.month("created_at") % 2 == k, F.lit(True))) for k in (0, 1))
    result = tables.table_path(root, "sales")
    tables.ensure_table(spark, result, loaders.SALES_SCHEMA)
    loaders.sales_by_category_batch(spark, first, tables.table_path(root, "lines"), result, menu)
    rename = tables._rename

    def broken(spark, path, new_path):
        if path.endswith(tables.SPARE):
            raise OSError("made up")
        rename(spark, path, new_path)

    monkeypatch.setattr(tables, "_rename", broken)
    with pytest.raises(OSError):
        loaders.sales_by_category_batch(spark, second, tables.table_path(root, "lines"), result, menu)
    monkeypatch.setattr(tables, "_rename", rename)
    loaders.sales_by_category_batch(spark, second, tables.table_path(root, "lines"), result, menu)
    assert_same(loaders.read_sales(spark, result), duck(odd, loaders.SALES_BY_CATEGORY_STREAM_SQL))


def test_only_a_whole_json_value_is_accepted(spark):
    bodies = ['[{"id":"a"}]', '[{"id":"a"}] trailing', '[{"id":"a"}][{"id":"b"}]', '[1],[2]', "", None, '{"error":1}', "[", '[]']
    found = payloads.with_elements(spark.createDataFrame([(b,) for b in bodies], "body string"))
    valid = [row[0] for row in found.select(F.col(payloads.DOC).isNotNull()).collect()]
    assert valid == [True, False, False, False, False, False, True, False, True]


def test_repeated_field_names_and_large_bodies(spark):
    """The last of two values counts. A long valid body loads, one beyond the parser's limit raises an
    error, and a long broken one is malformed."""
    rows = spark.range(1)
    twice = payloads.with_elements(rows.select(F.lit('[{"id":"a","id":"b"}]').alias("body")))
    assert twice.select(payloads.text_at(F.col(payloads.ELEMENTS)[0], "$.id")).first()[0] == "b"
    long = F.concat(F.lit("["), F.repeat(F.lit("1,"), F.lit(9_000_000)), F.lit("1]"))
    assert payloads.with_elements(rows.select(long.alias("body"))).select(F.size(payloads.ELEMENTS)).first()[0] == 9_000_001
    broken = rows.select(F.concat(F.repeat(F.lit("["), F.lit(1)), F.repeat(F.lit('"x",'), F.lit(5_000_000))).alias("body"))
    assert payloads.with_elements(broken).where(F.col(payloads.DOC).isNull()).count() == 1
    huge = F.concat(F.lit('["'), F.repeat(F.lit("x"), F.lit(140_000_000)), F.lit('"]'))
    with pytest.raises(Exception, match="too large to parse"):
        payloads.with_elements(rows.select(huge.alias("body"))).select(F.col(payloads.DOC).isNull()).collect()


def test_mean_of_tiny_prices_is_not_cut_off(spark):
    day = _dt.datetime(2024, 1, 1)
    rows = [("c", "c", "C", day + _dt.timedelta(hours=h), Decimal(p)) for h, p in ((1, "1E-8"), (2, "2E-8"), (3, "2E-8"))]
    facts = spark.createDataFrame(rows, "coin_id string, symbol string, name string, snapshot_ts timestamp, price decimal(20,8)")
    row = rates.rate_stats(facts, day + _dt.timedelta(days=1)).first()
    assert row.avg_price_24h == pytest.approx(5e-8 / 3, rel=1e-12)
    assert row.deviation_pct_from_avg_24h == 20.0
    assert rates.rate_stats_daily(facts).first().avg_price == pytest.approx(5e-8 / 3, rel=1e-12)
