"""Payload loads against reference SQL that parses the same bodies with DuckDB's JSON reader."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same, duck
from wareflow.plans import countries, rates
from wareflow.streaming import loaders

CASES = [
    (rates.run_market_payload_scan, rates.MARKET_PAYLOAD_SCAN_SQL, ()),
    (rates.run_market_payload_rejects, rates.MARKET_PAYLOAD_REJECTS_SQL, ()),
    (rates.run_stg_rates, rates.STG_RATES_SQL, ("inserted_at",)),
    (rates.run_fct_rates, rates.FCT_RATES_SQL, ("inserted_at",)),
    (rates.run_stg_rates_rejects, rates.STG_RATES_REJECTS_SQL, ()),
    (rates.run_count_loaded, rates.COUNT_LOADED_SQL, ()),
    (rates.run_rate_facts_upsert, rates.RATE_FACTS_UPSERT_SQL, ("inserted_at",)),
    (loaders.run_market_ingest_stream, rates.RATE_FACTS_UPSERT_SQL, ("inserted_at",)),
    (countries.run_countries_flat, countries.COUNTRIES_FLAT_SQL, ()),
    (countries.run_countries_rejects, countries.COUNTRIES_REJECTS_SQL, ()),
    (countries.run_countries_latest, countries.COUNTRIES_LATEST_SQL, ()),
    (countries.run_country_region_population, countries.COUNTRY_REGION_POPULATION_SQL, ()),
    (loaders.run_countries_ingest_stream, countries.COUNTRIES_FLAT_SQL, ()),
    (loaders.run_order_lines_stream_load, loaders.ORDER_LINES_STREAM_LOAD_SQL, ()),
    (loaders.run_sales_by_category_stream, loaders.SALES_BY_CATEGORY_STREAM_SQL, ()),
]


@pytest.mark.parametrize("run,sql,ignore", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_against_reference_sql(spark, request, which, run, sql, ignore):
    tables_dir = request.getfixturevalue(which)
    assert_same(run(spark, tables_dir), duck(tables_dir, sql), ignore=ignore)
