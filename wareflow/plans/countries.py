"""Countries: landed country responses -> flat, append-only countries table.

A response is accepted when its body is a JSON array whose every element has a string
``name.common``; otherwise it is refused whole (``not_array`` or ``missing_name``). Accepted
responses are appended without deduplication, so a response stored twice gives its rows
twice. ``latest_countries`` keeps one current record per ``cca3`` instead, and
``countries_history`` every version of it with the time in which it was valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from wareflow import session
from wareflow.operators import upsert as upserts
from wareflow.operators.windows import latest_per_key
from wareflow.sources import payloads as pl
from wareflow.sources import tables

COUNTRY_SCHEMA = StructType(
    [
        StructField("name", StringType()),
        StructField("cca2", StringType()),
        StructField("cca3", StringType()),
        StructField("region", StringType()),
        StructField("subregion", StringType()),
        StructField("population", LongType()),
    ]
)

LATEST_SCHEMA = StructType(
    [
        StructField("cca3", StringType()),
        StructField("name", StringType()),
        StructField("cca2", StringType()),
        StructField("region", StringType()),
        StructField("subregion", StringType()),
        StructField("population", LongType()),
        StructField("fetched_at", TimestampType()),
    ]
)

STATE_COLUMNS = ["name", "cca2", "region", "subregion", "population"]


def parse_country_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads with parsed elements and ``reason`` (null when accepted)."""
    parsed = pl.with_elements(payloads)
    missing_name = F.exists(
        F.col(pl.ELEMENTS),
        lambda e: ~F.coalesce(pl.is_string(F.try_variant_get(e, "$.name.common", "variant")), F.lit(False)),
    )
    reason = F.when(F.col(pl.ELEMENTS).isNull(), F.lit("not_array")).when(missing_name, F.lit("missing_name"))
    return parsed.withColumn("reason", reason)


def country_rejects(payloads: DataFrame) -> DataFrame:
    """Refused responses: ``payload_id, fetched_at, reason``."""
    return (
        parse_country_payloads(payloads.select("payload_id", "fetched_at", "body"))
        .where(F.col("reason").isNotNull())
        .select("payload_id", "fetched_at", "reason")
    )


def flatten_countries(payloads: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of every accepted response (``keep`` columns and ``pos`` first)."""
    keep = keep or []
    parsed = parse_country_payloads(payloads.select("payload_id", "fetched_at", "body")).where(
        F.col("reason").isNull()
    )
    elements = pl.explode_elements(parsed, ["payload_id", "fetched_at"])
    e = F.col("element")
    return elements.select(
        *keep,
        *(["pos"] if keep else []),
        pl.text_at(e, "$.name.common").alias("name"),
        pl.text_at(e, "$.cca2").alias("cca2"),
        pl.text_at(e, "$.cca3").alias("cca3"),
        pl.text_at(e, "$.region").alias("region"),
        pl.text_at(e, "$.subregion").alias("subregion"),
        F.try_variant_get(e, "$.population", "bigint").alias("population"),
    )


def latest_countries(payloads: DataFrame) -> DataFrame:
    """One record per ``cca3``: the whole record from the latest response containing it."""
    flat = flatten_countries(payloads, keep=["payload_id", "fetched_at"]).where(F.col("cca3").isNotNull())
    newest = latest_per_key(flat, ["cca3"], [F.col("fetched_at"), F.col("payload_id"), F.col("pos")])
    return newest.select(*LATEST_SCHEMA.fieldNames())


def _changes(versions: DataFrame, within: list[str]) -> DataFrame:
    """The versions that differ from the one before them in their group, and each group's first."""
    in_order = Window.partitionBy(*within).orderBy("fetched_at")
    before = F.lag("state").over(in_order)
    return versions.withColumn("before", before).where(~F.col("state").eqNullSafe(F.col("before"))).drop("before")


def countries_history(payloads: DataFrame) -> DataFrame:
    """Every period of equal values per ``cca3``: the values, ``valid_from`` and ``valid_to``.

    A code has one version per fetch time, from the last payload and element that hold it. A value that
    returns later starts a new period; the last period is open and holds the current record. Unchanged
    versions are dropped within each month first, so that only changes and one version a month meet in
    the window over a country's whole history.
    """
    flat = flatten_countries(payloads, keep=["payload_id", "fetched_at"]).where("cca3 is not null and fetched_at is not null")
    newest = latest_per_key(flat, ["cca3", "fetched_at"], ["payload_id", "pos"])
    versions = newest.select("cca3", "fetched_at", F.date_trunc("month", "fetched_at").alias("month"), F.struct(*STATE_COLUMNS).alias("state"))
    periods = _changes(_changes(versions, ["cca3", "month"]), ["cca3"])
    ends = F.lead("fetched_at").over(Window.partitionBy("cca3").orderBy("fetched_at"))
    return periods.select("cca3", "state.*", F.col("fetched_at").alias("valid_from"), ends.alias("valid_to"))


def region_population(latest: DataFrame) -> DataFrame:
    """Per region and subregion of the current country records: countries, total population
    (nulls skipped) and countries without a population."""
    return latest.groupBy("region", "subregion").agg(
        F.count(F.lit(1)).cast("bigint").alias("countries"),
        F.sum("population").cast("bigint").alias("population"),
        F.count_if(F.col("population").isNull()).cast("bigint").alias("countries_without_population"),
    )


def append_countries(spark: SparkSession, payloads: DataFrame, path: str) -> None:
    """Append the rows of the accepted responses to the countries table (created if absent)."""
    tables.ensure_table(spark, path, COUNTRY_SCHEMA)
    tables.append(flatten_countries(payloads), path)


def upsert_latest(spark: SparkSession, payloads: DataFrame, path: str) -> None:
    """Upsert the latest record per ``cca3`` into the table at ``path``; never deletes.

    A stored record that was fetched later stays.
    """
    updates = latest_countries(payloads)
    upserts.upsert_whole_table(
        spark, path, LATEST_SCHEMA, updates, ["cca3"], [c for c in LATEST_SCHEMA.fieldNames() if c not in ("cca3", "fetched_at")],
        version=["fetched_at"],
    )


def _payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    return tables.load(spark, tables_dir, "country_payloads")


def run_countries_flat(spark, tables_dir):
    """Append every accepted response to a fresh countries table and return it."""
    path = tables.table_path(session.new_run_dir(spark, "countries"), "countries")
    append_countries(spark, _payloads(spark, tables_dir), path)
    return spark.read.schema(COUNTRY_SCHEMA).parquet(path)


def run_countries_rejects(spark, tables_dir):
    return country_rejects(_payloads(spark, tables_dir))


def run_country_region_population(spark, tables_dir):
    return region_population(latest_countries(_payloads(spark, tables_dir)))


def run_countries_latest(spark, tables_dir):
    """Upsert the accepted responses into a fresh per-country table and return it."""
    path = tables.table_path(session.new_run_dir(spark, "countries_latest"), "countries_latest")
    upsert_latest(spark, _payloads(spark, tables_dir), path)
    return spark.read.schema(LATEST_SCHEMA).parquet(path)


def run_countries_history(spark, tables_dir):
    """Write the history of all country records as a table and return it."""
    path = tables.table_path(session.new_run_dir(spark, "countries_history"), "countries_history")
    tables.materialize(countries_history(_payloads(spark, tables_dir)), path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB), using DuckDB's own JSON reader.

_COUNTRY_CTE = """
p AS (SELECT payload_id, fetched_at, body, CASE WHEN json_valid(body) THEN json_type(body) END AS jt
      FROM country_payloads),
el AS (SELECT payload_id, unnest(from_json(body, '["json"]')) AS e, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS pos
       FROM p WHERE jt = 'ARRAY'),
bad AS (SELECT DISTINCT payload_id FROM el WHERE coalesce(json_type(e, '$.name.common'), 'NULL') <> 'VARCHAR'),
judged AS (SELECT p.*, CASE WHEN jt IS DISTINCT FROM 'ARRAY' THEN 'not_array'
                            WHEN payload_id IN (SELECT payload_id FROM bad) THEN 'missing_name' END AS reason
           FROM p),
flat AS (
  SELECT j.payload_id, j.fetched_at, el.pos,
         json_extract_string(e, '$.name.common') AS name, json_extract_string(e, '$.cca2') AS cca2,
         json_extract_string(e, '$.cca3') AS cca3, json_extract_string(e, '$.region') AS region,
         json_extract_string(e, '$.subregion') AS subregion,
         TRY_CAST(json_extract_string(e, '$.population') AS BIGINT) AS population
  FROM el JOIN judged j ON el.payload_id = j.payload_id WHERE j.reason IS NULL)
"""

COUNTRIES_FLAT_SQL = f"WITH {_COUNTRY_CTE} SELECT name, cca2, cca3, region, subregion, population FROM flat"

COUNTRIES_REJECTS_SQL = f"WITH {_COUNTRY_CTE} SELECT payload_id, fetched_at, reason FROM judged WHERE reason IS NOT NULL"

COUNTRIES_LATEST_SQL = f"""WITH {_COUNTRY_CTE}
SELECT cca3, name, cca2, region, subregion, population, fetched_at FROM flat WHERE cca3 IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cca3 ORDER BY fetched_at DESC, payload_id DESC, pos DESC) = 1"""

COUNTRIES_HISTORY_SQL = f"""WITH {_COUNTRY_CTE},
versions AS (
  SELECT cca3, fetched_at, (name, cca2, region, subregion, population) AS state, name, cca2, region, subregion, population
  FROM flat WHERE cca3 IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cca3, fetched_at ORDER BY payload_id DESC, pos DESC) = 1),
starts AS (
  SELECT *, lag(state) OVER (PARTITION BY cca3 ORDER BY fetched_at) IS DISTINCT FROM state
            OR row_number() OVER (PARTITION BY cca3 ORDER BY fetched_at) = 1 AS starts
  FROM versions)
SELECT cca3, name, cca2, region, subregion, population, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY cca3 ORDER BY fetched_at) AS valid_to
FROM starts WHERE starts"""

COUNTRY_REGION_POPULATION_SQL = f"""WITH {_COUNTRY_CTE},
latest AS (
  SELECT cca3, region, subregion, population FROM flat WHERE cca3 IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cca3 ORDER BY fetched_at DESC, payload_id DESC, pos DESC) = 1)
SELECT region, subregion, CAST(count(*) AS BIGINT) AS countries, CAST(sum(population) AS BIGINT) AS population,
       CAST(count_if(population IS NULL) AS BIGINT) AS countries_without_population
FROM latest GROUP BY 1, 2"""
