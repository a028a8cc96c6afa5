"""Delivery addresses in one spelling, with one surviving id for each place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wareflow import session
from wareflow.sources import tables

FIELDS = ["delivery_address1", "delivery_address2", "delivery_city", "delivery_zipcode"]

# A place is known by these; the second address line may be missing.
NEEDED = ["delivery_address1", "delivery_city", "delivery_zipcode"]

ZIP_DIGITS = 5


def clean_line(text: Column) -> Column:
    """Text in upper case without blanks at its ends or repeated ones inside; null if nothing is left."""
    return F.nullif(F.upper(F.regexp_replace(F.trim(text), " +", " ")), F.lit(""))


def clean_zipcode(text: Column) -> Column:
    """A cleaned zip code without blanks, and with the leading zeros that a short number has lost."""
    code = F.replace(clean_line(text), F.lit(" "))
    return F.when(code.rlike(r"\A[0-9]+\z") & (F.length(code) < ZIP_DIGITS), F.lpad(code, ZIP_DIGITS, "0")).otherwise(code)


def clean_addresses(addresses: DataFrame) -> DataFrame:
    """The ``addresses`` with cleaned fields and ``master_id``, the smallest id of the same place.

    An address without first line, city or zip code is its own master and nobody else's. The smallest
    ids are found before any row moves and joined back to the rows. Where one place holds very many
    rows, adaptive execution splits its part of the join over several tasks.
    """
    cleaned = addresses.select("add_id", *[(clean_zipcode if c == "delivery_zipcode" else clean_line)(F.col(c)).alias(c) for c in FIELDS])
    known = cleaned.where(" and ".join(f"{c} is not null" for c in NEEDED))
    places = known.groupBy(*[F.col(c).alias(f"place_{c}") for c in FIELDS]).agg(F.min("add_id").alias("master_id"))
    same = [F.col(c) == F.col(f"place_{c}") for c in NEEDED] + [F.col("delivery_address2").eqNullSafe(F.col("place_delivery_address2"))]
    return cleaned.join(places, same, "left").select("add_id", F.coalesce("master_id", "add_id").alias("master_id"), *FIELDS)


def run_addresses_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned addresses and their surviving ids, to count orders per city and place."""
    session.configure(spark)
    return clean_addresses(tables.load(spark, tables_dir, "addresses"))


# Reference SQL (DuckDB).


def _line_sql(field: str) -> str:
    return f"nullif(upper(regexp_replace(trim({field}), ' +', ' ', 'g')), '')"


ADDRESSES_CLEAN_SQL = f"""
WITH lines AS (
  SELECT add_id, {", ".join(f"{_line_sql(c)} AS {c}" for c in FIELDS[:3])}, replace({_line_sql("delivery_zipcode")}, ' ', '') AS zip
  FROM addresses),
c AS (SELECT * EXCLUDE (zip), CASE WHEN regexp_full_match(zip, '[0-9]{{1,4}}') THEN lpad(zip, 5, '0') ELSE zip END AS delivery_zipcode FROM lines)
SELECT add_id, CASE WHEN delivery_address1 IS NULL OR delivery_city IS NULL OR delivery_zipcode IS NULL THEN add_id
                    ELSE min(add_id) OVER (PARTITION BY {", ".join(FIELDS)}) END AS master_id, {", ".join(FIELDS)}
FROM c
"""
