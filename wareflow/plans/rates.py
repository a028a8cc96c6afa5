"""Market rates: landed coin-market responses -> staging -> typed facts -> price statistics.

Load semantics. Every landed response (payload) is one load run, applied in landing order
(``landed_at``, then ``payload_id``):

1. A payload whose body is not valid JSON, not a JSON array, or holds an element without an
   id (or an element that is not an object) is refused whole and quarantined.
2. Its elements are staged by key ``(coin_id, snapshot_ts)``; within a payload the last
   occurrence of a coin wins, and a later payload replaces ``symbol``, ``name`` and ``raw``.
3. The staged rows of that snapshot are re-derived into facts (parse measures, clean, filter)
   and the valid ones are upserted into the fact table, which is never deleted from.

Runs compose, so a batch of payloads is processed set-wise: per key, the newest version
wins in staging, and the fact is derived from the newest *valid* version (an invalid newer
version leaves the previous fact in place). ``count_loaded`` reproduces the per-run counts
with window functions instead of replaying runs one by one.

Tables are partitioned by ``snapshot_date`` so an upsert reads and rewrites only the dates
its payloads touch.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from wareflow import session
from wareflow.functions.numeric import is_finite_positive, numeric_text, pct_deviation
from wareflow.functions.text import clean_text, non_empty
from wareflow.functions.time import as_date, hours_before
from wareflow.operators import upsert as upserts
from wareflow.operators.windows import latest_per_key, top_n, trailing_range_stats
from wareflow.sources import payloads as pl
from wareflow.sources import tables

# Value of ``source`` on every fact: the market-data provider the payloads come from.
MARKET_SOURCE = "coingecko"

KEYS = ["coin_id", "snapshot_ts"]

# Fact measure -> (payload field, decimal precision, decimal scale).
MEASURES = {
    "price": ("current_price", 20, 8),
    "market_cap": ("market_cap", 28, 2),
    "total_volume": ("total_volume", 28, 2),
    "high_24h": ("high_24h", 20, 8),
    "low_24h": ("low_24h", 20, 8),
    "price_change_24h": ("price_change_24h", 20, 8),
    "price_change_pct_24h": ("price_change_percentage_24h", 10, 4),
}

STAGING_SCHEMA = StructType(
    [
        StructField("snapshot_ts", TimestampType()),
        StructField("coin_id", StringType()),
        StructField("symbol", StringType()),
        StructField("name", StringType()),
        StructField("raw", StringType()),
        StructField("inserted_at", TimestampType()),
    ]
)

FACT_SCHEMA = StructType(
    [
        StructField("snapshot_ts", TimestampType()),
        StructField("coin_id", StringType()),
        StructField("symbol", StringType()),
        StructField("name", StringType()),
        *[StructField(m, DecimalType(p, s)) for m, (_, p, s) in MEASURES.items()],
        StructField("source", StringType()),
        StructField("inserted_at", TimestampType()),
    ]
)

QUARANTINE_SCHEMA = StructType(
    [
        StructField("payload_id", LongType()),
        StructField("snapshot_ts", TimestampType()),
        StructField("landed_at", TimestampType()),
        StructField("reason", StringType()),
    ]
)

PARTITION = "snapshot_date"

# Stored with each loaded row: the payload it comes from, in landing order.
VERSION = ["landed_at", "payload_id"]


def _with_partition(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField(PARTITION, DateType())])


def _with_version(schema: StructType) -> StructType:
    return _with_partition(
        StructType([*schema.fields, StructField("landed_at", TimestampType()), StructField("payload_id", LongType())])
    )


# ---------------------------------------------------------------------------------------
# Payloads


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads with the parsed body and a ``reason`` for refusing it (null when accepted).

    ``malformed``: not valid JSON; ``not_array``: valid JSON but not an array; ``null_id``:
    an element whose ``id`` is missing or JSON null, or an element that is not an object.
    """
    parsed = pl.with_elements(payloads)
    # An element that is not an object has no ``$.id`` either, so one path lookup per
    # element covers both refusals (no need to walk the element to find its type).
    bad_element = F.exists(F.col(pl.ELEMENTS), lambda e: pl.text_at(e, "$.id").isNull())
    reason = (
        F.when(F.col(pl.DOC).isNull(), F.lit("malformed"))
        .when(F.col(pl.ELEMENTS).isNull(), F.lit("not_array"))
        .when(bad_element, F.lit("null_id"))
    )
    return parsed.withColumn("reason", reason)


def payload_rejects(payloads: DataFrame) -> DataFrame:
    """Payloads a load refuses whole: ``payload_id, snapshot_ts, landed_at, reason``."""
    return (
        parse_payloads(payloads.select("payload_id", "snapshot_ts", "landed_at", "body"))
        .where(F.col("reason").isNotNull())
        .select("payload_id", "snapshot_ts", "landed_at", "reason")
    )


def scan_payloads(payloads: DataFrame) -> DataFrame:
    """One row per element of every body that is a JSON array, with its JSON text."""
    parsed = pl.with_elements(payloads.select("payload_id", "snapshot_ts", "body"))
    return pl.explode_elements(parsed, ["payload_id", "snapshot_ts"]).select(
        "payload_id", F.col("pos").cast("int").alias("pos"), "snapshot_ts", pl.as_json(F.col("element")).alias("raw")
    )


def flatten_payloads(payloads: DataFrame) -> DataFrame:
    """Parse every payload once: refused payloads keep one row with their ``reason``;
    accepted payloads give one row per element (``pos``, id, symbol, name, JSON text), or one
    row with null ``pos`` when the array is empty. All columns are plain strings and numbers,
    so the result can be cached and reused by every step of a load.
    """
    parsed = parse_payloads(payloads.select("payload_id", "snapshot_ts", "landed_at", "body"))
    accepted_elements = F.when(F.col("reason").isNull(), F.col(pl.ELEMENTS))
    exploded = parsed.select(
        "payload_id", "snapshot_ts", "landed_at", "reason",
        F.posexplode_outer(accepted_elements).alias("pos", "element"),
    )
    e = F.col("element")
    return exploded.select(
        "payload_id",
        "snapshot_ts",
        "landed_at",
        "reason",
        "pos",
        pl.text_at(e, "$.id").alias("coin_id"),
        pl.text_at(e, "$.symbol").alias("symbol"),
        pl.text_at(e, "$.name").alias("name"),
        pl.as_json(e).alias("raw"),
        *[pl.text_at(e, f"$.{field}").alias(f"__text_{m}") for m, (field, _, _) in MEASURES.items()],
    )


def versions_of(flat: DataFrame) -> DataFrame:
    """Coin versions of a flattened load: the last occurrence of each id per payload."""
    elements = flat.where(F.col("reason").isNull() & F.col("pos").isNotNull()).drop("reason")
    return latest_per_key(elements, ["payload_id", "coin_id"], ["pos"]).drop("pos")


def rejects_of(flat: DataFrame) -> DataFrame:
    """Refused payloads of a flattened load (one row each)."""
    return flat.where(F.col("reason").isNotNull()).select("payload_id", "snapshot_ts", "landed_at", "reason")


def coin_versions(payloads: DataFrame) -> DataFrame:
    """Coin versions of the accepted payloads: the last occurrence of each id per payload.

    Columns: ``payload_id, snapshot_ts, landed_at, coin_id, symbol, name, raw``.
    """
    return versions_of(flatten_payloads(payloads))


def newest_measures(payloads: DataFrame) -> DataFrame:
    """The newest version of each key in landing order, with the texts of its measures in place of ``raw``."""
    return latest_per_key(versions_of(flatten_payloads(payloads).drop("raw")), KEYS, _landing_order())


def _landing_order() -> list[Column]:
    return [F.col("landed_at"), F.col("payload_id")]


# ---------------------------------------------------------------------------------------
# Facts


def derive_facts(staged: DataFrame) -> DataFrame:
    """Staged rows with typed fact columns and ``reason``, the first rule a row fails.

    Measures are JSON numbers or numeric text; anything else is null. Rules in order:
    ``price`` (missing, not finite, or not above zero before rounding), ``coin_id`` (empty),
    ``symbol`` (null or empty), ``name`` (null or empty; a blank passes). Decimals are cast
    only on rows that pass, so an overflowing value fails the job only for a real fact.
    """
    if all(f"__text_{m}" in staged.columns for m in MEASURES):
        # Measure texts read while the payload was parsed: no second parse of ``raw``.
        found = {m: F.col(f"__text_{m}") for m in MEASURES}
    else:
        doc = F.parse_json(F.col("raw"))
        found = {m: pl.text_at(doc, f"$.{field}") for m, (field, _, _) in MEASURES.items()}
    texts = {m: numeric_text(text) for m, text in found.items()}
    price_ok = is_finite_positive(texts["price"].try_cast("double"))
    reason = (
        F.when(~price_ok, F.lit("price"))
        .when(~non_empty(F.col("coin_id")), F.lit("coin_id"))
        .when(~non_empty(F.col("symbol")), F.lit("symbol"))
        .when(~non_empty(F.col("name")), F.lit("name"))
    )
    return staged.select("*", *[t.alias(f"__{m}") for m, t in texts.items()], reason.alias("reason"))


def typed_facts(derived: DataFrame, inserted_at: Column | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """The valid rows of ``derive_facts`` in the fact schema, followed by the columns to ``keep``."""
    inserted_at = F.current_timestamp() if inserted_at is None else inserted_at
    return derived.where(F.col("reason").isNull()).select(
        "snapshot_ts",
        "coin_id",
        clean_text(F.col("symbol"), lower=True).alias("symbol"),
        clean_text(F.col("name")).alias("name"),
        *[F.col(f"__{m}").cast(DecimalType(p, s)).alias(m) for m, (_, p, s) in MEASURES.items()],
        F.lit(MARKET_SOURCE).alias("source"),
        inserted_at.alias("inserted_at"),
        *keep,
    )


def stage(versions: DataFrame, inserted_at: Column | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Staging rows, followed by the columns to ``keep``: the newest version of each key in landing order."""
    inserted_at = F.current_timestamp() if inserted_at is None else inserted_at
    newest = latest_per_key(
        versions.select("payload_id", "landed_at", *KEYS, "symbol", "name", "raw"), KEYS, _landing_order()
    )
    return newest.select("snapshot_ts", "coin_id", "symbol", "name", "raw", inserted_at.alias("inserted_at"), *keep)


def rate_facts(staged: DataFrame) -> DataFrame:
    """Typed, cleaned facts of the staged rows that pass every rule."""
    return typed_facts(derive_facts(staged))


def staged_rejects(staged: DataFrame) -> DataFrame:
    """Staged rows that yield no fact, with the first failed rule."""
    return (
        derive_facts(staged)
        .where(F.col("reason").isNotNull())
        .select("coin_id", "snapshot_ts", "symbol", "name", "reason")
    )


def newest_valid_facts(versions: DataFrame) -> DataFrame:
    """Per key, the fact derived from its newest valid version (landing order), and that version."""
    derived = derive_facts(versions).where(F.col("reason").isNull())
    newest = latest_per_key(
        derived.drop("reason"), KEYS, _landing_order()
    ).withColumn("reason", F.lit(None).cast("string"))
    return typed_facts(newest, keep=VERSION)


def load_counts(payloads: DataFrame) -> DataFrame:
    """Per accepted payload: coins staged and facts the run would write.

    ``fact_rows`` after run *p* counts the staged keys of p's snapshot that pass the fact
    rules. A key's validity only changes when a payload restages it, so each version
    contributes ``valid - previous valid`` of its key, and a running sum of these changes
    over the payloads of the snapshot (in landing order) gives the count after every run.
    """
    flat = flatten_payloads(payloads).drop("raw")
    accepted = flat.where(F.col("reason").isNull()).groupBy("payload_id").agg(
        F.first("snapshot_ts").alias("snapshot_ts"), F.first("landed_at").alias("landed_at")
    )
    judged = derive_facts(versions_of(flat)).select(
        "payload_id", "landed_at", *KEYS, F.when(F.col("reason").isNull(), 1).otherwise(0).alias("valid")
    )
    per_key = Window.partitionBy(*KEYS).orderBy(*_landing_order())
    changes = judged.withColumn(
        "change", F.col("valid") - F.coalesce(F.lag("valid").over(per_key), F.lit(0))
    ).groupBy("payload_id").agg(
        F.count(F.lit(1)).alias("staged_rows"), F.sum("change").alias("change")
    )
    per_snapshot = (
        Window.partitionBy("snapshot_ts")
        .orderBy(*_landing_order())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        accepted.join(changes, "payload_id", "left")
        .select(
            "payload_id",
            "snapshot_ts",
            "landed_at",
            F.coalesce(F.col("staged_rows"), F.lit(0)).cast("bigint").alias("staged_rows"),
            F.coalesce(F.col("change"), F.lit(0)).alias("change"),
        )
        .withColumn("fact_rows", F.sum("change").over(per_snapshot).cast("bigint"))
        .select("payload_id", "snapshot_ts", "staged_rows", "fact_rows")
    )


# ---------------------------------------------------------------------------------------
# The load job


class MarketWarehouse:
    """Paths of the market-rate tables under one warehouse folder."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.staging = tables.table_path(self.root, "stg_currency_rates")
        self.facts = tables.table_path(self.root, "fct_currency_rates")
        self.quarantine = tables.table_path(self.root, "market_payload_quarantine")


def seed_facts(spark: SparkSession, stored: DataFrame, warehouse: MarketWarehouse) -> None:
    """Write ``stored`` facts as the warehouse fact table, partitioned by snapshot date."""
    rows = tables.conform(stored, FACT_SCHEMA).withColumn(PARTITION, as_date(F.col("snapshot_ts")))
    tables.materialize(rows, warehouse.facts, partition_by=[PARTITION])


def load_payloads(spark: SparkSession, payloads: DataFrame, warehouse: MarketWarehouse) -> None:
    """Load landed payloads into staging and facts (see the module notes).

    Refused payloads go to the quarantine table (keyed by ``payload_id``, so a replay does
    not repeat them). Staging is written before facts. Replaying the same payloads changes
    nothing: every write is a keyed upsert. Payloads may be loaded in any order and split over any
    loads: a stored row from a later landing stays.
    """
    session.configure(spark)
    run_ts = F.current_timestamp()
    payloads = payloads.select("payload_id", "snapshot_ts", "landed_at", "body")

    flat = flatten_payloads(payloads).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejects = rejects_of(flat).withColumn(PARTITION, as_date(F.col("landed_at")))
        upserts.upsert_table(
            spark, warehouse.quarantine, _with_partition(QUARANTINE_SCHEMA), rejects,
            ["payload_id"], ["snapshot_ts", "landed_at", "reason"], PARTITION,
        )
        versions = versions_of(flat)
        staged = stage(versions, run_ts, VERSION).withColumn(PARTITION, as_date(F.col("snapshot_ts")))
        upserts.upsert_table(
            spark, warehouse.staging, _with_version(STAGING_SCHEMA), staged,
            KEYS, ["symbol", "name", "raw"], PARTITION, version=VERSION,
        )
        facts = newest_valid_facts(versions).withColumn(PARTITION, as_date(F.col("snapshot_ts")))
        upserts.upsert_table(
            spark, warehouse.facts, _with_version(FACT_SCHEMA), facts,
            KEYS, ["symbol", "name", *MEASURES], PARTITION, version=VERSION,
        )
    finally:
        flat.unpersist()


def read_facts(spark: SparkSession, warehouse: MarketWarehouse) -> DataFrame:
    """The fact table in its declared column order."""
    return spark.read.schema(_with_partition(FACT_SCHEMA)).parquet(warehouse.facts).select(*FACT_SCHEMA.fieldNames())


def read_staging(spark: SparkSession, warehouse: MarketWarehouse) -> DataFrame:
    """The staging table in its declared column order."""
    return spark.read.schema(_with_partition(STAGING_SCHEMA)).parquet(warehouse.staging).select(
        *STAGING_SCHEMA.fieldNames()
    )


def write_staging(payloads: DataFrame, warehouse: MarketWarehouse) -> None:
    """Write the staging table of all accepted ``payloads``, with the landing each row comes from.

    A coin without a snapshot time fails the write, which leaves the former table in place.
    """
    day = F.coalesce(as_date(F.col("snapshot_ts")), F.raise_error(F.lit("staging: a row has no snapshot_ts")).cast("date"))
    staged = stage(coin_versions(payloads), keep=VERSION).withColumn(PARTITION, day)
    tables.materialize(staged, warehouse.staging, partition_by=[PARTITION])


def latest_snapshot(staged: DataFrame, facts: DataFrame) -> _dt.datetime | None:
    """The latest minute that is both staged and stored, or else the latest staged one."""
    minutes = staged.select("snapshot_ts").distinct().join(facts.select("snapshot_ts", F.lit(1).alias("stored")).distinct(), "snapshot_ts", "left")
    found = minutes.agg(F.unix_micros(F.max_by("snapshot_ts", F.struct("stored", "snapshot_ts")))).first()[0]
    return None if found is None else _dt.datetime.fromtimestamp(0, _dt.timezone.utc) + _dt.timedelta(microseconds=found)


def reload_snapshot(spark: SparkSession, warehouse: MarketWarehouse, snapshot_ts: _dt.datetime | None = None) -> DataFrame:
    """Derive the facts of one minute again from its staged rows, upsert them, and return that minute's facts.

    Only the partition of the minute's date is read and written. Stored coins that are not staged, or
    whose staged row breaks a rule, stay as they are. ``snapshot_ts`` defaults to ``latest_snapshot``.
    """
    staged = spark.read.schema(_with_version(STAGING_SCHEMA)).parquet(warehouse.staging)
    stored = spark.read.schema(_with_partition(FACT_SCHEMA)).parquet(warehouse.facts)
    if snapshot_ts is None:
        snapshot_ts = latest_snapshot(staged, stored)
        if snapshot_ts is None:
            raise ValueError("nothing is staged, so no snapshot can be reloaded")
    facts = typed_facts(derive_facts(at_snapshot(staged, snapshot_ts)), keep=[*VERSION, PARTITION])
    upserts.upsert_table(
        spark, warehouse.facts, _with_version(FACT_SCHEMA), facts, KEYS, ["symbol", "name", *MEASURES], PARTITION, version=VERSION
    )
    stored = spark.read.schema(_with_partition(FACT_SCHEMA)).parquet(warehouse.facts)
    return at_snapshot(stored, snapshot_ts).select(*FACT_SCHEMA.fieldNames())


# ---------------------------------------------------------------------------------------
# Statistics over stored facts


def default_as_of(facts: DataFrame) -> _dt.datetime:
    """The end of the UTC day of the newest snapshot: a reproducible report time."""
    newest = facts.agg(F.max("snapshot_ts")).first()[0]
    if newest is None:
        raise ValueError("no facts to report on")
    day = newest.astimezone(_dt.timezone.utc).date() if newest.tzinfo else newest.date()
    return _dt.datetime.combine(day + _dt.timedelta(days=1), _dt.time(), tzinfo=_dt.timezone.utc)


def at_snapshot(facts: DataFrame, ts: _dt.datetime) -> DataFrame:
    """Rows of one snapshot; the date filter also prunes the ``snapshot_date`` partitions."""
    cond = F.col("snapshot_ts") == F.lit(ts).cast("timestamp")
    if PARTITION in facts.columns:
        cond = cond & (F.col(PARTITION) == F.to_date(F.lit(ts).cast("timestamp")))
    return facts.where(cond)


def trailing_window(facts: DataFrame, as_of: _dt.datetime, hours: int = 24) -> DataFrame:
    """Facts with ``snapshot_ts >= as_of - hours``; no upper bound (later rows count).

    On the partitioned fact table the same bound on ``snapshot_date`` prunes partitions.
    """
    start = hours_before(F.lit(as_of).cast("timestamp"), hours)
    cond = F.col("snapshot_ts") >= start
    if PARTITION in facts.columns:
        cond = cond & (F.col(PARTITION) >= F.to_date(start))
    return facts.where(cond)


def mean_price() -> Column:
    """Mean of ``price`` in double precision; a decimal mean would cut off most of a tiny price."""
    return F.try_divide(F.sum("price").cast("double"), F.count("price"))


def rate_stats(facts: DataFrame, as_of: _dt.datetime, hours: int = 24) -> DataFrame:
    """Per coin: newest price in the window, and the window's mean, min, max and deviation.

    One aggregate (``max_by`` picks the newest row) instead of windows plus a distinct: it
    combines map-side, so a coin present in every snapshot does not land whole in one task.
    """
    window = trailing_window(facts, as_of, hours)
    per_coin = window.groupBy("coin_id").agg(
        F.max_by(F.struct("snapshot_ts", "price", "symbol", "name"), F.col("snapshot_ts")).alias("cur"),
        mean_price().alias("avg_exact"),
        F.min("price").alias("min_price_24h"),
        F.max("price").alias("max_price_24h"),
    )
    return per_coin.select(
        "coin_id",
        F.col("cur.symbol").alias("symbol"),
        F.col("cur.name").alias("name"),
        F.col("cur.snapshot_ts").alias("current_ts"),
        F.col("cur.price").alias("current_price"),
        F.col("avg_exact").alias("avg_price_24h"),
        "min_price_24h",
        "max_price_24h",
        pct_deviation(F.col("cur.price"), F.col("avg_exact")).alias("deviation_pct_from_avg_24h"),
    )


def latest_rate_per_coin(facts: DataFrame) -> DataFrame:
    """The newest stored fact of every coin."""
    cols = ["snapshot_ts", "symbol", "name", "price", "market_cap", "total_volume", "price_change_pct_24h"]
    return latest_per_key(facts.select("coin_id", *cols), ["coin_id"], ["snapshot_ts"]).select("coin_id", *cols)


def top_coins_by_market_cap(facts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest coins by market cap in every snapshot (nulls last, ties by id)."""
    ranked = top_n(
        facts.select("snapshot_ts", "coin_id", "symbol", "market_cap"),
        n,
        [F.col("market_cap").desc_nulls_last(), F.col("coin_id").asc()],
        per=["snapshot_ts"],
    )
    return ranked.select("snapshot_ts", F.col("rank").cast("int").alias("rank"), "coin_id", "symbol", "market_cap")


def rate_stats_rolling(facts: DataFrame, hours: int = 24) -> DataFrame:
    """For every fact, its coin's count, mean, min and max price over the trailing window."""
    out = trailing_range_stats(
        facts.select("coin_id", "snapshot_ts", "price"),
        ["coin_id"],
        "snapshot_ts",
        hours * 3600,
        {
            "n_snapshots": F.count(F.lit(1)),
            "price_sum": F.sum("price"),
            "n_prices": F.count("price"),
            "min_price_24h": F.min("price"),
            "max_price_24h": F.max("price"),
        },
    )
    return out.select(
        "coin_id",
        "snapshot_ts",
        "price",
        F.col("n_snapshots").cast("bigint").alias("n_snapshots"),
        F.try_divide(F.col("price_sum").cast("double"), F.col("n_prices")).alias("avg_price_24h"),
        "min_price_24h",
        "max_price_24h",
    )


def rate_stats_daily(facts: DataFrame) -> DataFrame:
    """Daily open, close, low, high and mean price per coin (UTC days)."""
    return facts.groupBy("coin_id", as_date(F.col("snapshot_ts")).alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_snapshots"),
        F.min_by("price", "snapshot_ts").alias("open_price"),
        F.max_by("price", "snapshot_ts").alias("close_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        mean_price().alias("avg_price"),
    )


def rate_volatility_daily(facts: DataFrame) -> DataFrame:
    """Per coin and UTC day: the number of log returns between consecutive snapshots and
    their sample standard deviation (null with fewer than two).

    A return belongs to the day of its later snapshot. Its predecessor is found without a
    window over the coin's whole history: within a (coin, day) by ``lag``, and for a day's
    first snapshot from the last price of the coin's previous day with data, taken by a
    window over one summary row per coin and day. Returns from or to a price that is not
    above zero are left out.
    """
    rows = facts.select("coin_id", "snapshot_ts", "price").withColumn("day", as_date(F.col("snapshot_ts")))
    in_day = Window.partitionBy("coin_id", "day").orderBy("snapshot_ts")
    rows = rows.withColumn("prev_in_day", F.lag("price").over(in_day))
    days = rows.groupBy("coin_id", "day").agg(F.max_by("price", "snapshot_ts").alias("last_price"))
    by_day = Window.partitionBy("coin_id").orderBy("day")
    days = days.withColumn("prev_day_last", F.lag("last_price").over(by_day)).select("coin_id", "day", "prev_day_last")
    prev = F.coalesce(F.col("prev_in_day"), F.col("prev_day_last"))
    ratio = F.when((F.col("price") > 0) & (prev > 0), F.col("price").cast("double") / prev.cast("double"))
    returns = rows.join(days, ["coin_id", "day"], "left").withColumn("r", F.log(ratio))
    return returns.groupBy("coin_id", "day").agg(
        F.count("r").cast("bigint").alias("n_returns"),
        F.stddev_samp("r").alias("volatility"),
    )


def rate_price_quantiles_approx(facts: DataFrame, as_of: _dt.datetime, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th-percentile price per coin over the trailing 24 hours."""
    window = trailing_window(facts, as_of)
    per_coin = window.groupBy("coin_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_snapshots"),
        F.percentile_approx("price", [0.5, 0.95], accuracy).alias("q"),
    )
    return per_coin.select(
        "coin_id",
        "n_snapshots",
        F.col("q")[0].cast(DecimalType(20, 8)).alias("median_price"),
        F.col("q")[1].cast(DecimalType(20, 8)).alias("p95_price"),
    )


# ---------------------------------------------------------------------------------------
# Runners over a folder of tables


def _payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    return tables.load(spark, tables_dir, "market_payloads")


def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    return tables.load(spark, tables_dir, "rate_facts")


def run_market_payload_scan(spark, tables_dir):
    return scan_payloads(_payloads(spark, tables_dir))


def run_market_payload_rejects(spark, tables_dir):
    """Quarantine refused payloads into a fresh folder and return the quarantine table."""
    warehouse = MarketWarehouse(session.new_run_dir(spark, "market_quarantine"))
    rejects = payload_rejects(_payloads(spark, tables_dir))
    tables.materialize(rejects, warehouse.quarantine)
    return spark.read.parquet(warehouse.quarantine)


def run_stg_rates(spark, tables_dir):
    """Stage every accepted payload into an empty staging table; return it."""
    warehouse = MarketWarehouse(session.new_run_dir(spark, "market_staging"))
    write_staging(_payloads(spark, tables_dir), warehouse)
    return read_staging(spark, warehouse)


def run_fct_rates(spark, tables_dir):
    """Facts derived from the staged rows of every accepted payload (nothing is written)."""
    return rate_facts(newest_measures(_payloads(spark, tables_dir)))


def run_stg_rates_rejects(spark, tables_dir):
    """Staged rows that yield no fact, with the first failed rule (nothing is written)."""
    return staged_rejects(newest_measures(_payloads(spark, tables_dir)))


def run_rate_facts_upsert(spark, tables_dir):
    """Start a fresh warehouse from ``rate_facts``, load every payload, return the facts."""
    warehouse = MarketWarehouse(session.new_run_dir(spark, "market_load"))
    seed_facts(spark, _facts(spark, tables_dir), warehouse)
    load_payloads(spark, _payloads(spark, tables_dir), warehouse)
    return read_facts(spark, warehouse)


def run_rate_snapshot_reload(spark, tables_dir):
    """Stage every payload beside the stored facts, then reprocess the latest minute that both hold."""
    warehouse = MarketWarehouse(session.new_run_dir(spark, "market_reload"))
    seed_facts(spark, _facts(spark, tables_dir), warehouse)
    write_staging(_payloads(spark, tables_dir), warehouse)
    return reload_snapshot(spark, warehouse)


def run_count_loaded(spark, tables_dir):
    return load_counts(_payloads(spark, tables_dir))


def run_rate_stats_24h(spark, tables_dir):
    """Register ``rate_stats_24h`` as a view (as of the end of the newest day) and read it."""
    facts = _facts(spark, tables_dir)
    return tables.as_view(rate_stats(facts, default_as_of(facts)), "rate_stats_24h")


def run_latest_rate_per_coin(spark, tables_dir):
    return latest_rate_per_coin(_facts(spark, tables_dir))


def run_top_coins_by_market_cap(spark, tables_dir):
    return top_coins_by_market_cap(_facts(spark, tables_dir))


def run_rate_stats_rolling_24h(spark, tables_dir):
    return rate_stats_rolling(_facts(spark, tables_dir))


def run_rate_stats_daily(spark, tables_dir):
    return rate_stats_daily(_facts(spark, tables_dir))


def run_rate_volatility_daily(spark, tables_dir):
    return rate_volatility_daily(_facts(spark, tables_dir))


def run_rate_price_quantiles_24h_approx(spark, tables_dir):
    facts = _facts(spark, tables_dir)
    return rate_price_quantiles_approx(facts, default_as_of(facts))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the statistics over stored facts. ``$as_of`` is the end of the
# UTC day of the newest snapshot, as in ``default_as_of``.

_AS_OF = "(SELECT date_trunc('day', max(snapshot_ts)) + INTERVAL 1 DAY FROM rate_facts)"

RATE_STATS_24H_SQL = f"""
WITH w AS (SELECT * FROM rate_facts WHERE snapshot_ts >= {_AS_OF} - INTERVAL 24 HOUR),
agg AS (
  SELECT coin_id, arg_max(snapshot_ts, snapshot_ts) AS current_ts, arg_max(price, snapshot_ts) AS current_price,
         arg_max(symbol, snapshot_ts) AS symbol, arg_max(name, snapshot_ts) AS name,
         CAST(avg(price) AS DOUBLE) AS avg_price_24h, min(price) AS min_price_24h, max(price) AS max_price_24h
  FROM w GROUP BY coin_id)
SELECT coin_id, symbol, name, current_ts, current_price, avg_price_24h, min_price_24h, max_price_24h,
       CASE WHEN avg_price_24h <> 0
            THEN round((CAST(current_price AS DOUBLE) - avg_price_24h) / avg_price_24h * 100, 4) END
         AS deviation_pct_from_avg_24h
FROM agg
"""

LATEST_RATE_PER_COIN_SQL = """
SELECT coin_id, snapshot_ts, symbol, name, price, market_cap, total_volume, price_change_pct_24h
FROM rate_facts QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY snapshot_ts DESC) = 1
"""

TOP_COINS_BY_MARKET_CAP_SQL = """
SELECT snapshot_ts, rank, coin_id, symbol, market_cap FROM (
  SELECT snapshot_ts, CAST(row_number() OVER (PARTITION BY snapshot_ts
                                              ORDER BY market_cap DESC NULLS LAST, coin_id) AS INTEGER) AS rank,
         coin_id, symbol, market_cap
  FROM rate_facts) WHERE rank <= 10
"""

RATE_STATS_ROLLING_24H_SQL = """
SELECT a.coin_id, a.snapshot_ts, a.price, CAST(count(*) AS BIGINT) AS n_snapshots,
       CAST(avg(b.price) AS DOUBLE) AS avg_price_24h, min(b.price) AS min_price_24h, max(b.price) AS max_price_24h
FROM rate_facts a JOIN rate_facts b
  ON a.coin_id = b.coin_id AND b.snapshot_ts BETWEEN a.snapshot_ts - INTERVAL 24 HOUR AND a.snapshot_ts
GROUP BY a.coin_id, a.snapshot_ts, a.price
"""

RATE_VOLATILITY_DAILY_SQL = """
WITH r AS (
  SELECT coin_id, CAST(snapshot_ts AS DATE) AS day, price,
         lag(price) OVER (PARTITION BY coin_id ORDER BY snapshot_ts) AS prev
  FROM rate_facts)
SELECT coin_id, day, CAST(count(ret) AS BIGINT) AS n_returns, stddev_samp(ret) AS volatility
FROM (SELECT coin_id, day,
             CASE WHEN price > 0 AND prev > 0 THEN ln(CAST(price AS DOUBLE) / CAST(prev AS DOUBLE)) END AS ret
      FROM r)
GROUP BY 1, 2
"""

RATE_STATS_DAILY_SQL = """
SELECT coin_id, CAST(snapshot_ts AS DATE) AS day, CAST(count(*) AS BIGINT) AS n_snapshots,
       arg_min(price, snapshot_ts) AS open_price, arg_max(price, snapshot_ts) AS close_price,
       min(price) AS min_price, max(price) AS max_price, CAST(avg(price) AS DOUBLE) AS avg_price
FROM rate_facts GROUP BY 1, 2
"""


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the payload load, using DuckDB's own JSON reader. Columns whose
# value is left open (``inserted_at`` of newly staged or loaded keys) come out null here.

_DECIMAL_TEXT_SQL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _num_sql(field: str) -> str:
    text = f"json_extract_string(e, '$.{field}')"
    return f"(CASE WHEN regexp_full_match({text}, '{_DECIMAL_TEXT_SQL}') THEN {text} END)"


_PAYLOADS_CTE = """
p AS (SELECT payload_id, snapshot_ts, landed_at, body, json_valid(body) AS valid,
             CASE WHEN json_valid(body) THEN json_type(body) END AS jt
      FROM market_payloads),
el AS (SELECT payload_id, unnest(from_json(body, '["json"]')) AS e,
              unnest(range(CAST(json_array_length(body) AS BIGINT))) AS pos
       FROM p WHERE jt = 'ARRAY'),
bad AS (SELECT DISTINCT payload_id FROM el
        WHERE coalesce(json_type(e), 'NULL') <> 'OBJECT' OR json_extract_string(e, '$.id') IS NULL),
judged AS (SELECT p.*, CASE WHEN NOT valid THEN 'malformed' WHEN jt <> 'ARRAY' THEN 'not_array'
                            WHEN payload_id IN (SELECT payload_id FROM bad) THEN 'null_id' END AS reason
           FROM p),
versions AS (
  SELECT el.payload_id, el.pos, el.e, j.snapshot_ts, j.landed_at, json_extract_string(el.e, '$.id') AS coin_id
  FROM el JOIN judged j ON el.payload_id = j.payload_id
  WHERE j.reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY el.payload_id, json_extract_string(el.e, '$.id') ORDER BY el.pos DESC) = 1),
judged_versions AS (
  SELECT v.*, json_extract_string(e, '$.symbol') AS symbol, json_extract_string(e, '$.name') AS name,
         TRY_CAST({price} AS DOUBLE) AS price_d
  FROM versions v),
rated AS (
  SELECT *, CASE WHEN NOT (price_d IS NOT NULL AND isfinite(price_d) AND price_d > 0) THEN 'price'
                 WHEN length(coin_id) = 0 THEN 'coin_id'
                 WHEN symbol IS NULL OR length(symbol) = 0 THEN 'symbol'
                 WHEN name IS NULL OR length(name) = 0 THEN 'name' END AS reason
  FROM judged_versions),
staged AS (
  SELECT * FROM rated
  QUALIFY row_number() OVER (PARTITION BY coin_id, snapshot_ts ORDER BY landed_at DESC, payload_id DESC) = 1)
""".replace("{price}", _num_sql("current_price"))


def _facts_select(source: str) -> str:
    measures = ", ".join(
        f"CAST({_num_sql(field)} AS DECIMAL({p},{s})) AS {m}" for m, (field, p, s) in MEASURES.items()
    )
    return (
        f"SELECT snapshot_ts, coin_id, lower(coalesce(symbol, '')) AS symbol, coalesce(name, '') AS name, "
        f"{measures}, 'coingecko' AS source, CAST(NULL AS TIMESTAMPTZ) AS inserted_at FROM {source} WHERE reason IS NULL"
    )


MARKET_PAYLOAD_SCAN_SQL = f"""WITH {_PAYLOADS_CTE}
SELECT el.payload_id, CAST(el.pos AS INTEGER) AS pos, p.snapshot_ts, coalesce(CAST(el.e AS VARCHAR), 'null') AS raw
FROM el JOIN p ON el.payload_id = p.payload_id"""

MARKET_PAYLOAD_REJECTS_SQL = f"""WITH {_PAYLOADS_CTE}
SELECT payload_id, snapshot_ts, landed_at, reason FROM judged WHERE reason IS NOT NULL"""

STG_RATES_SQL = f"""WITH {_PAYLOADS_CTE}
SELECT snapshot_ts, coin_id, symbol, name, CAST(e AS VARCHAR) AS raw, CAST(NULL AS TIMESTAMPTZ) AS inserted_at
FROM staged"""

FCT_RATES_SQL = f"WITH {_PAYLOADS_CTE} {_facts_select('staged')}"

STG_RATES_REJECTS_SQL = f"""WITH {_PAYLOADS_CTE}
SELECT coin_id, snapshot_ts, symbol, name, reason FROM staged WHERE reason IS NOT NULL"""

COUNT_LOADED_SQL = f"""WITH {_PAYLOADS_CTE},
changes AS (
  SELECT payload_id, CASE WHEN reason IS NULL THEN 1 ELSE 0 END
         - coalesce(lag(CASE WHEN reason IS NULL THEN 1 ELSE 0 END)
                    OVER (PARTITION BY coin_id, snapshot_ts ORDER BY landed_at, payload_id), 0) AS change
  FROM rated),
per_payload AS (SELECT payload_id, count(*) AS staged_rows, sum(change) AS change FROM changes GROUP BY payload_id)
SELECT j.payload_id, j.snapshot_ts, CAST(coalesce(c.staged_rows, 0) AS BIGINT) AS staged_rows,
       CAST(sum(coalesce(c.change, 0)) OVER (PARTITION BY j.snapshot_ts ORDER BY j.landed_at, j.payload_id
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS fact_rows
FROM judged j LEFT JOIN per_payload c ON j.payload_id = c.payload_id
WHERE j.reason IS NULL"""


def _upsert_sql() -> str:
    newest = (
        "newest AS (SELECT * FROM rated WHERE reason IS NULL "
        "QUALIFY row_number() OVER (PARTITION BY coin_id, snapshot_ts ORDER BY landed_at DESC, payload_id DESC) = 1), "
        f"new_facts AS ({_facts_select('newest')})"
    )
    replaced = ", ".join(
        f"CASE WHEN n.coin_id IS NOT NULL THEN n.{c} ELSE f.{c} END AS {c}" for c in ["symbol", "name", *MEASURES]
    )
    return (
        f"WITH {_PAYLOADS_CTE}, {newest}\n"
        f"SELECT coalesce(f.snapshot_ts, n.snapshot_ts) AS snapshot_ts, coalesce(f.coin_id, n.coin_id) AS coin_id, "
        f"{replaced}, coalesce(f.source, n.source) AS source, f.inserted_at AS inserted_at\n"
        f"FROM rate_facts f FULL OUTER JOIN new_facts n ON f.coin_id = n.coin_id AND f.snapshot_ts = n.snapshot_ts"
    )


RATE_FACTS_UPSERT_SQL = _upsert_sql()
