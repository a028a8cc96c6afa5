"""Structured Streaming loaders with checkpointed, idempotent micro-batches.

Every loader reads a folder of landed Parquet files as a stream and handles each
micro-batch with ``foreachBatch``. A batch may be replayed after a failure (the sink
write can commit before the offset does), so each batch write is idempotent:

* market payloads: keyed upserts into staging and facts (a replay re-applies the same
  newest versions);
* country payloads: the rows of a batch go to partition ``load_batch=<batch id>`` with
  dynamic overwrite (a replay rewrites the same partition);
* order lines: new lines are found by an anti-join on ``row_id`` against the day
  partitions the batch touches (a replay finds nothing new);
* sales per category: the touched days are recomputed from the line table and their
  partitions overwritten.

No loader uses a watermark: late data, however late, is applied and never dropped, and no
state grows in the stream itself; the tables are the state.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from wareflow import session
from wareflow.operators import upsert as upserts
from wareflow.plans import countries as countries_plan
from wareflow.plans import rates
from wareflow.plans.restaurant_schema import SCHEMAS
from wareflow.sources import tables

MARKET_PAYLOAD_SCHEMA = StructType(
    [
        StructField("payload_id", LongType()),
        StructField("landing_path", StringType()),
        StructField("snapshot_ts", TimestampType()),
        StructField("page", IntegerType()),
        StructField("landed_at", TimestampType()),
        StructField("body", StringType()),
    ]
)

COUNTRY_PAYLOAD_SCHEMA = StructType(
    [
        StructField("payload_id", LongType()),
        StructField("fetched_at", TimestampType()),
        StructField("body", StringType()),
    ]
)

LINE_SCHEMA = SCHEMAS["order_lines"]
LINE_DAY = "line_date"

SALES_SCHEMA = StructType(
    [
        StructField("day", DateType()),
        StructField("item_cat", StringType()),
        StructField("sales", DecimalType(38, 2)),
        StructField("orders", LongType()),
    ]
)


def file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Landed Parquet files under ``path`` as a stream (optionally only names matching
    ``file_glob``). Files are picked up in arrival order."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def table_stream(spark: SparkSession, base: str, name: str, schema: StructType) -> DataFrame:
    """Table ``name`` under ``base`` as a stream, stored as one file or as a folder of part files."""
    path = tables.table_path(base, name)
    if tables.is_folder(spark, path):
        return file_stream(spark, path, schema)
    return file_stream(spark, base, schema, path.rpartition("/")[2])


def run_stream(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    wait: bool = True,
) -> StreamingQuery:
    """Process everything available now, batch by batch, recording progress in ``checkpoint``.

    Restarting with the same checkpoint resumes after the last committed batch.
    """
    query = (
        stream.writeStream.foreachBatch(handle_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    if wait:
        query.awaitTermination()
    return query


# ---------------------------------------------------------------------------------------
# Market payloads


def ingest_market(
    spark: SparkSession,
    landing: DataFrame,
    warehouse: rates.MarketWarehouse,
    checkpoint: str,
    wait: bool = True,
) -> StreamingQuery:
    """Load market payloads as they land: each batch stages, derives and upserts facts."""
    session.configure(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rates.load_payloads(batch.sparkSession, batch, warehouse)

    return run_stream(landing, handle, checkpoint, wait)


# ---------------------------------------------------------------------------------------
# Country payloads


class CountryTables:
    """Paths of the streamed countries table and its quarantine."""

    def __init__(self, root: str):
        self.countries = tables.table_path(root, "countries")
        self.quarantine = tables.table_path(root, "country_quarantine")


def load_number(checkpoint: str, batch_id: int) -> int:
    """A number for a stream's batch. Batch ids start anew with each checkpoint, these don't."""
    return (zlib.crc32(checkpoint.encode()) << 31) + batch_id


def country_batch(spark: SparkSession, batch: DataFrame, batch_id: int, target: CountryTables) -> None:
    """Append one batch's accepted rows once: its partition is rewritten on a replay."""
    rows = countries_plan.flatten_countries(batch).withColumn("load_batch", F.lit(batch_id).cast("long"))
    tables.overwrite_partitions(rows, target.countries, ["load_batch"])
    rejects = countries_plan.country_rejects(batch).withColumn("load_batch", F.lit(batch_id).cast("long"))
    tables.overwrite_partitions(rejects, target.quarantine, ["load_batch"])


def ingest_countries(
    spark: SparkSession, landing: DataFrame, target: CountryTables, checkpoint: str, wait: bool = True
) -> StreamingQuery:
    """Append country responses as they land, each accepted response exactly once."""
    session.configure(spark)
    with_batch = StructType([*countries_plan.COUNTRY_SCHEMA.fields, StructField("load_batch", LongType())])
    tables.ensure_table(spark, target.countries, with_batch, ["load_batch"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        country_batch(batch.sparkSession, batch, load_number(checkpoint, batch_id), target)

    return run_stream(landing, handle, checkpoint, wait)


def read_countries(spark: SparkSession, target: CountryTables) -> DataFrame:
    """The streamed countries table without its batch column."""
    return spark.read.parquet(target.countries).select(*countries_plan.COUNTRY_SCHEMA.fieldNames())


# ---------------------------------------------------------------------------------------
# Order lines


# Line tables are laid out so that a batch's anti-join reads only what it could repeat.
# Repeated exports are identical rows, so a repeat has the same ``row_id`` and the same day.
# A layout names the partition column and the probe column whose batch values select the
# stored rows to compare against: ``row_id`` ranges for a plain line table, or month
# partitions probed by day (files sorted by day, so row-group statistics skip other days)
# when per-day reports are recomputed from the table.
ROW_BUCKET = "row_bucket"
LINE_MONTH = "line_month"
ROWS_PER_BUCKET = 10_000_000
MAX_ID_RANGES = 10_000


@dataclass(frozen=True)
class LineLayout:
    partition: str
    probe: str

    def columns(self) -> dict[str, F.Column]:
        if self.partition == ROW_BUCKET:
            return {ROW_BUCKET: F.floor(F.col("row_id") / F.lit(ROWS_PER_BUCKET)).cast("long")}
        day = F.to_date("created_at")
        return {LINE_DAY: day, LINE_MONTH: F.trunc(day, "month")}

    def schema(self) -> StructType:
        extra = (
            [StructField(ROW_BUCKET, LongType())]
            if self.partition == ROW_BUCKET
            else [StructField(LINE_DAY, DateType()), StructField(LINE_MONTH, DateType())]
        )
        return StructType([*LINE_SCHEMA.fields, *extra])


BY_ROW_BUCKET = LineLayout(ROW_BUCKET, ROW_BUCKET)
BY_DAY = LineLayout(LINE_MONTH, LINE_DAY)


def _values_filter(col: str, values: list) -> F.Column:
    known = [v for v in values if v is not None]
    cond = F.col(col).isin(known) if known else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(col).isNull()
    return cond


def append_new_lines(spark: SparkSession, batch: DataFrame, path: str, layout: LineLayout = BY_ROW_BUCKET) -> list:
    """Append the batch's lines whose ``row_id`` is not in the line table yet.

    Only stored rows with the batch's probe values (id ranges or days) are read for the
    anti-join, or all stored rows if a batch has more than ``MAX_ID_RANGES`` ranges of sparse ids.
    Returns the days, or the id ranges up to one more than that bound.
    """
    lines = batch.select(*LINE_SCHEMA.fieldNames()).dropDuplicates(["row_id"]).withColumns(layout.columns())
    found = lines.select(layout.probe).distinct()
    by_range = layout.probe == ROW_BUCKET
    values = [r[0] for r in (found.limit(MAX_ID_RANGES + 1) if by_range else found).collect()]
    if not values:
        return values
    stored_schema = layout.schema()
    tables.ensure_table(spark, path, stored_schema, [layout.partition])
    probe = F.lit(True) if by_range and len(values) > MAX_ID_RANGES else _values_filter(layout.probe, values)
    if layout.partition != layout.probe:
        parts = sorted({v.replace(day=1) for v in values if v is not None})
        probe = probe & _values_filter(layout.partition, parts + ([None] if None in values else []))
    stored = spark.read.schema(stored_schema).parquet(path).where(probe).select("row_id")
    fresh = lines.join(stored, "row_id", "left_anti")
    if layout.partition != layout.probe:
        fresh = fresh.hint("rebalance", layout.partition).sortWithinPartitions(layout.probe)
        fresh.write.mode("append").partitionBy(layout.partition).parquet(path)
    else:
        tables.append(fresh, path, [layout.partition])
    return values


def load_order_lines(
    spark: SparkSession, landing: DataFrame, path: str, checkpoint: str, wait: bool = True
) -> StreamingQuery:
    """Load exported order lines into the line table, one row per ``row_id``."""
    session.configure(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_new_lines(batch.sparkSession, batch, path)

    return run_stream(landing, handle, checkpoint, wait)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The line table in the export's column order."""
    return spark.read.parquet(path).select(*LINE_SCHEMA.fieldNames())


def daily_category_sales(lines: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Per (day, item_cat): sales and distinct orders of dated lines."""
    menu = menu_items.select("item_id", "item_cat", "item_price")
    return (
        lines.where(F.col("created_at").isNotNull())
        .join(menu, "item_id", "left")
        .groupBy(F.col(LINE_DAY).alias("day"), "item_cat")
        .agg(
            F.sum(F.col("quantity") * F.col("item_price")).cast(DecimalType(38, 2)).alias("sales"),
            F.count_distinct("order_id").cast("bigint").alias("orders"),
        )
    )


def sales_by_category_batch(
    spark: SparkSession, batch: DataFrame, lines_path: str, result_path: str, menu_items: DataFrame
) -> None:
    """Add the batch's new lines, then recompute and replace the days the batch touches."""
    days = append_new_lines(spark, batch, lines_path, BY_DAY)
    dated = [d for d in days if d is not None]
    if not dated:
        return
    months = sorted({d.replace(day=1) for d in dated})
    lines = (
        spark.read.schema(BY_DAY.schema()).parquet(lines_path)
        .where(F.col(LINE_MONTH).isin(months) & F.col(LINE_DAY).isin(dated))
    )
    fresh = daily_category_sales(lines, menu_items)
    # One row per (day, category): bounded by the calendar, so the result is rewritten whole,
    # with the touched days replaced and every other day kept.
    kept = read_sales(spark, result_path).where(~F.col("day").isin(dated))
    upserts.replace_table(spark, result_path, SALES_SCHEMA, kept.unionByName(fresh))


def stream_sales_by_category(
    spark: SparkSession,
    landing: DataFrame,
    menu_items: DataFrame,
    lines_path: str,
    result_path: str,
    checkpoint: str,
    wait: bool = True,
) -> StreamingQuery:
    """Keep daily sales and order counts per menu category up to date as lines arrive."""
    session.configure(spark)
    tables.ensure_table(spark, result_path, SALES_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        sales_by_category_batch(batch.sparkSession, batch, lines_path, result_path, menu_items)

    return run_stream(landing, handle, checkpoint, wait)


def read_sales(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SALES_SCHEMA).parquet(path).select(*SALES_SCHEMA.fieldNames())


# ---------------------------------------------------------------------------------------
# Runners over a folder of tables: stream the table once to completion.


def run_market_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed facts from ``rate_facts``, stream ``market_payloads`` through the load, return facts."""
    session.configure(spark)
    root = session.new_run_dir(spark, "market_stream")
    warehouse = rates.MarketWarehouse(f"{root}/warehouse")
    rates.seed_facts(spark, tables.load(spark, tables_dir, "rate_facts"), warehouse)
    landing = table_stream(spark, tables_dir, "market_payloads", MARKET_PAYLOAD_SCHEMA)
    ingest_market(spark, landing, warehouse, f"{root}/checkpoint")
    return rates.read_facts(spark, warehouse)


def run_countries_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    root = session.new_run_dir(spark, "countries_stream")
    target = CountryTables(f"{root}/warehouse")
    landing = table_stream(spark, tables_dir, "country_payloads", COUNTRY_PAYLOAD_SCHEMA)
    ingest_countries(spark, landing, target, f"{root}/checkpoint")
    return read_countries(spark, target)


def run_order_lines_stream_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    root = session.new_run_dir(spark, "order_lines_stream")
    path = tables.table_path(f"{root}/warehouse", "order_lines")
    landing = table_stream(spark, tables_dir, "order_lines", LINE_SCHEMA)
    load_order_lines(spark, landing, path, f"{root}/checkpoint")
    return read_lines(spark, path)


def run_sales_by_category_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    root = session.new_run_dir(spark, "sales_stream")
    lines_path = tables.table_path(f"{root}/warehouse", "order_lines")
    result_path = tables.table_path(f"{root}/warehouse", "sales_by_category")
    landing = table_stream(spark, tables_dir, "order_lines", LINE_SCHEMA)
    menu = tables.load(spark, tables_dir, "menu_items")
    stream_sales_by_category(spark, landing, menu, lines_path, result_path, f"{root}/checkpoint")
    return read_sales(spark, result_path)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the final state of the order-line streams.

ORDER_LINES_STREAM_LOAD_SQL = "SELECT DISTINCT * FROM order_lines"

SALES_BY_CATEGORY_STREAM_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_lines WHERE created_at IS NOT NULL)
SELECT CAST(l.created_at AS DATE) AS day, m.item_cat,
       CAST(sum(l.quantity * m.item_price) AS DECIMAL(38,2)) AS sales,
       CAST(count(DISTINCT l.order_id) AS BIGINT) AS orders
FROM lines l LEFT JOIN menu_items m ON l.item_id = m.item_id
GROUP BY 1, 2
"""
