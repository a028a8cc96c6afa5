"""Load the exported restaurant tables into typed tables that obey the declared schema.

Per table, in ``LOAD_ORDER`` (parents before children):

1. Read with the declared schema; identical repeated rows are kept once.
2. A row is quarantined, with the first rule it breaks, when a required column is null
   (``not_null``), a text is longer than its limit (``too_long``), its primary key is also on
   another, different row (``duplicate_key``), or - menu items only - its sku is shared
   (``duplicate_sku``).
3. A child row whose reference has no *loaded* parent is quarantined as ``orphan_<column>``.

Loaded rows are written as typed Parquet tables, quarantined rows to one quarantine table
(table, rule, row as JSON). Every target is rewritten in full, so a rerun never doubles
anything. Returns one row of counts per table; the counts sum back to the rows read.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wareflow import session
from wareflow.operators.joins import orphans
from wareflow.plans.restaurant_schema import LOAD_ORDER, PRIMARY_KEYS, RELATIONSHIPS, REQUIRED, SCHEMAS, TEXT_LIMITS
from wareflow.sources import files, tables


def _distinct_with_copies(name: str, raw: DataFrame) -> DataFrame:
    """One row per distinct row with ``__copies``, the number of identical rows read.

    The rows are shuffled once, by a hash of the primary key, which both the grouping below
    and the duplicate-key window accept as is. A row with a null key hashes on all its
    columns instead: identical rows still meet, and many null keys do not pile into one task.
    """
    keys = PRIMARY_KEYS[name]
    cols = SCHEMAS[name].fieldNames()
    null_key = F.greatest(*[F.col(k).isNull() for k in keys]) if len(keys) > 1 else F.col(keys[0]).isNull()
    spread = F.when(null_key, F.hash(*cols)).otherwise(F.hash(*keys))
    return (
        raw.withColumn("__spread", spread)
        .repartition("__spread")
        .groupBy("__spread", *cols)
        .agg(F.count(F.lit(1)).alias("__copies"))
    )


def _first_rule(name: str, rows: DataFrame) -> DataFrame:
    """Rows with ``__rule``, the first schema rule each breaks (null when none)."""
    rules = []
    required = REQUIRED[name]
    if required:
        rules.append((F.greatest(*[F.col(c).isNull() for c in required]) if len(required) > 1
                       else F.col(required[0]).isNull(), "not_null"))
    limits = TEXT_LIMITS.get(name, {})
    if limits:
        checks = [F.coalesce(F.char_length(F.col(c)) > n, F.lit(False)) for c, n in limits.items()]
        rules.append((F.greatest(*checks) if len(checks) > 1 else checks[0], "too_long"))
    keys = PRIMARY_KEYS[name]
    # ``__spread`` is a function of the key for non-null keys, so adding it to the window's
    # partitioning keeps the same groups and reuses the partitioning of the rows.
    rules.append((F.count(F.lit(1)).over(Window.partitionBy("__spread", *keys)) > 1, "duplicate_key"))
    if name == "menu_items":
        shared = F.when(F.col("sku").isNotNull(), F.count(F.lit(1)).over(Window.partitionBy("sku")) > 1)
        rules.append((F.coalesce(shared, F.lit(False)), "duplicate_sku"))
    rule = None
    for cond, label in reversed(rules):
        rule = F.when(cond, F.lit(label)) if rule is None else F.when(cond, F.lit(label)).otherwise(rule)
    return rows.withColumn("__rule", rule)


def _orphan_rules(name: str, rows: DataFrame, loaded: dict[str, DataFrame], cached: list[DataFrame]) -> DataFrame:
    """Rows with ``__rule`` set to ``orphan_<column>`` for the first reference without a parent.

    The orphan values are found from the distinct child values (one shuffle row per value),
    then matched back to the rows; when they pass the size check they are broadcast, so the
    rows themselves are not shuffled for the check.
    """
    for child, ccol, parent, pcol in RELATIONSHIPS:
        if child != name:
            continue
        flag = f"__orphan_{ccol}"
        values = rows.select(ccol).where(F.col(ccol).isNotNull()).distinct()
        missing = orphans(values, ccol, loaded[parent].select(pcol), pcol).select(
            F.col(ccol).alias(flag)
        ).persist(StorageLevel.MEMORY_AND_DISK)
        cached.append(missing)
        rows = rows.join(missing, rows[ccol] == F.col(flag), "left")
        rows = rows.withColumn(
            "__rule",
            F.when(F.col("__rule").isNull() & F.col(flag).isNotNull(), F.lit(f"orphan_{ccol}")).otherwise(
                F.col("__rule")
            ),
        ).drop(flag)
    return rows


def load_restaurant(spark: SparkSession, source_dir: str, target_dir: str) -> DataFrame:
    """Load the nine restaurant tables of ``source_dir`` into ``target_dir``; return counts."""
    session.configure(spark)
    loaded: dict[str, DataFrame] = {}
    judged_tables: list[DataFrame] = []
    quarantined: list[DataFrame] = []
    counts: list[DataFrame] = []
    try:
        for name in LOAD_ORDER:
            schema = SCHEMAS[name]
            raw = tables.load(spark, source_dir, name, schema).select(*schema.fieldNames())
            # One row per distinct row, with the number of identical copies read, judged by the
            # schema rules; kept because the reference checks and the three outputs reuse it.
            rows = _first_rule(name, _distinct_with_copies(name, raw)).persist(StorageLevel.MEMORY_AND_DISK)
            judged = _orphan_rules(name, rows, loaded, judged_tables).persist(StorageLevel.MEMORY_AND_DISK)
            judged_tables.append(judged)

            target = tables.table_path(target_dir, name)
            tables.materialize(judged.where(F.col("__rule").isNull()).select(*schema.fieldNames()), target)
            rows.unpersist()
            loaded[name] = spark.read.parquet(target)

            quarantined.append(
                judged.where(F.col("__rule").isNotNull()).select(
                    F.lit(name).alias("table_name"),
                    F.col("__rule").alias("rule"),
                    F.to_json(F.struct(*schema.fieldNames())).alias("row"),
                )
            )
            counts.append(
                judged.agg(
                    F.lit(name).alias("table_name"),
                    F.coalesce(F.sum("__copies"), F.lit(0)).cast("bigint").alias("rows_read"),
                    (F.coalesce(F.sum("__copies"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("repeats_dropped"),
                    F.count_if(F.col("__rule").isNotNull()).cast("bigint").alias("rows_quarantined"),
                    F.count_if(F.col("__rule").isNull()).cast("bigint").alias("rows_loaded"),
                )
            )
        tables.materialize(_union(quarantined), tables.table_path(target_dir, "restaurant_quarantine"))
        report_path = tables.table_path(target_dir, "restaurant_load_report")
        tables.materialize(_union(counts).coalesce(1), report_path)
    finally:
        for judged in judged_tables:
            judged.unpersist()
    return spark.read.parquet(report_path)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def load_csv_exports(spark: SparkSession, exports_dir: str, target_dir: str) -> dict[str, DataFrame]:
    """Turn the CSV exports of the nine tables into typed tables, with every row and value as exported.

    ``exports_dir`` holds a folder of CSV files per table. A value that can't be read as its column's
    declared type fails the load before its table is replaced. Nothing is judged, merged or dropped;
    ``load_restaurant`` does that. Returns the written tables by name.
    """
    session.configure(spark)
    for name, schema in SCHEMAS.items():
        tables.materialize(files.read_csv(spark, f"{exports_dir}/{name}", schema), tables.table_path(target_dir, name))
    return tables.load_tables(spark, target_dir, SCHEMAS)


def run_restaurant_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the restaurant tables of ``tables_dir`` into a fresh folder; return the counts."""
    return load_restaurant(spark, tables_dir, session.new_run_dir(spark, "restaurant_load"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the load counts.


def _load_counts_sql() -> str:
    ctes, selects = [], []
    for name in LOAD_ORDER:
        cols = SCHEMAS[name].fieldNames()
        conds = []
        req = REQUIRED[name]
        conds.append(("(" + " OR ".join(f"{c} IS NULL" for c in req) + ")", "not_null"))
        limits = TEXT_LIMITS.get(name, {})
        if limits:
            conds.append(("(" + " OR ".join(f"coalesce(length({c}) > {n}, false)" for c, n in limits.items()) + ")", "too_long"))
        key = ", ".join(PRIMARY_KEYS[name])
        conds.append((f"count(*) OVER (PARTITION BY {key}) > 1", "duplicate_key"))
        if name == "menu_items":
            conds.append(("(sku IS NOT NULL AND count(*) OVER (PARTITION BY sku) > 1)", "duplicate_sku"))
        rule = "CASE " + " ".join(f"WHEN {c} THEN '{label}'" for c, label in conds) + " END"
        ctes.append(f"{name}_d AS (SELECT {', '.join(cols)}, count(*) AS copies FROM {name} GROUP BY ALL)")
        ctes.append(f"{name}_r0 AS (SELECT *, {rule} AS rule FROM {name}_d)")
        current = f"{name}_r0"
        for i, (child, ccol, parent, pcol) in enumerate([r for r in RELATIONSHIPS if r[0] == name]):
            nxt = f"{name}_r{i + 1}"
            ctes.append(
                f"{nxt} AS (SELECT * REPLACE (CASE WHEN rule IS NULL AND {ccol} IS NOT NULL AND NOT EXISTS "
                f"(SELECT 1 FROM {parent}_ok p WHERE p.{pcol} = x.{ccol}) THEN 'orphan_{ccol}' ELSE rule END AS rule) "
                f"FROM {current} x)"
            )
            current = nxt
        ctes.append(f"{name}_ok AS (SELECT * FROM {current} WHERE rule IS NULL)")
        selects.append(
            f"SELECT '{name}' AS table_name, CAST(coalesce(sum(copies), 0) AS BIGINT) AS rows_read, "
            f"CAST(coalesce(sum(copies), 0) - count(*) AS BIGINT) AS repeats_dropped, "
            f"CAST(count_if(rule IS NOT NULL) AS BIGINT) AS rows_quarantined, "
            f"CAST(count_if(rule IS NULL) AS BIGINT) AS rows_loaded FROM {current}"
        )
    return "WITH " + ",\n".join(ctes) + "\n" + "\nUNION ALL\n".join(selects)


RESTAURANT_LOAD_SQL = _load_counts_sql()
