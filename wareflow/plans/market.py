"""The coin market as a whole, day by day, from the stored price facts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wareflow import session
from wareflow.functions.time import as_date
from wareflow.sources import tables

INDEX_START = 100.0

# Coins compared with each other in one group are those of two blocks of about this many.
BLOCK_COINS = 250

# Returns closer than this share of the price ratio differ by rounding only.
SAME_RETURN = 1e-15


def daily_closes(facts: DataFrame) -> DataFrame:
    """Price and market cap of every coin at its latest snapshot of each UTC day, beside those of the
    market's previous day (``prev_price``, ``prev_cap``; null if the coin has no rows on that day).

    The previous day is the latest earlier one with rows of any coin, so days without data are bridged.
    """
    closes = facts.groupBy("coin_id", as_date(F.col("snapshot_ts")).alias("day")).agg(
        F.max_by(F.struct("price", "market_cap"), "snapshot_ts").alias("close")
    )
    # One row per calendar day: small enough for a window over all of them.
    calendar = closes.select("day").distinct().withColumn("prev_day", F.lag("day").over(Window.orderBy("day")))
    by_day = Window.partitionBy("coin_id").orderBy("day")
    before = F.lag(F.struct("day", "close")).over(by_day)
    paired = closes.withColumn("before", before).join(calendar, "day")
    earlier = F.when(F.col("before.day") == F.col("prev_day"), F.col("before.close"))
    return paired.select(
        "coin_id", "day", F.col("close.price").alias("price"), F.col("close.market_cap").alias("market_cap"),
        earlier.price.alias("prev_price"), earlier.market_cap.alias("prev_cap"),
    )


def market_index_daily(facts: DataFrame) -> DataFrame:
    """One figure per day for the whole market: 100 on the first day, then moved by the mean price change
    of the coins that have a price on both days, weighted by their market cap of the day before.

    Coins that join or leave thus don't move it. ``coins`` is the number of coins that do.
    """
    weight = F.when((F.col("price") > 0) & (F.col("prev_price") > 0) & (F.col("prev_cap") > 0), F.col("prev_cap").cast("double"))
    change = F.col("price").cast("double") / F.col("prev_price").cast("double")
    days = daily_closes(facts).groupBy("day").agg(
        F.count(weight).alias("coins"), F.coalesce(F.try_divide(F.sum(weight * F.when(weight.isNotNull(), change)), F.sum(weight)), F.lit(1.0)).alias("growth")
    )
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select("day", "coins", (F.lit(INDEX_START) * F.product("growth").over(so_far)).alias("index_value"))


def run_market_index_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cap-weighted market index of every stored day."""
    session.configure(spark)
    return market_index_daily(tables.load(spark, tables_dir, "rate_facts"))


def daily_returns(facts: DataFrame) -> DataFrame:
    """``coin_id``, ``day`` and ``change``, the price's relative change since the market's previous day.

    A coin has none on a day unless both closes exist and are above zero.
    """
    change = F.col("price").cast("double") / F.col("prev_price").cast("double") - 1
    return daily_closes(facts).where("coin_id IS NOT NULL AND price > 0 AND prev_price > 0").select("coin_id", "day", change.alias("change"))


def _correlate(meeting: tuple[int, int], coins: pd.DataFrame) -> pd.DataFrame:
    """Correlations between the coins of two blocks, or within one that meets itself."""
    coins = coins.sort_values("coin_id", ignore_index=True)
    within = meeting[0] == meeting[1]
    ids, blocks = coins.coin_id.to_numpy(), coins.block.to_numpy()
    calendar = np.unique(np.concatenate(coins.days.to_numpy()))
    changes = np.full((len(coins), len(calendar)), np.nan)
    for row, days, values in zip(changes, coins.days, coins.changes):
        row[np.searchsorted(calendar, days)] = values

    found = []
    for k in range(len(coins)):
        later = np.arange(k + 1, len(coins))
        later = later if within else later[blocks[later] != blocks[k]]
        shared = ~np.isnan(changes[later] + changes[k])
        later, shared = later[shared.sum(axis=1) >= 2], shared[shared.sum(axis=1) >= 2]
        days = shared.sum(axis=1)
        spreads, flat = [], np.zeros(len(later), bool)
        for side in (np.broadcast_to(changes[k], shared.shape), changes[later]):
            highest = np.where(shared, side, -np.inf).max(axis=1)
            flat |= highest - np.where(shared, side, np.inf).min(axis=1) <= SAME_RETURN * (1 + highest)
            mean = np.where(shared, side, 0).sum(axis=1) / days
            spreads.append(np.where(shared, side - mean[:, None], 0))
        lengths = np.sqrt(np.square(spreads[0]).sum(axis=1)) * np.sqrt(np.square(spreads[1]).sum(axis=1))
        together = np.clip((spreads[0] * spreads[1]).sum(axis=1) / np.where(flat, 1, lengths), -1, 1)
        values = pd.Series(together, dtype="Float64").mask(flat)
        found.append(pd.DataFrame({"coin_a": ids[k], "coin_b": ids[later], "days": days, "correlation": values}))
    return pd.concat(found, ignore_index=True)


def return_correlations(facts: DataFrame) -> DataFrame:
    """How closely the daily returns of every two coins go together: ``coin_a`` before ``coin_b``, the
    ``days`` on which both have a return (two or more) and their Pearson ``correlation`` over these.

    The correlation is null if either coin's returns are all equal. Each coin is one row with its
    returns. The coins are dealt into blocks, and every two blocks meet in a group of their own, so
    neither the shuffle nor a task holds a row for each pair and day.
    """
    blocks = max(1, -(-facts.select("coin_id").distinct().count() // BLOCK_COINS))
    series = daily_returns(facts).groupBy("coin_id").agg(F.collect_list(F.struct(F.unix_date("day").alias("day"), "change")).alias("known"))
    block = F.pmod(F.xxhash64("coin_id"), F.lit(blocks)).cast("int")
    met = (
        series.where(F.size("known") >= 2)
        .select("coin_id", block.alias("block"), F.col("known.day").alias("days"), F.col("known.change").alias("changes"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    )
    meeting = F.least("block", "partner").alias("low"), F.greatest("block", "partner").alias("high")
    return met.groupBy(*meeting).applyInPandas(_correlate, "coin_a string, coin_b string, days long, correlation double")


def run_return_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlations between the daily returns of every two stored coins."""
    session.configure(spark)
    return return_correlations(tables.load(spark, tables_dir, "rate_facts"))


# Reference SQL (DuckDB).

MARKET_INDEX_DAILY_SQL = """
WITH closes AS (SELECT coin_id, CAST(snapshot_ts AS DATE) AS day, price, market_cap FROM rate_facts
                QUALIFY row_number() OVER (PARTITION BY coin_id, CAST(snapshot_ts AS DATE) ORDER BY snapshot_ts DESC) = 1),
days AS (SELECT day, lag(day) OVER (ORDER BY day) AS prev_day FROM (SELECT DISTINCT day FROM closes)),
moves AS (SELECT c.day, CAST(p.market_cap AS DOUBLE) AS w, CAST(c.price AS DOUBLE) / CAST(p.price AS DOUBLE) AS change
          FROM closes c JOIN days d ON c.day = d.day JOIN closes p ON p.coin_id = c.coin_id AND p.day = d.prev_day
          WHERE c.price > 0 AND p.price > 0 AND p.market_cap > 0),
growth AS (SELECT day, count(w) AS coins, coalesce(sum(w * change) / sum(w), 1.0) AS g FROM days LEFT JOIN moves USING (day) GROUP BY 1)
SELECT day, coins, 100.0 * product(g) OVER (ORDER BY day) AS index_value FROM growth
"""

RETURN_CORRELATIONS_SQL = """
WITH closes AS (SELECT coin_id, CAST(snapshot_ts AS DATE) AS day, CAST(price AS DOUBLE) AS price FROM rate_facts
                QUALIFY row_number() OVER (PARTITION BY coin_id, CAST(snapshot_ts AS DATE) ORDER BY snapshot_ts DESC) = 1),
days AS (SELECT day, lag(day) OVER (ORDER BY day) AS prev_day FROM (SELECT DISTINCT day FROM closes)),
moves AS (SELECT coin_id, day, c.price / p.price - 1 AS r
          FROM closes c JOIN days USING (day) JOIN (SELECT coin_id, day AS prev_day, price FROM closes) p USING (coin_id, prev_day)
          WHERE c.price > 0 AND p.price > 0)
SELECT a.coin_id AS coin_a, b.coin_id AS coin_b, count(*) AS days,
       CASE WHEN max(a.r) - min(a.r) > 1e-15 * (1 + max(a.r)) AND max(b.r) - min(b.r) > 1e-15 * (1 + max(b.r)) THEN corr(a.r, b.r) END AS correlation
FROM moves a JOIN moves b ON a.day = b.day AND a.coin_id < b.coin_id GROUP BY 1, 2 HAVING count(*) >= 2
"""
