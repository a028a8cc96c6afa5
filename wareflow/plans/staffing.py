"""Staff against the clock: hours on duty beside incoming orders, and shifts that clash.

A rota row's shift runs from ``start_time`` on its calendar date to ``end_time``, on the next day when
that is earlier. All times are restaurant local time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wareflow.functions.time import SECONDS_PER_DAY
from wareflow.plans import restaurant

SECONDS_PER_HOUR = 3600


def _second_of(day: Column | str, seconds: Column | str) -> Column:
    """The local time that lies ``seconds`` after midnight of ``day``."""
    return F.timestamp_add("SECOND", F.col(seconds) if isinstance(seconds, str) else seconds, F.col(day).cast("timestamp_ntz"))


def shift_spans(rota: DataFrame, shifts: DataFrame) -> DataFrame:
    """The rows of ``rota`` that have a date and a shift with start and end, with its ``day`` and its
    ``begin`` and ``end`` in seconds after that day's midnight; ``end`` may reach into the next day."""
    end = F.when(F.col("end_time") < F.col("start_time"), F.col("end_time") + SECONDS_PER_DAY).otherwise(F.col("end_time"))
    times = shifts.select("shift_id", F.col("start_time").alias("begin"), end.alias("end"))
    return rota.withColumn("day", F.to_date("date")).join(times, "shift_id").where("day is not null and begin is not null and end is not null")


def staffing_by_hour(rota: DataFrame, shifts: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Staff hours and distinct orders of every clock hour that has either.

    Repeated assignments count again; an order with lines in two hours counts in both. Assignments are
    counted per day and shift before a shift is cut into its hours, so the cutting grows with the
    calendar and not with the staff.
    """
    spans = shift_spans(rota.select("date", "shift_id"), shifts).groupBy("day", "begin", "end").agg(F.count(F.lit(1)).alias("staff"))
    hour_of = F.floor(F.col("begin") / SECONDS_PER_HOUR), F.floor((F.col("end") - 1) / SECONDS_PER_HOUR)
    cut = spans.where("begin < end").withColumn("hour", F.explode(F.sequence(*hour_of)))
    inside = F.least("end", (F.col("hour") + 1) * SECONDS_PER_HOUR) - F.greatest("begin", F.col("hour") * SECONDS_PER_HOUR)
    on_duty = cut.groupBy(_second_of("day", F.col("hour") * SECONDS_PER_HOUR).alias("hour_start")).agg(
        (F.sum(inside * F.col("staff")) / SECONDS_PER_HOUR).alias("staff_hours")
    )
    ordered = (
        order_lines.where("created_at is not null")
        .groupBy(F.date_trunc("hour", "created_at").cast("timestamp_ntz").alias("hour_start"))
        .agg(F.count_distinct("order_id").alias("orders"))
    )
    staff_hours, orders = F.coalesce("staff_hours", F.lit(0.0)), F.coalesce("orders", F.lit(0)).cast("bigint")
    return on_duty.join(ordered, "hour_start", "full_outer").select(
        "hour_start",
        staff_hours.alias("staff_hours"),
        orders.alias("orders"),
        F.try_divide(orders.cast("double"), staff_hours).alias("orders_per_staff_hour"),
    )


def rota_conflicts(rota: DataFrame, shifts: DataFrame) -> DataFrame:
    """Pairs of rota rows that book one person on two shifts at the same time, with the shared time.

    Rows meet by person and calendar day, so a person with very many rows is spread over the days. A
    shift past midnight lies on two days; a pair is reported on the day on which its shared time begins.
    """
    spans = shift_spans(rota.select("row_id", "staff_id", "date", "shift_id").where("staff_id is not null"), shifts).where("begin < end")
    days = F.sequence(F.lit(0), F.floor((F.col("end") - 1) / SECONDS_PER_DAY).cast("int"))
    booked = spans.select("row_id", "staff_id", _second_of("day", "begin").alias("start"), _second_of("day", "end").alias("stop"),
                          F.explode(F.transform(days, lambda k: F.date_add("day", k))).alias("on_day"))
    a, b = booked.alias("a"), booked.alias("b")
    start, stop = F.greatest("a.start", "b.start"), F.least("a.stop", "b.stop")
    clash = (
        (F.col("a.staff_id") == F.col("b.staff_id")) & (F.col("a.on_day") == F.col("b.on_day"))
        & (F.col("a.row_id") < F.col("b.row_id")) & (start < stop) & (F.to_date(start) == F.col("a.on_day"))
    )
    return a.join(b, clash).select(
        "a.staff_id", F.col("a.row_id").alias("row_id_a"), F.col("b.row_id").alias("row_id_b"),
        start.alias("overlap_start"), stop.alias("overlap_end"),
    )


def run_staffing_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff on duty and orders for every hour of the calendar, to plan the rota."""
    t = restaurant.load(spark, tables_dir)
    return staffing_by_hour(t["rota"], t["shifts"], t["order_lines"])


def run_rota_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff booked twice at the same time, to correct the rota before it is worked and paid."""
    t = restaurant.load(spark, tables_dir)
    return rota_conflicts(t["rota"], t["shifts"])


# Reference SQL (DuckDB).

_SPANS_SQL = """
s AS (
  SELECT r.row_id, r.staff_id, CAST(CAST(r.date AS DATE) AS TIMESTAMP) + to_seconds(s.start_time) AS start,
         CAST(CAST(r.date AS DATE) AS TIMESTAMP)
         + to_seconds(s.end_time + CASE WHEN s.end_time < s.start_time THEN 86400 ELSE 0 END) AS stop
  FROM rota r JOIN shifts s USING (shift_id)
  WHERE r.date IS NOT NULL AND s.start_time IS NOT NULL AND s.end_time IS NOT NULL)
"""

STAFFING_BY_HOUR_SQL = f"""
WITH {_SPANS_SQL},
cut AS (SELECT start, stop, unnest(range(date_trunc('hour', start), stop, INTERVAL 1 HOUR)) AS h FROM s WHERE start < stop),
duty AS (
  SELECT h, sum(epoch(least(stop, h + INTERVAL 1 HOUR)) - epoch(greatest(start, h))) / 3600.0 AS staff_hours
  FROM cut GROUP BY h),
o AS (SELECT date_trunc('hour', created_at) AS h, count(DISTINCT order_id) AS orders
      FROM order_lines WHERE created_at IS NOT NULL GROUP BY 1)
SELECT coalesce(duty.h, o.h) AS hour_start, CAST(coalesce(staff_hours, 0) AS DOUBLE) AS staff_hours,
       CAST(coalesce(orders, 0) AS BIGINT) AS orders,
       CASE WHEN staff_hours > 0 THEN coalesce(orders, 0) / staff_hours END AS orders_per_staff_hour
FROM duty FULL JOIN o ON duty.h = o.h
"""

ROTA_CONFLICTS_SQL = f"""
WITH {_SPANS_SQL}
SELECT a.staff_id, a.row_id AS row_id_a, b.row_id AS row_id_b,
       greatest(a.start, b.start) AS overlap_start, least(a.stop, b.stop) AS overlap_end
FROM s a JOIN s b ON a.staff_id = b.staff_id AND a.row_id < b.row_id AND greatest(a.start, b.start) < least(a.stop, b.stop)
"""
