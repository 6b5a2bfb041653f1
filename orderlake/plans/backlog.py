"""Open orders at the end of each day, replayed from the snapshot and the change feed.

Each order becomes intervals of days on which it stands unchanged. The intervals
of open orders are swept by day: they add one where they begin and take one away
where they end. Sums are kept for each order date, so that the oldest open order
and the mean age follow from a table whose size depends on the calendar alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.expressions import strict_date, utc_date
from orderlake.operators.latest import newest_per_key
from orderlake.session import saved
from orderlake.sources import tables
from orderlake.streaming.current_orders import CURRENT_ORDERS_CTE

OPEN_STATUSES = ("Pending", "Processing")


def order_intervals(snapshot: DataFrame, events: DataFrame, first_day) -> DataFrame:
    """(order_date, day, until) for each time an order is open: from ``day`` on, before ``until`` (NULL: to the end)."""
    is_open = F.col("status").isin(*OPEN_STATUSES)
    start = (newest_per_key(snapshot, "order_id", "_id", ["_id", "status", "order_date"])
             .where(is_open)  # what another snapshot status does has no effect on any day
             .select("order_id", F.lit(first_day).alias("day"), F.lit(0).alias("step"), F.lit(True).alias("open"),
                     strict_date("order_date").alias("order_date")))
    last = F.max_by(F.struct("op", F.col("doc_status").alias("status"), F.col("doc_order_date").alias("order_date")),
                    F.struct("cluster_time", "change_id"))
    later = (events.groupBy("order_id", utc_date("cluster_time").alias("day")).agg(last.alias("e"))
             .select("order_id", "day", "e.*")
             .select("order_id", "day", F.lit(1).alias("step"),
                     ((F.col("op") != "delete") & F.coalesce(is_open, F.lit(False))).alias("open"),
                     strict_date("order_date").alias("order_date")))
    following = F.lead("day").over(Window.partitionBy("order_id").orderBy("day", "step"))
    return start.union(later).withColumn("until", following).where("open").select("order_date", "day", "until")


def order_backlog(snapshot: DataFrame, events: DataFrame) -> DataFrame:
    """(day, open_orders, oldest_order_date, mean_age_days) for every day of the change feed."""
    first, last = events.agg(F.min(utc_date("cluster_time")), F.max(utc_date("cluster_time"))).first()
    days = events.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    steps = (order_intervals(snapshot, events, first)
             .select("order_date", F.explode(F.array(F.struct("day", F.lit(1).alias("n")),
                                                     F.struct(F.col("until").alias("day"), F.lit(-1).alias("n")))).alias("s"))
             .where("s.day is not null").groupBy("order_date", "s.day").agg(F.sum("s.n").alias("n")))
    by_date = Window.partitionBy("order_date").orderBy("day")
    runs = saved(steps.select("order_date", "day", F.sum("n").over(by_date).alias("open"),
                              F.coalesce(F.date_sub(F.lead("day").over(by_date), 1), F.lit(last)).alias("through"))
                 .where("open > 0"))
    daily = runs.select("order_date", "open", F.explode(F.sequence("day", "through")).alias("day"))
    dated = F.when(F.col("order_date").isNotNull(), F.col("open"))
    totals = daily.groupBy("day").agg(
        F.sum("open").alias("open_orders"), F.min("order_date").alias("oldest_order_date"),
        (F.sum(dated * F.datediff("day", "order_date")) / F.sum(dated)).alias("mean_age_days"))
    return days.join(totals, "day", "left").select(
        "day", F.coalesce("open_orders", F.lit(0)).alias("open_orders"), "oldest_order_date", "mean_age_days")


def order_backlog_by_day_job(spark: SparkSession, folder: str) -> DataFrame:
    return order_backlog(tables.order_docs(spark, folder), tables.order_changes(spark, folder))


# --- SQL check (DuckDB): the last day, which must equal the current orders -----

LAST_BACKLOG_SQL = f"""WITH {CURRENT_ORDERS_CTE},
open_orders AS (SELECT CASE WHEN regexp_full_match(order_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                     THEN try_strptime(order_date, '%Y-%m-%d')::DATE END AS d
  FROM cur WHERE status IN ('Pending', 'Processing')),
last_day AS (SELECT max(cluster_time)::DATE AS day FROM order_changes)
SELECT day, count(*) AS open_orders, min(d) AS oldest_order_date, avg(day - d) AS mean_age_days
FROM open_orders, last_day GROUP BY day"""
