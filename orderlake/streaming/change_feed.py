"""Streaming jobs over the orders change feed.

Redelivered events are identical rows, so they share ``arrival_time``. Each
micro-batch first lands in a bronze change table: of its events only those stay
whose id has not landed on the same arrival day. The other jobs work on what a
batch newly landed, so an event counts once however late it comes, and no state
grows with the feed. Reports share one landed table: each takes the batches that
it has no output for yet (``follow_batches``).

A batch writes its output under its own batch id. A batch that runs again after
a failure replaces its output and finds the same new events.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.expressions import utc_date
from orderlake.sources.schemas import ORDER_CHANGE_COLUMNS
from orderlake.streaming.sinks import (
    BATCH_COLUMN, complete_batches, has_batches, read_batches, write_batch,
)

# Events older than this behind the newest source time seen are too late for the hourly counts.
LATENESS_LIMIT = "INTERVAL 7 DAYS"
ARRIVAL_DAY = "arrival_day"
COUNTED = {"insert": "inserts", "update": "updates", "replace": "replaces", "delete": "deletes"}


def run_stream(changes: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
               available_now: bool = True):
    """Feed every micro-batch to ``handle``; by default process what is there and stop."""
    writer = changes.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def land_batch(batch: DataFrame, target: str, batch_id: int) -> DataFrame:
    """Write the events of a micro-batch that have not landed yet and return them as stored."""
    spark = batch.sparkSession
    events = batch.dropDuplicates(["change_id"]).select(
        *ORDER_CHANGE_COLUMNS, utc_date("arrival_time").alias(ARRIVAL_DAY))
    if has_batches(spark, target):
        days = [r[0] for r in events.select(ARRIVAL_DAY).distinct().collect()]
        landed = (read_batches(spark, target)
                  .where((F.col(BATCH_COLUMN) != batch_id) & F.col(ARRIVAL_DAY).isin(days))
                  .select(ARRIVAL_DAY, "change_id"))
        events = events.join(landed, [ARRIVAL_DAY, "change_id"], "left_anti")
    write_batch(events, target, batch_id, partition_by=[ARRIVAL_DAY])
    return spark.read.schema(events.schema).parquet(f"{target}/{BATCH_COLUMN}={batch_id}")


def land_change_feed(changes: DataFrame, target: str, checkpoint: str,
                     handle: Callable[[DataFrame, int], None] | None = None, available_now: bool = True):
    """Land each distinct change event once; ``handle`` gets the new events of every batch."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        new = land_batch(batch, target, batch_id)
        if handle:
            handle(new, batch_id)
    return run_stream(changes, sink, checkpoint, available_now)


def landed_changes(spark: SparkSession, target: str, batch_id: int | None = None) -> DataFrame:
    """All landed events, or those of one batch."""
    landed = read_batches(spark, target)
    return (landed if batch_id is None else landed.where(F.col(BATCH_COLUMN) == batch_id)).select(*ORDER_CHANGE_COLUMNS)


def follow_batches(spark: SparkSession, feed: str, output: str,
                   handle: Callable[[DataFrame, int], None]) -> None:
    """Hand each landed batch that has no complete ``output`` yet to ``handle``, in order.

    ``handle`` writes the output of the batch last, so a stop part-way repeats that batch alone.
    """
    done = set(complete_batches(spark, output))
    for batch_id in complete_batches(spark, feed):
        if batch_id not in done:
            handle(landed_changes(spark, feed, batch_id), batch_id)


def timely_events(events: DataFrame, newest_before=None) -> DataFrame:
    """Events at most ``LATENESS_LIMIT`` behind the newest source time that arrived before them.

    ``newest_before`` is the newest source time of earlier batches. Within the batch, events that
    arrived at the same time do not count as before each other. The running maximum goes over
    minutes of arrival first, one row each, and then over the events of each minute.
    """
    minute = F.date_trunc("minute", "arrival_time")
    earlier = Window.orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = (events.groupBy(minute.alias("_minute")).agg(F.max("cluster_time").alias("_newest"))
               .select("_minute", F.max("_newest").over(earlier).alias("_before")))
    within = (Window.partitionBy("_minute").orderBy(F.unix_micros("arrival_time"))
              .rangeBetween(Window.unboundedPreceding, -1))
    newest = F.greatest(F.col("_before"), F.max("cluster_time").over(within),
                        F.lit(newest_before).cast("timestamp"))
    return (events.withColumn("_minute", minute).join(minutes, "_minute", "left").withColumn("_newest", newest)
            .where(F.col("_newest").isNull() | (F.col("cluster_time") >= F.col("_newest") - F.expr(LATENESS_LIMIT)))
            .select(events.columns))


def hourly_counts(events: DataFrame) -> DataFrame:
    """Events per hour of source time and operation; the rows of several batches add up."""
    counts = events.groupBy(F.window("cluster_time", "1 hour").alias("w")).agg(
        *[F.count_if(F.col("op") == op).alias(name) for op, name in COUNTED.items()],
        F.count(F.lit(1)).alias("total"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         *COUNTED.values(), "total")


def count_batch(events: DataFrame, batch_id: int, root: str) -> None:
    """Write the hourly counts of one landed batch under ``root``, without events that are too late."""
    spark, seen = events.sparkSession, f"{root}/newest"
    before = None
    if has_batches(spark, seen):
        before = read_batches(spark, seen).where(F.col(BATCH_COLUMN) < batch_id).agg(F.max("newest")).first()[0]
    write_batch(events.agg(F.max("cluster_time").alias("newest")), seen, batch_id)
    write_batch(hourly_counts(timely_events(events, before)), f"{root}/counts", batch_id)


def added_counts(counts: DataFrame) -> DataFrame:
    """The hourly counts of all batches."""
    return counts.groupBy("window_start", "window_end").agg(
        *[F.sum(name).alias(name) for name in [*COUNTED.values(), "total"]])


def inserted_revenue(events: DataFrame) -> DataFrame:
    """New orders and their amounts per UTC day of source time; the rows of several batches add up."""
    amount = F.col("doc_total_amount")
    return (events.where(F.col("op") == "insert").groupBy(utc_date("cluster_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("new_orders"),
                 F.sum(F.when(amount.isNull() | F.isnan(amount), F.lit(0.0))
                       .otherwise(amount)).alias("inserted_amount")))


def enrich_changes(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Insert, update and replace events with the customer's name and region.

    A left join on the exact customer id; ``customers`` is a stored table with
    one row per customer_id.
    """
    lookup = customers.select(F.col("customer_id").alias("_cid"), "customer_name", "region")
    joined = events.where(F.col("op") != "delete").join(lookup, F.col("doc_customer_id") == F.col("_cid"), "left")
    return joined.select("change_id", "order_id", "op", "cluster_time",
                         F.col("doc_customer_id").alias("customer_id"), "customer_name",
                         "region", F.col("doc_total_amount").alias("total_amount"))


# --- SQL checks (DuckDB) ----------------------------------------------------

CHANGE_FEED_BRONZE_SQL = "SELECT DISTINCT * FROM order_changes"

HOURLY_CHANGE_COUNTS_SQL = """WITH ev AS (
  SELECT * FROM (SELECT DISTINCT * FROM order_changes)
  QUALIFY cluster_time >= coalesce(max(cluster_time) OVER (
    ORDER BY arrival_time RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
    cluster_time) - INTERVAL 7 DAY)
SELECT time_bucket(INTERVAL 1 HOUR, cluster_time) AS window_start,
       time_bucket(INTERVAL 1 HOUR, cluster_time) + INTERVAL 1 HOUR AS window_end,
       count(*) FILTER (WHERE op = 'insert') AS inserts,
       count(*) FILTER (WHERE op = 'update') AS updates,
       count(*) FILTER (WHERE op = 'replace') AS replaces,
       count(*) FILTER (WHERE op = 'delete') AS deletes,
       count(*) AS total
FROM ev GROUP BY ALL"""

DAILY_INSERTED_REVENUE_SQL = """WITH ev AS (SELECT DISTINCT * FROM order_changes)
SELECT (cluster_time AT TIME ZONE 'UTC')::DATE AS day, count(*) AS new_orders,
       sum(CASE WHEN doc_total_amount IS NULL OR isnan(doc_total_amount) THEN 0.0
                ELSE doc_total_amount END) AS inserted_amount
FROM ev WHERE op = 'insert' GROUP BY ALL"""
