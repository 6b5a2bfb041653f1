"""Batch analytics over the orders change feed.

Redelivered events are identical rows with the same change_id. Where the
analysis is per order, duplicates are removed inside the per-order window
(copies sort next to each other), so one shuffle by order_id serves both the
deduplication and the sequence logic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.sources import tables


def seconds_between(start, end):
    """Exact seconds from one timestamp to another, fractions included."""
    return (F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))) / F.lit(1_000_000.0)


def late_change_events(changes: DataFrame, max_delay_seconds: int = 3600) -> DataFrame:
    """Distinct events that reached the feed more than the allowed delay late."""
    delay = seconds_between("cluster_time", "arrival_time")
    late = changes.where(delay > F.lit(float(max_delay_seconds))).select(
        "change_id", "order_id", "op", "cluster_time", "arrival_time",
        delay.alias("delay_seconds"))
    return late.dropDuplicates(["change_id"])


def ordered_events(changes: DataFrame) -> tuple[DataFrame, Window]:
    """Events without redeliveries, with the per-order source-order window."""
    seq = Window.partitionBy("order_id").orderBy("cluster_time", "change_id")
    marked = changes.withColumn("_prev_change", F.lag("change_id").over(seq))
    distinct = marked.where(F.col("_prev_change").isNull()
                            | (F.col("_prev_change") != F.col("change_id"))).drop("_prev_change")
    return distinct, seq


def order_status_transitions(changes: DataFrame) -> DataFrame:
    """How often orders move from one status to a different next status."""
    kept = changes.where(F.col("op") != "delete").select(
        "order_id", "cluster_time", "change_id", "doc_status")
    events, seq = ordered_events(kept)
    prev = F.lag(F.struct(F.col("doc_status").alias("s"))).over(seq)
    with_prev = events.withColumn("_prev", prev)
    moves = with_prev.where(F.col("_prev").isNotNull()
                            & ~F.col("_prev.s").eqNullSafe(F.col("doc_status")))
    return (moves.groupBy(F.col("_prev.s").alias("from_status"),
                          F.col("doc_status").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("transitions")))


def order_time_to_ship(changes: DataFrame) -> DataFrame:
    """Hours from an order's first insert to its first later Shipped update."""
    inserted = (changes.where(F.col("op") == "insert").groupBy("order_id")
                .agg(F.min("cluster_time").alias("inserted_at")))
    shipped = changes.where(F.col("op").isin("update", "replace")
                            & (F.col("doc_status") == "Shipped")) \
        .select("order_id", F.col("cluster_time").alias("_t"))
    firsts = (shipped.join(inserted, "order_id")
              .where(F.col("_t") >= F.col("inserted_at"))
              .groupBy("order_id", "inserted_at").agg(F.min("_t").alias("shipped_at")))
    return firsts.select("order_id", "inserted_at", "shipped_at",
                         (seconds_between("inserted_at", "shipped_at") / F.lit(3600.0))
                         .alias("hours"))


def late_change_events_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_change_events(tables.order_changes(spark, folder))


def order_status_transitions_job(spark: SparkSession, folder: str) -> DataFrame:
    return order_status_transitions(tables.order_changes(spark, folder))


def order_time_to_ship_job(spark: SparkSession, folder: str) -> DataFrame:
    return order_time_to_ship(tables.order_changes(spark, folder))


# --- SQL checks (DuckDB) ----------------------------------------------------

DISTINCT_CHANGES_CTE = "ev AS (SELECT DISTINCT * FROM order_changes)"

LATE_CHANGE_EVENTS_SQL = f"""WITH {DISTINCT_CHANGES_CTE}
SELECT change_id, order_id, op, cluster_time, arrival_time,
       (epoch_us(arrival_time) - epoch_us(cluster_time)) / 1e6 AS delay_seconds
FROM ev WHERE epoch_us(arrival_time) - epoch_us(cluster_time) > 3600 * 1e6"""

ORDER_STATUS_TRANSITIONS_SQL = f"""WITH {DISTINCT_CHANGES_CTE},
s AS (SELECT doc_status,
             lag(doc_status) OVER w AS prev_status,
             lag(change_id) OVER w AS prev_id
      FROM ev WHERE op <> 'delete'
      WINDOW w AS (PARTITION BY order_id ORDER BY cluster_time, change_id))
SELECT prev_status AS from_status, doc_status AS to_status, count(*) AS transitions
FROM s WHERE prev_id IS NOT NULL AND prev_status IS DISTINCT FROM doc_status
GROUP BY ALL"""

ORDER_TIME_TO_SHIP_SQL = f"""WITH {DISTINCT_CHANGES_CTE},
i AS (SELECT order_id, min(cluster_time) AS inserted_at FROM ev WHERE op = 'insert'
      GROUP BY order_id),
s AS (SELECT i.order_id, i.inserted_at, min(e.cluster_time) AS shipped_at
      FROM i JOIN ev e ON e.order_id = i.order_id
      WHERE e.op IN ('update', 'replace') AND e.doc_status = 'Shipped'
        AND e.cluster_time >= i.inserted_at
      GROUP BY ALL)
SELECT order_id, inserted_at, shipped_at,
       (epoch_us(shipped_at) - epoch_us(inserted_at)) / 3.6e9 AS hours
FROM s"""
