"""Streaming jobs over a source folder, run to completion on the data present.

Each job reads its collection as a file stream, runs with an ``availableNow``
trigger (process everything there, then stop) and keeps its tables and its
checkpoint in the folder's lake, so running it again resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.plans.customers import stored_customers
from orderlake.plans.exports import INGEST_COLUMNS, ingest_export_lines
from orderlake.sources import tables
from orderlake.sources.store import lake
from orderlake.streaming.change_feed import (
    added_counts, count_batch, enrich_changes, follow_batches, inserted_revenue, land_change_feed, landed_changes,
    run_stream,
)
from orderlake.streaming.current_orders import CurrentOrdersSync
from orderlake.streaming.sinks import read_batches, write_batch


def _changes_stream(spark, folder):
    return tables.stream_collection(spark, folder, "order_changes")


def _root(spark, folder, job):
    return f"{lake(spark, folder).root}/streams/{job}"


def _landed(spark, folder) -> str:
    """Land the changes present and return the path of the bronze change table, which all reports share."""
    root = _root(spark, folder, "change_feed_bronze")
    land_change_feed(_changes_stream(spark, folder), f"{root}/table", f"{root}/checkpoint")
    return f"{root}/table"


def change_feed_bronze_append_job(spark: SparkSession, folder: str) -> DataFrame:
    return landed_changes(spark, _landed(spark, folder))


def hourly_change_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    root = _root(spark, folder, "hourly_changes")
    follow_batches(spark, _landed(spark, folder), f"{root}/counts",
                   lambda new, batch_id: count_batch(new, batch_id, root))
    return added_counts(read_batches(spark, f"{root}/counts"))


def daily_inserted_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    revenue = f"{_root(spark, folder, 'daily_inserted_revenue')}/by_batch"
    follow_batches(spark, _landed(spark, folder), revenue,
                   lambda new, batch_id: write_batch(inserted_revenue(new), revenue, batch_id))
    return read_batches(spark, revenue).groupBy("day").agg(
        F.sum("new_orders").alias("new_orders"), F.sum("inserted_amount").alias("inserted_amount"))


def change_enrichment_with_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    enriched, customers = f"{_root(spark, folder, 'change_enrichment')}/by_batch", stored_customers(spark, folder)
    follow_batches(spark, _landed(spark, folder), enriched,
                   lambda new, batch_id: write_batch(enrich_changes(new, customers), enriched, batch_id))
    return read_batches(spark, enriched).drop("batch_id")


def _synced(spark, folder) -> CurrentOrdersSync:
    root = _root(spark, folder, "current_orders")
    sync = CurrentOrdersSync(spark, f"{root}/store")
    sync.initialize(tables.order_docs(spark, folder))
    sync.run(_changes_stream(spark, folder), f"{root}/checkpoint")
    return sync


def orders_current_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    return _synced(spark, folder).current_orders()


def live_status_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return _synced(spark, folder).status_counts()


def change_feed_silver_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    return _synced(spark, folder).order_lines()


def ingest_export_stream(lines: DataFrame, bronze: str, quarantine: str, checkpoint: str,
                         available_now: bool = True):
    """Land good export documents in bronze and bad lines in quarantine.

    The file source's log records each consumed file, so a file offered
    again is skipped; each micro-batch's output is written under its batch
    id, so a replayed batch replaces its own earlier output.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        good, bad = ingest_export_lines(batch)
        write_batch(good, bronze, batch_id)
        write_batch(bad, quarantine, batch_id)
        batch.unpersist()
    return run_stream(lines, sink, checkpoint, available_now)


def export_files_stream_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    root = _root(spark, folder, "export_files")
    ingest_export_stream(tables.stream_collection(spark, folder, "order_export_lines"),
                         f"{root}/bronze", f"{root}/quarantine", f"{root}/checkpoint")
    return read_batches(spark, f"{root}/bronze").select(*INGEST_COLUMNS)
