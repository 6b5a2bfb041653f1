"""Nightly JSON exports: ingest, quarantine, merge into bronze, incremental loads.

Good export lines become order documents; bad ones are kept, with a reason,
in a quarantine table so no line is silently lost. Merging keeps, per
order_id, the document with the greatest oid among bronze and the exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.latest import newest_per_key
from orderlake.sources import tables
from orderlake.sources.export_json import classify_lines, read_documents
from orderlake.sources.schemas import ORDER_DOC_COLUMNS
from orderlake.sources.store import TableStore, lake, publish

INGEST_COLUMNS = ["line_id"] + ORDER_DOC_COLUMNS
QUARANTINE_COLUMNS = ["line_id", "file_name", "line_no", "line", "reason"]


def ingest_export_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split export lines into (good documents, quarantined lines)."""
    classified = classify_lines(lines)
    good = read_documents(classified).select(*INGEST_COLUMNS)
    bad = classified.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    return good, bad


def export_documents(lines: DataFrame) -> DataFrame:
    return ingest_export_lines(lines)[0]


def export_quarantine(lines: DataFrame) -> DataFrame:
    return ingest_export_lines(lines)[1]


def merge_documents(bronze: DataFrame, incoming: DataFrame) -> DataFrame:
    """One document per non-NULL order_id: the greatest oid across both inputs.

    Deterministic in its inputs, so applying the same documents again gives
    the same table. Oids are unique per document, so equal oids are copies.
    """
    both = bronze.select(*ORDER_DOC_COLUMNS).unionByName(incoming.select(*ORDER_DOC_COLUMNS))
    return newest_per_key(both, "order_id", "_id").select(*ORDER_DOC_COLUMNS)


def merge_into_bronze(store: TableStore, incoming: DataFrame, layer: str = "bronze",
                      name: str = "bronze_orders") -> str:
    """Upsert documents into a stored bronze table by order_id."""
    merged = merge_documents(store.read(layer, name), incoming)
    return store.write(merged, layer, name)


def append_new_documents(store: TableStore, batch: DataFrame, layer: str = "bronze",
                         name: str = "bronze_orders") -> str:
    """Append the batch's documents whose ``_id`` is not landed yet.

    The stored table itself is the progress record: each committed append
    adds its ids, so a restarted or repeated batch finds them and lands
    nothing twice, and a batch that failed before committing lands in full
    when run again. Exact repeats within the batch land once. Only landed ids
    at or above the batch's smallest id are compared, which the Parquet
    statistics of an oid-ordered table turn into skipped row groups.
    """
    docs = batch.select(*ORDER_DOC_COLUMNS).dropDuplicates(["_id"])
    if store.exists(layer, name):
        smallest = batch.agg(F.min("_id")).first()[0]
        if smallest is None:
            return store.path(layer, name)
        landed = store.read(layer, name).select("_id").where(F.col("_id") >= F.lit(smallest))
        docs = docs.join(landed, "_id", "left_anti")
    return store.append(docs.select(*ORDER_DOC_COLUMNS), layer, name)


# --- jobs over a source folder --------------------------------------------

def _ingest(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    good, bad = ingest_export_lines(tables.export_lines(spark, folder))
    return (publish(spark, folder, good, "bronze", "export_documents"),
            publish(spark, folder, bad, "quarantine", "export_lines"))


def export_lines_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Land good documents in bronze and bad lines in quarantine; returns the documents."""
    return _ingest(spark, folder)[0]


def export_lines_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    """As the ingest; returns the quarantined lines."""
    return _ingest(spark, folder)[1]


def landed_orders(spark: SparkSession, folder: str) -> TableStore:
    """The folder's store with its bronze orders, which are landed if they are not there yet."""
    store = lake(spark, folder)
    if not store.exists("bronze", "bronze_orders"):
        store.write(tables.order_docs(spark, folder), "bronze", "bronze_orders")
    return store


def bronze_orders_merge_exports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the export documents into the bronze orders."""
    store = landed_orders(spark, folder)
    merge_into_bronze(store, export_documents(tables.export_lines(spark, folder)))
    return store.read("bronze", "bronze_orders")


def bronze_orders_incremental_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Land the order documents that an earlier run has not landed.

    They have a table of their own: a merge drops replaced documents from ``bronze_orders``, which
    would then look as if they had not landed.
    """
    store, name = lake(spark, folder), "orders_by_batch"
    append_new_documents(store, tables.order_docs(spark, folder), "bronze", name)
    return store.read("bronze", name)


# --- SQL checks (DuckDB) ----------------------------------------------------

# Loading every batch once: each distinct document id exactly once.
INCREMENTAL_BRONZE_SQL = "SELECT DISTINCT * FROM order_docs"
