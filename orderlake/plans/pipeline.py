"""Bronze loads, the gold clustering job and the full refresh.

The full refresh lands both collections as bronze, builds the three silver
tables from the stored bronze and the three gold tables from the stored
silver, each write replacing the previous copy, and writes the gold tables
already clustered (by status and by product_id), so no second rewrite pass
is needed. Every step reads only tables written by an earlier step, so a
rerun, or a restart after a stop anywhere, ends with the same eight tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.layout import cluster_by
from orderlake.plans.exports import export_documents, merge_into_bronze
from orderlake.plans.gold import (
    GOLD_CLUSTERING, REPORT_AS_OF, gold_customer_kpis, gold_orders_analytics, gold_sales_metrics,
)
from orderlake.plans.silver import (
    silver_customer_orders, silver_customers, silver_orders, silver_orders_build_job,
)
from orderlake.sources import schemas, tables
from orderlake.sources.store import TableStore, lake, publish

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"


def scan_documents(spark: SparkSession, source: str, schema, fmt: str = "parquet",
                   options: dict | None = None) -> DataFrame:
    """Read a document collection with a declared schema.

    ``fmt`` is any Spark source: ``parquet`` or ``json`` for dumps, or a
    document-database connector's format name with its connection
    ``options`` (supplied by the caller, never stored here).
    """
    reader = spark.read.format(fmt).schema(schema)
    if options:
        reader = reader.options(**options)
    return reader.load(source) if source else reader.load()


def load_bronze(store: TableStore, docs: DataFrame, name: str) -> str:
    """Land a raw snapshot unchanged, replacing the previous copy."""
    return store.write(docs, BRONZE, name)


def cluster_gold(store: TableStore, df: DataFrame, name: str, num_files: int | None = None) -> str:
    """Write a gold table clustered by its filter column."""
    return store.write(cluster_by(df, [GOLD_CLUSTERING[name]], num_files), GOLD, name)


def recluster_gold(store: TableStore, name: str, num_files: int | None = None) -> str:
    """Rewrite a stored gold table clustered by its filter column; rows are unchanged."""
    return cluster_gold(store, store.read(GOLD, name), name, num_files)


def run_full_refresh(spark: SparkSession, orders_source: str, customers_source: str,
                     store_root: str, fmt: str = "parquet", source_format: str = "parquet",
                     as_of: str = REPORT_AS_OF, gold_files: int | None = None,
                     export_lines: DataFrame | None = None) -> DataFrame:
    """Refresh bronze, silver and gold from the two collections.

    ``export_lines``, lines of export files, are merged into the bronze orders
    first, so that silver and gold reflect each order's newest document.
    Returns one row per stored table with its row count.
    """
    store = TableStore(spark, store_root, fmt)
    load_bronze(store, scan_documents(spark, orders_source, schemas.ORDER_DOC, source_format),
                "bronze_orders")
    if export_lines is not None:
        merge_into_bronze(store, export_documents(export_lines))
    load_bronze(store, scan_documents(spark, customers_source, schemas.CUSTOMER_DOC,
                                      source_format), "bronze_customers")
    store.write(silver_orders(store.read(BRONZE, "bronze_orders")), SILVER, "silver_orders")
    store.write(silver_customers(store.read(BRONZE, "bronze_customers")), SILVER,
                "silver_customers")
    store.write(silver_customer_orders(store.read(SILVER, "silver_orders"),
                                       store.read(SILVER, "silver_customers")),
                SILVER, "silver_customer_orders")
    lines = store.read(SILVER, "silver_orders")
    cluster_gold(store, gold_orders_analytics(lines), "gold_orders_analytics", gold_files)
    cluster_gold(store, gold_sales_metrics(lines), "gold_sales_metrics", gold_files)
    store.write(gold_customer_kpis(store.read(SILVER, "silver_customers"), as_of), GOLD,
                "gold_customer_kpis")
    return stored_row_counts(store)


STORED_TABLES = [
    (BRONZE, "bronze_orders"), (BRONZE, "bronze_customers"),
    (SILVER, "silver_orders"), (SILVER, "silver_customers"), (SILVER, "silver_customer_orders"),
    (GOLD, "gold_orders_analytics"), (GOLD, "gold_sales_metrics"), (GOLD, "gold_customer_kpis"),
]


def stored_row_counts(store: TableStore) -> DataFrame:
    counts = None
    for layer, name in STORED_TABLES:
        one = store.read(layer, name).agg(F.count(F.lit(1)).alias("row_count")) \
            .select(F.lit(name).alias("table_name"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts


def clean_up_tables(store: TableStore, names: list[tuple[str, str]]) -> DataFrame:
    """Remove the replaced copies of stored tables; current copies stay, however old they are.

    Returns each table's row count and how many copies are left: more than one
    if an earlier run of the library wrote copies, which it does not delete.
    """
    counts = None
    for layer, name in names:
        store.remove_replaced(layer, name)
        one = store.read(layer, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.lit(len(store.copies(layer, name))).cast("int").alias("copies_left"))
        counts = one if counts is None else counts.unionByName(one)
    return counts


# --- jobs over a source folder --------------------------------------------

def bronze_orders_load_job(spark: SparkSession, folder: str) -> DataFrame:
    return publish(spark, folder, tables.order_docs(spark, folder), BRONZE, "bronze_orders")


def bronze_customers_load_job(spark: SparkSession, folder: str) -> DataFrame:
    return publish(spark, folder, tables.customer_docs(spark, folder), BRONZE, "bronze_customers")


def gold_tables_zorder_job(spark: SparkSession, folder: str) -> DataFrame:
    """Recluster the stored gold tables; those that are missing are built first."""
    store, builds = lake(spark, folder), {"gold_orders_analytics": gold_orders_analytics,
                                          "gold_sales_metrics": gold_sales_metrics}
    missing = [name for name in builds if not store.exists(GOLD, name)]
    lines = silver_orders_build_job(spark, folder) if missing else None
    for name in missing:
        store.write(builds[name](lines), GOLD, name)
    for name in builds:
        recluster_gold(store, name)
    return store.read(GOLD, "gold_sales_metrics")


def full_refresh_run_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_full_refresh(spark, tables.collection_path(folder, "order_docs"),
                            tables.collection_path(folder, "customer_docs"),
                            lake(spark, folder).root)


# --- SQL checks (DuckDB) ----------------------------------------------------

BRONZE_ORDERS_SQL = "SELECT * FROM order_docs"
BRONZE_CUSTOMERS_SQL = "SELECT * FROM customer_docs"
