"""Readers of the raw collections stored as files.

A *source folder* holds one Parquet file (or folder) per collection, named
``<collection>.parquet``. Every reader applies the declared schema, so scans
prune columns and push filters into Parquet without a schema-inference pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.sources import schemas

COLLECTION_SCHEMAS = {
    "order_docs": schemas.ORDER_DOC,
    "customer_docs": schemas.CUSTOMER_DOC,
    "order_changes": schemas.ORDER_CHANGE,
    "order_export_lines": schemas.EXPORT_LINE,
    "state_regions": schemas.STATE_REGION,
    "shop_customers": schemas.SHOP_CUSTOMER,
    "shop_purchases": schemas.SHOP_PURCHASE,
}


def collection_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_collection(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one collection of ``folder`` with its declared schema."""
    return spark.read.schema(COLLECTION_SCHEMAS[name]).parquet(collection_path(folder, name))


def order_docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_collection(spark, folder, "order_docs")


def customer_docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_collection(spark, folder, "customer_docs")


def order_changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_collection(spark, folder, "order_changes")


def export_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_collection(spark, folder, "order_export_lines")


def state_regions(spark: SparkSession, folder: str) -> DataFrame:
    return read_collection(spark, folder, "state_regions")


def shop_customers(spark: SparkSession, folder: str) -> DataFrame:
    return read_collection(spark, folder, "shop_customers")


def shop_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return read_collection(spark, folder, "shop_purchases")


def stream_collection(spark: SparkSession, folder: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one collection of ``folder`` as a file stream.

    The collection may be one file or a folder of part files; new files are
    picked up as they appear, however old they are, and the stream's checkpoint
    records which were consumed. The path is given as a pattern, since Spark
    streams a plain path only if it is a folder.
    """
    reader = spark.readStream.schema(COLLECTION_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.option("maxFileAge", "36500d").parquet(f"{folder.rstrip('/')}/{name}.parque[t]")
