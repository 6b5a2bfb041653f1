"""Idempotent micro-batch sinks.

A replayed micro-batch (after a failure between writing and committing)
must not land twice. These sinks write each batch to its own partition,
``batch_id=<n>``, with overwrite, so a replay replaces its own earlier
output. Readers combine the batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BATCH_COLUMN = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet",
                partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows under ``batch_id=<n>``, replacing a replay."""
    (df.write.format(fmt).mode("overwrite").partitionBy(*(partition_by or []))
     .save(f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id}"))


def has_batches(spark: SparkSession, path: str) -> bool:
    """Whether any micro-batch has been written."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def complete_batches(spark: SparkSession, path: str) -> list[int]:
    """The ids of the batches whose write has finished, in order."""
    if not has_batches(spark, path):
        return []
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [status.getPath() for status in fs.listStatus(folder)]
    return sorted(int(p.getName().split("=")[1]) for p in found
                  if p.getName().startswith(f"{BATCH_COLUMN}=") and fs.exists(hadoop.Path(p, "_SUCCESS")))


def read_batches(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame:
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
