"""Counting documents and their lengths in flat token files without an index.

A file holds token ids of a fixed width one after another; each document ends
with an end id. Files are cut into blocks, each block is searched for end ids
with numpy, and a prefix scan over the blocks of a file (how many ends came
before, and where the last one was) joins documents that span blocks.

An empty file has no documents. A document without an end at the end of a file
is counted with ``complete`` false. A file must be smaller than 2 GB, the most
that Spark reads as one value, and hold whole ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm import text as tx

BLOCK_IDS = 1 << 20


def token_documents(spark: SparkSession, path: str, end_id: int, id_bytes: int = 2,
                    block_ids: int = BLOCK_IDS) -> DataFrame:
    """(file, document, start, n_tokens, complete) of every document of the files under ``path``.

    ``document`` counts from 0 in each file, ``start`` is the place of its first
    id, and ``n_tokens`` leaves out the end id.
    """
    tx.prepare(spark)
    size = block_ids * id_bytes
    files = spark.read.format("binaryFile").load(path).select(
        F.element_at(F.split("path", "/"), -1).alias("file"), (F.col("length") / id_bytes).cast("long").alias("ids"),
        F.expr("assert_true(length % {0} = 0, 'a token file must hold whole ids')".format(id_bytes)).alias("ok"),
        "content")
    blocks = (files.where("ok is null and ids > 0")
              .withColumn("block", F.explode(F.expr(f"sequence(0L, (ids - 1) div {block_ids})")))
              .select("file", "ids", "block",
                      F.expr(f"substring(content, cast(block * {size} + 1 as int), {size})").alias("part")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = [np.flatnonzero(np.frombuffer(part.as_buffer(), f"<u{id_bytes}") == end_id) + block * block_ids
                    for part, block in zip(batch.column(3), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(ends, pa.list_(pa.int64()))],
                                             ["file", "ids", "block", "ends"])

    found = blocks.mapInArrow(search, "file string, ids long, block long, ends array<long>")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    scanned = found.select(
        "file", "ids", "ends", F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("earlier"),
        F.coalesce(F.max(F.array_max("ends")).over(before), F.lit(-1)).alias("last_end"),
        (F.lead("block").over(Window.partitionBy("file").orderBy("block")).isNull()).alias("closing"))
    open_end = F.col("closing") & (F.coalesce(F.array_max("ends"), "last_end") < F.col("ids") - 1)
    stops = F.when(open_end, F.concat("ends", F.array("ids"))).otherwise(F.col("ends"))
    start = F.when(F.col("place") == 0, F.col("last_end")).otherwise(F.get("stops", F.col("place") - 1)) + 1
    return (scanned.withColumn("stops", stops).select("*", F.posexplode("stops").alias("place", "stop"))
            .select("file", (F.col("earlier") + F.col("place")).alias("document"), start.alias("start"),
                    (F.col("stop") - start).alias("n_tokens"), (F.col("stop") < F.col("ids")).alias("complete")))
