"""Prepares the documents of a folder for language-model training, stage by stage.

    python corpus_pipeline.py <source folder>

Each stage takes what the one before it kept, and its result is written to the
session's shared folder before the next one reads it, so a stopped run loses at
most one stage and no stage depends on the memory of another.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import text as tx
from orderlake.llm.passage_index import repeated_passages, without_passages
from orderlake.llm.quality_trees import score_quality, train_quality
from orderlake.llm.sequence_packing import sequence_packing
from orderlake.llm.shingle_join import shingle_classes
from orderlake.llm.source_mixing import mix_sources
from orderlake.session import build_session, saved, scratch_path


def set_aside(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """The documents with all columns but id and text under names that no operator uses, and these names."""
    names = {c: f"_column_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    return docs.withColumnsRenamed(names), names


def restored(rows: DataFrame, docs: DataFrame, names: dict[str, str]) -> DataFrame:
    """The columns of ``docs``, in their order and with their own names."""
    return rows.select(*[F.col(names.get(c, c)).alias(c) for c in docs.columns])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts.

    Null and empty texts are judged by their statistics like any other, and equal texts alike.
    """
    trees = train_quality(docs, tx.read_table(spark, sf_dir, "labels"))
    plain, names = set_aside(docs)
    return restored(score_quality(plain, trees).where("predicted = 1"), docs, names)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each class of near duplicates; texts without a word resemble nothing and stay."""
    copies = saved(shingle_classes(docs).where("doc_id != component_id").select("doc_id"))
    return docs.join(tx.broadcast_within(copies), "doc_id", "left_anti").select(*[f"`{c}`" for c in docs.columns])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the long passages of earlier documents; those that lose every word go.

    Null and empty texts stay. ``n_chars``, where there is such a column, follows the text.
    """
    plain, names = set_aside(docs)
    kept = without_passages(plain, repeated_passages(plain)).where("n_removed = 0 or n_removed < n_words")
    if "n_chars" in names:
        size = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col(names["n_chars"]))
        kept = kept.withColumn(names["n_chars"], size)
    return restored(kept, docs, names)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their ``position`` in an order that keeps the sources at their target weights.

    Documents without a source form a source of their own. A column named ``position`` is replaced.
    """
    return mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's pieces in training sequences, which follow the mix.

    A null or empty text is a single end token.
    """
    return sequence_packing(docs, order="position")


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_each),
    ("substring dedup", cut_repeated_passages),
    ("mixing sources to target weights", mix_by_source),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces."""
    docs = tx.read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"corpus-stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(build_session(), sys.argv[1]).groupBy().agg(
        F.count_distinct("sequence_id").alias("sequences"), F.sum("length").alias("ids")).show()
