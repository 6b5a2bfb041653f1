"""A manifest of a dataset: one digest for all documents, and a proof for each of them.

Every document is a leaf. The leaves of a language, ordered by doc_id, form a
binary tree: every two consecutive nodes become the digest of both, a last one
alone the digest of itself, until one remains. The languages' top digests form
one more tree, whose top is the digest of the dataset.

Trees are stored as records ``digest -> children``, each covering up to HEIGHT
levels, so that a dataset of a billion documents needs three tables of records.
Requests for leaves descend from the top: at each record, a digit of the leaf's
rank selects a child, and the digests beside the way are collected. The segments
are put together in reverse, from the leaf upwards. Requests that share a record
read it once.

Columns may be null, texts empty, and rows may repeat: equal rows are leaves of
their own, side by side. An empty table has no leaves and gives no rows. Other
columns than doc_id, source, lang, n_chars and text are not part of a leaf.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm import text as tx
from orderlake.session import saved

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
HEIGHT = 10  # levels in one record, which so holds at most 1024 children
_PART_BITS = 33  # monotonically_increasing_id keeps the partition above these bits


@dataclass
class Forest:
    """Trees as records by tier (the lowest first), with the top digest of each tree."""

    tiers: list[DataFrame]  # tree, rank, levels, above, children, digest
    tops: DataFrame  # tree, tier, digest
    height: int


def leaf_digest(values: dict[str, Column]) -> Column:
    """The digest of a document's fields, each with its length in front, so that no two can be confused."""

    def part(value: Column) -> Column:
        shown = value.cast("string")
        return F.when(value.isNull(), "-").otherwise(
            F.concat(F.octet_length(shown).cast("string"), F.lit(":"), shown))

    return F.sha2(F.concat(*[part(values[name]) for name in FIELDS]), 256)


def ranked(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add each node's ``rank`` in its tree, from 0, and the tree's number of nodes ``n``.

    Nodes are sorted in ranges over all partitions; only the ranges are counted
    together, so a tree may hold any share of the nodes.
    """
    place = saved(saved(nodes).repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                  .withColumn("_place", F.monotonically_increasing_id()))
    place = place.withColumn("_part", F.shiftright("_place", _PART_BITS))
    tree = Window.partitionBy("tree")
    runs = (place.groupBy("tree", "_part").agg(F.min("_place").alias("_first"), F.count("*").alias("_n"))
            .select("tree", "_part", "_first", F.sum("_n").over(tree).alias("n"),
                    (F.sum("_n").over(tree.orderBy("_part")) - F.col("_n")).alias("_before")))
    return place.join(runs, ["tree", "_part"]).select(
        *nodes.columns, (F.col("_place") - F.col("_first") + F.col("_before")).alias("rank"), "n")


def level_above(nodes: Column) -> Column:
    """The digests of every two consecutive digests of an array."""
    return F.transform(F.sequence(F.lit(0), F.size(nodes) - 1, F.lit(2)), lambda i: F.sha2(
        F.concat(F.get(nodes, i), F.coalesce(F.get(nodes, i + 1), F.lit(""))), 256))


def grow(nodes: DataFrame, height: int = HEIGHT) -> Forest:
    """Build the trees over nodes (tree, rank, n, digest)."""
    levels = F.when(F.col("n") > 1, F.length(F.bin(F.col("n") - 1))).otherwise(0)
    nodes = nodes.select("tree", "rank", levels.alias("above"), "digest")
    most = nodes.agg(F.max("above")).first()[0] or 0
    tiers = []
    for _ in range(max(1, -(-most // height))):
        children = F.transform(F.sort_array(F.collect_list(F.struct("rank", "digest"))), lambda c: c["digest"])
        steps = F.filter(F.sequence(F.lit(1), F.lit(height)), lambda i: i <= F.col("above"))
        top = F.aggregate(steps, F.col("children").cast("array<string>"),
                          lambda row, _: level_above(row).cast("array<string>"))
        records = saved(nodes.groupBy("tree", F.shiftright("rank", height).alias("rank"), "above")
                        .agg(children.alias("children"))
                        .select("tree", "rank", "above", F.least("above", F.lit(height)).alias("levels"),
                                "children", F.get(top, F.lit(0)).alias("digest")))
        tiers.append(records)
        nodes = records.where(F.col("above") > height).select(
            "tree", "rank", (F.col("above") - height).alias("above"), "digest")
    tops = [records.where(F.col("above") <= height).select("tree", F.lit(tier).alias("tier"), "digest")
            for tier, records in enumerate(tiers)]
    return Forest(tiers, saved(reduce(DataFrame.union, tops)), height)


def digest_of(*digests: str) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def ways_up(children: list[str], levels: int) -> list[list[str]]:
    """For each child, the digests beside its way to the record's top, marked ``<`` left or ``>`` right of it.

    A node without another beside it gives an empty step.
    """
    rows = [children]
    for _ in range(levels):
        below = rows[-1]
        rows.append([digest_of(*below[i:i + 2]) for i in range(0, len(below), 2)])
    ways = []
    for i in range(len(children)):
        way = []
        for row in rows[:-1]:
            other = i ^ 1
            way.append(("<" if other < i else ">") + row[other] if other < len(row) else "")
            i >>= 1
        ways.append(way)
    return ways


def fold(digest: str, way: list[str]) -> str:
    """The top digest that a leaf leads to along its way."""
    for step in way:
        digest = digest_of(step[1:], digest) if step[:1] == "<" else digest_of(digest, step[1:])
    return digest


def to_children(records: DataFrame, height: int) -> DataFrame:
    """From each record on the way (tree, rank, way, levels, children) to its children."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ways = [way + row["way"] for way in ways_up(row["children"], row["levels"])]
                first = row["rank"] << height
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["tree"]] * len(ways), pa.string()),
                     pa.array(range(first, first + len(ways)), pa.int64()),
                     pa.array(row["children"], pa.string()), pa.array(ways, pa.list_(pa.string()))],
                    ["tree", "rank", "digest", "way"])

    return records.mapInArrow(step, "tree string, rank long, digest string, way array<string>")


def descend(forest: Forest, ways: DataFrame, wanted: DataFrame) -> DataFrame:
    """Follow requests (tree, rank) down to the lowest records.

    ``ways`` gives for each tree the way from its top to the top of the dataset.
    Returns (tree, rank, way, levels, children) of the records above the wanted leaves.
    """
    wanted = wanted.select("tree", "rank")
    reached = None
    for tier in reversed(range(len(forest.tiers))):
        here = forest.tops.where(F.col("tier") == tier).join(ways, "tree").select(
            "tree", F.lit(0).cast("long").alias("rank"), "digest", "way")
        if reached is not None:
            here = here.union(reached)
        asked = wanted.select("tree", F.shiftright("rank", forest.height * (tier + 1)).alias("rank")).distinct()
        records = forest.tiers[tier].select("digest", "levels", "children").dropDuplicates(["digest"])
        here = (here.join(asked, ["tree", "rank"], "left_semi").join(records, "digest")
                .select("tree", "rank", "way", "levels", "children"))
        reached = to_children(here, forest.height)
    return here


def answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The proof of each asked leaf and the top digest that its presented version leads to."""
    names = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    for batch in batches:
        for row in batch.to_pylist():
            ways, out = ways_up(row["children"], row["levels"]), []
            for leaf in row["asked"]:
                way = ways[leaf["child"]] + row["way"]
                top = fold(leaf["presented"], way)
                out.append((leaf["doc_id"], leaf["digest"], row["subroot"], row["root"],
                            digest_of(*[step[1:] for step in way]), top, top == row["root"]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in
                 zip(zip(*out), [pa.int64(), *[pa.string()] * 5, pa.bool_()])], names)


def dataset_manifest(docs: DataFrame, presented: dict[str, Column] | None = None,
                     height: int = HEIGHT) -> DataFrame:
    """Digests and proofs of all documents, and whether their presented versions verify.

    ``presented`` replaces fields of the documents that are checked against the
    manifest; by default they are checked as they are. The proof is given as the
    digest of all digests beside the leaf's way, from the leaf upwards.
    """
    tx.prepare(docs.sparkSession)
    fields = {name: F.col(name) for name in FIELDS}
    leaves = ranked(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.when(F.col("lang").isNull(), "")
        .otherwise(F.concat(F.lit("="), "lang")).alias("tree"), leaf_digest(fields).alias("digest"),
        leaf_digest(fields | (presented or {})).alias("presented")), ["doc_id", "digest", "presented"])
    leaves = saved(leaves)
    languages = grow(leaves, height)

    names = ranked(languages.tops.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"])
    dataset = grow(names, height)
    start = dataset.tops.select("tree", F.array().cast("array<string>").alias("way"))
    ways = saved(to_children(descend(dataset, start, names), height)
                 .join(names.select("rank", "name"), "rank").select(F.col("name").alias("tree"), "way"))

    child = (F.col("rank") % (1 << height)).alias("child")
    asked = leaves.groupBy("tree", F.shiftright("rank", height).alias("rank")).agg(
        F.collect_list(F.struct(child, "doc_id", "digest", "presented")).alias("asked"))
    tops = languages.tops.select("tree", F.col("digest").alias("subroot"))
    root = dataset.tops.select(F.col("digest").alias("root"))
    return (descend(languages, ways, leaves).join(asked, ["tree", "rank"]).join(tops, "tree")
            .join(F.broadcast(root))  # one row
            .select("way", "levels", "children", "asked", "subroot", "root")
            .mapInArrow(answers, "doc_id long, leaf string, subroot string, root string, "
                                 "proof_sha256 string, folded_root string, verified boolean"))


def dataset_manifest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of the folder's documents, checked against a copy with some character counts changed.

    One document in seven is presented with a count that is one too high, which
    its proof must reveal. A missing count stays missing and verifies.
    """
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    return dataset_manifest(tx.read_table(spark, folder, "documents"), {"n_chars": changed})
