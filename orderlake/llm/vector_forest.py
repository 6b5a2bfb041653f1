"""Near-duplicate embeddings found with a forest of random-projection trees.

Each tree splits the vectors again and again at the median of a random
direction; vectors near a split go to both sides (spill), so close pairs are
rarely parted, and several trees make up for those that are. The upper splits
are fitted on a bounded sample and route every vector to a group; a task then
splits its group further and compares all vectors within each small leaf. Where
a split runs through a dense cluster, only the few vectors nearest to it go to
both sides: they keep the parts joined, and groups stay small.

Links (cosine of at least ``LEAST_COSINE`` in double precision, equal labels)
are united into classes. Inside a leaf only the classes are reported, never all
pairs. The links of each vector are counted afterwards by comparing its class
block by block. Equal vectors are handled as one with a count.

Vectors that are null, all zero, or hold a null or non-finite value, and
vectors without a label, link with nothing. Vectors of different length do not
link. A repeated vec_id with different vectors gives one row for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import text as tx
from orderlake.operators.graph import connected_components
from orderlake.session import saved

LEAST_COSINE = 0.93
TREES = 5
SPILL = 0.5  # of the spread of a just linked pair along a random direction
SAMPLE = 20_000
GROUP = 4096
LEAF = 256
DENSE = 1 / 3  # more of a node than this near its split means a cluster there
OVERLAP = 1 / 16  # of a node, to both sides of a split through a cluster
BLOCK = 2048


def unit_rows(column: pa.Array) -> np.ndarray:
    """The vectors of an Arrow list column, all of one length, scaled to length one."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    x = x.reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]


def directions(tree: int, levels: int, size: int) -> np.ndarray:
    """One random unit direction for each level of a tree."""
    x = np.random.default_rng([tree, size]).normal(size=(levels, size))
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def margin(least: float, spill: float, size: int) -> float:
    return spill * np.sqrt((2 - 2 * least) / size)


def tie_breaks(ids: np.ndarray) -> np.ndarray:
    """Tiny steps by a hash of the id, which part vectors of one direction and no others."""
    return tx.mix(ids.astype(np.uint64)) / 2.0**64 * 1e-9


def route(x: np.ndarray, ids: np.ndarray, planes: np.ndarray, splits: np.ndarray | None, levels: int,
          near: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, node) of each vector after ``levels`` splits, and the splits; fits them if None.

    A split is a cut and the margin within which vectors go to both sides.
    """
    fitted = np.stack([np.zeros(2**levels - 1), np.full(2**levels - 1, near)]) if splits is None else splits
    rows, nodes, ties = np.arange(len(x)), np.zeros(len(x), dtype=np.int64), tie_breaks(ids)
    for level in range(levels):
        along = (x @ planes[level] + ties)[rows]
        if splits is None:
            for node in np.unique(nodes):
                inside = along[nodes == node]
                cut = np.median(inside)
                gaps = np.abs(inside - cut)
                dense = np.mean(gaps <= near) > DENSE
                fitted[:, 2**level - 1 + node] = cut, min(near, np.quantile(gaps, OVERLAP)) if dense else near
        cut, margins = fitted[:, 2**level - 1 + nodes]
        left, right = along - cut <= margins, along - cut > -margins
        rows = np.concatenate([rows[left], rows[right]])
        nodes = np.concatenate([2 * nodes[left], 2 * nodes[right] + 1])
    return rows, nodes, fitted


def leaf_classes(x: np.ndarray, ids: np.ndarray, least: float) -> np.ndarray:
    """For each vector the smallest id reachable by links within the leaf."""
    linked = x @ x.T >= least
    np.fill_diagonal(linked, True)
    found = ids
    while True:
        offer = np.where(linked, found, np.iinfo(np.int64).max).min(axis=1)
        if (offer == found).all():
            return found
        found = offer


def compare_group(x: np.ndarray, ids: np.ndarray, least: float, near: float,
                  rng: np.random.Generator) -> list[tuple[np.ndarray, np.ndarray]]:
    """Split a group down to leaves; (id, smallest id linked in its leaf) of the linked ones."""
    out, waiting = [], [np.arange(len(x))]
    while waiting:
        rows = waiting.pop()
        if len(rows) > LEAF:
            plane = rng.normal(size=x.shape[1])
            along = x[rows] @ (plane / np.linalg.norm(plane))
            gap = along - np.median(along)
            left, right = rows[gap <= near], rows[gap > -near]
            if max(len(left), len(right)) < 0.9 * len(rows):
                waiting += [left, right]
                continue
            # A dense cluster: most of it lies within the margin. Halve it, and keep the halves
            # joined through vectors that go to both.
            order = rows[np.argsort(along, kind="stable")]
            half, both = len(order) // 2, LEAF // 4
            waiting += [order[:half + both], order[half - both:]]
            continue
        found = leaf_classes(x[rows], ids[rows], least)
        on = found != ids[rows]
        out.append((ids[rows][on], found[on]))
    return out


def forest_links(vectors: DataFrame, least: float, trees: int, spill: float) -> DataFrame:
    """(a, b) pairs of ids that some tree found in one class; linear in the number of vectors."""
    total = vectors.count()
    levels = max(0, int(np.ceil(np.log2(max(total, 1) / GROUP))))
    drawn = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("id", "embedding").toArrow()
    sample = drawn["embedding"].combine_chunks()
    sizes = np.diff(sample.offsets.to_numpy()) if len(sample) else np.zeros(0, int)
    size = int(np.bincount(sizes).argmax()) if len(sizes) else 0
    forest = []
    if size:
        x, ids = unit_rows(sample.filter(pa.array(sizes == size))), drawn["id"].to_numpy()[sizes == size]
        for tree in range(trees):
            planes = directions(tree, levels, size)
            forest.append((planes, route(x, ids, planes, None, levels, margin(least, spill, size))[2]))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = batch.column(3).to_numpy()
            usual = np.flatnonzero(counts == size)
            others = np.flatnonzero(counts != size)
            x = unit_rows(batch.column(2).take(pa.array(usual))) if len(usual) else None
            ids = batch.column(0).to_numpy()[usual]
            for tree, (planes, splits) in enumerate(forest):
                rows, nodes = others, np.full(len(others), -1)
                if x is not None:
                    more, at, _ = route(x, ids, planes, splits, levels, margin(least, spill, size))
                    rows, nodes = np.concatenate([rows, usual[more]]), np.concatenate([nodes, at])
                part = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(np.full(len(rows), tree, np.int32)), pa.array(nodes)],
                    ["id", "label", "embedding", "size", "tree", "node"])

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        x, ids = unit_rows(table["embedding"]), table["id"].to_numpy()
        tree, node, size = key[0].as_py(), key[1].as_py(), x.shape[1]
        order = np.argsort(ids, kind="stable")
        found = compare_group(x[order], ids[order], least, margin(least, spill, size),
                              np.random.default_rng([tree, node + 1]))
        a, b = (np.concatenate(side) if found else np.zeros(0, np.int64)
                for side in (zip(*found) if found else ((), ())))
        pairs = np.unique(np.stack([a, b]), axis=1)
        return pa.table({"a": pairs[0], "b": pairs[1]})

    return (vectors.select("id", "label", "embedding", F.size("embedding").alias("size"))
            .mapInArrow(deal, "id long, label int, embedding array<float>, size int, tree int, node long")
            .groupBy("tree", "node", "label", "size").applyInArrow(compare, "a long, b long"))


def count_links(members: DataFrame, least: float) -> DataFrame:
    """(id, linked): how many vectors lie within the limit of each, itself and its copies included.

    ``members`` holds (found, id, embedding, copies). A class is cut into blocks
    of about BLOCK vectors and every block meets every other in a task of its own.
    """
    blocks = members.groupBy("found").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n"))
    members = members.join(blocks, "found").withColumn("mine", F.pmod(F.xxhash64("id"), "n").cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
    columns = ["found", "id", "embedding", "copies"]
    sides = (members.select(*columns, F.lit(0).alias("side"), "mine", "other")
             .union(members.select(*columns, F.lit(1), "other", "mine")))

    def count(table: pa.Table) -> pa.Table:
        x, side, copies = unit_rows(table["embedding"]), table["side"].to_numpy(), table["copies"].to_numpy()
        ids, left, right = table["id"].to_numpy(), np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        linked = np.zeros(len(left), dtype=np.int64)
        for start in range(0, len(left), 512):
            rows = left[start:start + 512]
            near = (x[rows] @ x[right].T >= least) | (ids[rows][:, None] == ids[right])
            linked[start:start + 512] = near @ copies[right]
        return pa.table({"id": ids[left], "linked": linked})

    return (sides.groupBy("found", "mine", "other").applyInArrow(count, "id long, linked long")
            .groupBy("id").agg(F.sum("linked").alias("linked")))


def vector_classes(embeddings: DataFrame, least: float = LEAST_COSINE, trees: int = TREES,
                   spill: float = SPILL) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every vector.

    ``kept`` marks the vector with the smallest id of each class.
    """
    tx.prepare(embeddings.sparkSession)
    rows = embeddings.select("vec_id", F.col("label").cast("int"),
                             F.col("embedding").cast("array<float>").alias("embedding"))
    finite = F.forall("embedding", lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
              & finite & F.exists("embedding", lambda v: v != 0))
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    distinct = saved(rows.where("usable").groupBy("label", "embedding")
                     .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    links = forest_links(distinct, least, trees, spill).distinct()
    groups = saved(connected_components(links, "a", "b").toDF("id", "found"))
    counts = count_links(distinct.join(groups, "id").select("found", "id", "embedding", "copies"), least)
    known = (distinct.join(groups, "id", "left").join(counts, "id", "left")
             .select("label", "embedding", F.coalesce("found", "id").alias("found"),
                     (F.coalesce("linked", "copies") - 1).alias("links"), F.lit(True).alias("usable")))
    return (rows.join(known, ["usable", "label", "embedding"], "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("found", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def near_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all embeddings of the folder."""
    return vector_classes(tx.read_table(spark, folder, "embeddings"))
