"""Connected components of an undirected graph given as an edge DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.session import saved


def _hook(edges: DataFrame) -> DataFrame:
    """Link each node of (a, b) edges, b read from a, to the smallest node around a."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    return edges.join(least.withColumn("m", F.least("a", "m")), "a")


def _tidy(edges: DataFrame) -> DataFrame:
    return edges.where("a != b").distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node with the smallest node reachable from it: (node, component).

    Each round rewrites the edges twice: every node's larger neighbours, then
    its smaller ones, are linked to the smallest node seen there. Components
    shrink to stars around their smallest node in about log(n) rounds, and the
    loop ends only when a round changes nothing. Rounds are checkpointed to the
    shared folder. A minimum is taken map-side before it is joined back, so a
    node with very many neighbours is not gathered in one task. Edges with a
    null end are ignored; a node linked only to itself is its own component.
    """
    given = saved(edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
        "a is not null and b is not null").distinct())
    stars, seen = _tidy(given), None
    while True:
        both = stars.select("a", "b").union(stars.select("b", "a"))
        large = _tidy(_hook(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        down = _hook(large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
        stars = saved(_tidy(down.select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
            F.struct(F.col("a"), F.col("m").alias("b")))).alias("e")).select("e.*")))
        now = stars.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == seen:
            break
        seen = now
    nodes = given.select("a").union(given.select("b")).distinct()
    return (nodes.join(stars, "a", "left")
            .select(F.col("a").alias("node"), F.coalesce("b", "a").alias("component")))
