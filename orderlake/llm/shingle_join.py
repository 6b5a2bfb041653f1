"""Near-duplicate documents by Jaccard similarity of word shingles, exactly.

A document's set holds its distinct runs of five words (A-Z folded); a shorter
text is one shingle. Two documents link when 100 * |common| >= 75 * |either|.
The join is a sparse product of the document-by-shingle matrix with itself,
cut down so that it stays linear in practice:

1. Equal sets become one row of the matrix (``set_id``).
2. Shingles are ordered by how common they are (a fixed-size count sketch over
   all documents) and each set keeps only its rarest quarter: sets that link
   must share one of these. Columns held by one set are dropped.
3. In each column, sets are compared with one leader, which joins large groups
   of near copies at a cost linear in their size. The leader is the set with the
   fewest rarer shingles: it has the least that the others lack, so most sets that
   link with anything in the column link with it. This is done again with other
   leaders where groups still meet. Then all pairs of sets in different groups are
   formed, but only where size and the places of the common shingle still allow
   enough overlap.
4. Surviving pairs get their exact overlap, and links are united into classes.

No link between different texts is lost: every bound follows from the sizes.
Null and empty texts have no shingles and stand alone. Repeated rows are
documents like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import text as tx
from orderlake.llm.sums import segment_rows, sum_segments
from orderlake.operators.graph import connected_components
from orderlake.session import saved

WIDTH = 5
PERCENT = 75
SKETCH_BITS = 20
FOLDS = 256
LEADER_TURNS = 2


def shingle_sets(column: pa.Array, width: int = WIDTH) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    data, offsets = tx.buffers(column)
    for a, b in tx.chunks(offsets):
        words, first = tx.word_hashes(data, offsets[a:b + 1], lower=True)
        windows, bounds = tx.text_windows(words, first, width)
        for i in range(b - a):
            found = np.sort(windows[bounds[i]:bounds[i + 1]])
            n = first[i + 1] - first[i]
            if 0 < n < width:
                found = tx.mix(tx.window_hashes(words[first[i]:first[i + 1]], n) + np.uint64(n))
            elif len(found) > 1:
                found = found[np.concatenate(([True], found[1:] != found[:-1]))]
            yield found


def set_name(found: np.ndarray) -> int:
    """A 64-bit name of a set, equal for equal sets."""
    return int(tx.mix(np.sum(tx.mix(found), keepdims=True) + np.uint64(len(found))).view(np.int64)[0])


def profile_sets(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, size, set_id) of each document, and rows (segment, counts) of each task's sketch."""
    shift = np.uint64(64 - SKETCH_BITS)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SKETCH_BITS, dtype=np.int64)
        names = ["doc_id", "size", "set_id", "segment", "counts"]
        for batch in batches:
            sizes, sets, waiting = [], [], []
            for found in shingle_sets(batch.column(1), width):
                sizes.append(len(found))
                sets.append(set_name(found) if len(found) else None)
                waiting.append((found >> shift).astype(np.int32))
                if len(waiting) == 1000:
                    counts += np.bincount(np.concatenate(waiting), minlength=len(counts))
                    waiting = []
            if waiting:
                counts += np.bincount(np.concatenate(waiting), minlength=len(counts))
            n = len(sizes)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int32()), pa.array(sets, pa.int64()),
                 pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], names)
        rows = segment_rows(counts)
        blank = [pa.nulls(rows.num_rows, kind) for kind in (pa.int64(), pa.int32(), pa.int64())]
        yield pa.RecordBatch.from_arrays([*blank, *rows.columns], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tx.lean(profile), "doc_id long, size int, set_id long, segment int, counts binary")


def commonness(profile: DataFrame) -> np.ndarray:
    """One byte for each cell of the summed sketch, greater for cells of common shingles."""
    counts = sum_segments(profile.where("segment is not null"), 1 << SKETCH_BITS, np.int64)
    return np.round(4 * np.log2(counts + 1)).astype(np.uint8)


def rare_columns(docs: DataFrame, ranks: np.ndarray, width: int, percent: int) -> DataFrame:
    """(shingle, set_id, size, place) for the rarest shingles of each set, place 0 the rarest.

    A set found again in the same task is left out, which thins large groups of copies.
    """
    shift = np.uint64(64 - SKETCH_BITS)

    def columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()

        def entries(waiting: list) -> pa.RecordBatch:
            counts = [len(x[0]) for x in waiting]
            return pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([x[0] for x in waiting]).view(np.int64)),
                 pa.array(np.repeat([x[1] for x in waiting], counts)),
                 pa.array(np.repeat(np.array([x[2] for x in waiting], np.int32), counts)),
                 pa.array(np.concatenate([np.arange(n, dtype=np.int32) for n in counts]))],
                ["shingle", "set_id", "size", "place"])

        for batch in batches:
            waiting = []
            for found in shingle_sets(batch.column(0), width):
                size = len(found)
                if not size or (name := set_name(found)) in done:
                    continue
                done.add(name)
                keep = size - (percent * size + 99) // 100 + 1
                order = (ranks[found >> shift].astype(np.uint64) << np.uint64(56)) | (found >> np.uint64(8))
                if keep < size:
                    first = np.argpartition(order, keep - 1)[:keep]
                    found, order = found[first], order[first]
                waiting.append((found[np.lexsort((found, order))], name, size))
                if len(waiting) == 2000:
                    yield entries(waiting)
                    waiting = []
            if waiting:
                yield entries(waiting)

    return docs.select("text").mapInArrow(tx.lean(columns), "shingle long, set_id long, size int, place int")


def may_link(a: str, b: str, percent: int) -> str:
    """SQL test: can sets that first meet at these places still share enough shingles?"""
    need = f"ceil({percent} * ({a}.size + {b}.size) / {100 + percent})"
    return (f"{a}.size - {a}.place >= {need} and {b}.size - {b}.place >= {need} and "
            f"100 * least({a}.size, {b}.size) >= {percent} * greatest({a}.size, {b}.size)")


def linked_pairs(pairs: DataFrame, profile: DataFrame, docs: DataFrame, width: int,
                 percent: int) -> DataFrame:
    """The pairs (a, b) of set ids whose exact overlap makes a link.

    Each set is also folded into FOLDS counts by the last bits of its shingles. The
    sum of the smaller counts of two sets is at least their overlap, which settles
    most pairs that do not link without moving their sets.
    """
    pairs = saved(pairs.distinct())
    wanted = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    texts = saved(profile.where("set_id is not null").select("doc_id", "set_id")
                  .join(wanted, "set_id").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                found = list(shingle_sets(part.column(1), width))
                folds = [np.bincount((x & np.uint64(FOLDS - 1)).astype(np.int64), minlength=FOLDS) for x in found]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([x.view(np.int64) for x in found], pa.list_(pa.int64())),
                     pa.array(folds, pa.list_(pa.int32()))], ["set_id", "shingles", "folds"])

    members = saved(docs.select("doc_id", "text").join(tx.broadcast_within(texts), "doc_id")
                    .select("set_id", "text")
                    .mapInArrow(tx.lean(sets), "set_id long, shingles array<long>, folds array<int>"))
    folds = members.select("set_id", "folds", F.size("shingles").alias("size"))
    most = F.aggregate(F.zip_with("fx", "fy", lambda x, y: F.least(x, y)), F.lit(0), lambda total, n: total + n)
    likely = (pairs.join(folds.toDF("a", "fx", "nx"), "a").join(folds.toDF("b", "fy", "ny"), "b")
              .where((100 + percent) * most >= percent * (F.col("nx") + F.col("ny"))).select("a", "b"))
    common, sets_of = F.size(F.array_intersect("x", "y")), members.select("set_id", "shingles")
    return saved(likely.join(sets_of.toDF("a", "x"), "a").join(sets_of.toDF("b", "y"), "b")
                 .where(100 * common >= percent * (F.size("x") + F.size("y") - common))
                 .select("a", "b"))


def united(groups: DataFrame | None, links: DataFrame) -> DataFrame:
    """(set_id, found) after joining groups by links between their sets; one link a pair of groups is kept."""
    if groups is not None:
        for end in ("a", "b"):
            links = (links.join(groups.toDF(end, "found"), end, "left")
                     .withColumn(end, F.coalesce("found", end)).drop("found"))
    joined = saved(connected_components(links.select("a", "b").where("a != b").distinct(), "a", "b")
                   .toDF("set_id", "found"))
    if groups is None:
        return joined
    moved = (groups.join(joined.toDF("found", "now"), "found", "left")
             .select("set_id", F.coalesce("now", "found").alias("found")))
    return saved(moved.union(joined.join(groups, "set_id", "left_anti")))


def still_mixed(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """The entries with their sets' new groups, in columns that hold several groups."""
    entries = (entries.drop("found").join(tx.broadcast_within(groups), "set_id", "left")
               .withColumn("found", F.coalesce("found", "set_id")))
    mixed = (entries.groupBy("shingle").agg(F.min("found").alias("low"), F.max("found").alias("high"))
             .where("low != high").select("shingle"))
    return saved(entries.join(mixed, "shingle"))


def shingle_classes(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    ``component_id`` is the smallest doc_id reachable by links, itself included.
    """
    tx.prepare(docs.sparkSession)
    profile = saved(profile_sets(docs, width))
    entries = rare_columns(docs, commonness(profile), width, percent)
    shared = entries.groupBy("shingle").count().where("count > 1").select("shingle")
    entries = saved(entries.join(saved(shared), "shingle").dropDuplicates(["shingle", "set_id"])
                    .withColumn("found", F.col("set_id")))
    groups = None
    for turn in range(LEADER_TURNS):
        order = F.struct("place", F.xxhash64("set_id", F.lit(turn)), "set_id")
        lead = (entries.groupBy("shingle").agg(F.min_by(F.struct("set_id", "size", "place", "found"), order).alias("l"))
                .select("shingle", "l.*"))
        pairs = (entries.alias("x").join(lead.alias("l"), "shingle")
                 .where("x.found != l.found and " + may_link("x", "l", percent))
                 .select(F.least("x.set_id", "l.set_id").alias("a"), F.greatest("x.set_id", "l.set_id").alias("b")))
        links = linked_pairs(pairs, profile, docs, width, percent)
        if groups is None:  # one link a set is enough at first; what this leaves comes next
            links = links.groupBy("b").agg(F.min("a").alias("a"))
        groups = united(groups, links)
        entries = still_mixed(entries, groups)

    pairs = (entries.alias("x").join(entries.alias("y"), "shingle")
             .where("x.set_id < y.set_id and x.found != y.found and " + may_link("x", "y", percent))
             .select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")))
    groups = united(groups, linked_pairs(pairs, profile, docs, width, percent))
    documents = (profile.where("segment is null").select("doc_id", "size", "set_id")
                 .join(groups, "set_id", "left").withColumn("found", F.coalesce("found", "set_id")))
    smallest = (documents.where("found is not null").groupBy("found")
                .agg(F.min("doc_id").alias("component_id")))
    return documents.join(smallest, "found", "left").select(
        "doc_id", F.col("size").cast("long").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"))


def shingle_classes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all documents of the folder."""
    return shingle_classes(tx.read_table(spark, folder, "documents"))
