"""Removal of long passages that an earlier document already holds.

A window is 50 consecutive words. Every word covered by a window that also
starts in a document with a smaller doc_id is removed.

Documents are not held against all others. Each window picks its smallest run
of eight words as an anchor, so equal windows share one. Anchors carry the
words around them that any window with this anchor can reach. Equal
surroundings are settled by their hashes alone: the first document that holds
them is searched at one place, and what is found there also goes from its other
places with the same surroundings. Anchors that occur in different
surroundings are dealt to shards; there a compressed full-text index (a wavelet
matrix over the Burrows-Wheeler transform, in steps of ten words) is built from
the surroundings, and backward search finds for each window all its places and
their smallest document. Anchors too crowded for a shard are settled by hashes
of whole windows, which Spark aggregates before the shuffle.

Null and empty texts have no words. Documents need distinct ids: rows that share
one are not compared with each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import text as tx
from orderlake.session import saved

WINDOW = 50
GRAM = 8
STEP = 10
SHARD = 2_500  # surroundings in one index
_PLACE = np.uint64((1 << 26) - 1)


def sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values."""
    n = len(x) - width + 1
    if n <= 0:
        return x[:0]
    blocks = np.full(-(-len(x) // width) * width, np.iinfo(x.dtype).max, dtype=x.dtype)
    blocks[:len(x)] = x
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1:width - 1 + n])


def reach(place: np.ndarray, size: np.ndarray | int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The first word and the end of the surroundings of anchors at the given places."""
    return np.maximum(place - (window - GRAM), 0), np.minimum(place + window, size)


def thinned(place: np.ndarray, key: np.ndarray, text: np.ndarray, step: int) -> np.ndarray:
    """Which anchors to keep where a text repeats one run of words at short distances.

    Every place there is an anchor with the same key. The first, the last and one in each
    ``step`` places leave one in every window of twice that many places less one.
    """
    if not len(place):
        return np.zeros(0, dtype=bool)
    fresh = np.concatenate(([True], (key[1:] != key[:-1]) | (text[1:] != text[:-1]) | (np.diff(place) > step)))
    part = (place - np.maximum.accumulate(np.where(fresh, place, 0))) // step
    return fresh | np.append(fresh[1:], True) | (np.diff(part, prepend=-1) != 0)


def text_anchors(words: np.ndarray, first: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, ...]:
    """(text, key, place, size, name) of the anchors of all texts of ``size`` words.

    ``place`` is the anchor's first word. Its surroundings are the words that a
    window with this anchor can reach; ``name`` is a hash of them and of the
    anchor's place in them.
    """
    grams, bounds = tx.text_windows(words, first, GRAM)
    width, n = window - GRAM + 1, len(grams)
    low = sliding_minimum((grams & ~_PLACE) | np.arange(n, dtype=np.uint64), width)
    text = np.repeat(np.arange(len(first) - 1), np.diff(bounds))
    inside = text[:len(low)] == text[width - 1:]
    place = (low[inside] & _PLACE).astype(np.int64)
    place = place[np.concatenate(([True], place[1:] != place[:-1]))] if len(place) else place
    place = place[thinned(place, grams[place], text[place], (width + 1) // 2)]
    text = text[place]
    at, size = place - bounds[text], np.diff(first)[text]
    start, end = reach(at, size, window)
    length = end - start
    up, down = tx.powers(0xA0761D6478BD642F, len(words) + 1)
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * up[:len(words)], out=sums[1:])
    begin = first[text] + start
    name = tx.mix((sums[begin + length] - sums[begin]) * down[begin]
                  + tx.mix(((at - start) * 4096 + length).astype(np.uint64)))
    return text, grams[place].view(np.int64), at, size, name.view(np.int64)


class PassageIndex:
    """A full-text index over sequences of symbols: backward search on a wavelet matrix.

    Suffixes are ordered by their first ``depth`` symbols, which is all that
    patterns of up to that length need. Symbol 0 separates the sequences.
    """

    def __init__(self, symbols: np.ndarray, depth: int):
        rank, reach = symbols.astype(np.int64), 1
        while reach < depth:
            ahead = np.zeros_like(rank)
            ahead[:-reach] = rank[reach:]
            rank = np.unique(rank * (rank.max() + 1) + ahead, return_inverse=True)[1]
            reach *= 2
        self.order = np.argsort(rank, kind="stable")
        self.below = np.concatenate(([0], np.cumsum(np.bincount(symbols))))
        row = symbols[self.order - 1]
        self.levels = []
        for shift in range(max(int(symbols.max()).bit_length(), 1) - 1, -1, -1):
            bit = (row >> shift) & 1 == 1
            packed = np.packbits(np.pad(bit, (0, 64 + -len(bit) % 64)), bitorder="little").view(np.uint64)
            ones = np.concatenate(([0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)))
            self.levels.append((shift, packed, ones, int(len(bit) - bit.sum())))
            row = np.concatenate([row[~bit], row[bit]])
        starts = np.flatnonzero(np.concatenate(([True], row[1:] != row[:-1])))
        self.begin = np.zeros(len(self.below), dtype=np.int64)
        self.begin[row[starts]] = starts

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before each end."""
        for shift, packed, ones, zeros in self.levels:
            cell = ends >> 6
            part = packed[cell] & ((np.uint64(1) << (ends & 63).astype(np.uint64)) - np.uint64(1))
            before = ones[cell] + np.bitwise_count(part)
            ends = np.where((symbols >> shift) & 1 == 1, zeros + before, ends - before)
        return ends - self.begin[symbols]

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix ranges of patterns after putting a symbol before each."""
        below = self.below[symbols]
        return below + self.rank(symbols, low), below + self.rank(symbols, high)


def earlier_windows(words: np.ndarray, bounds: np.ndarray, docs: np.ndarray,
                    window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """(row, start) of the windows that also occur in a row of a smaller document."""
    steps, spans = tx.text_windows(words, bounds, STEP)
    if not len(steps):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    symbol = np.unique(steps, return_inverse=True)[1].astype(np.int64) + 1
    row = np.repeat(np.arange(len(docs)), np.diff(spans))
    start = np.arange(len(steps)) - spans[row]
    # Every tenth step of a row in turn: a window is then five neighbouring symbols.
    turn = np.lexsort((start, start % STEP, row))
    group = row[turn] * STEP + start[turn] % STEP
    place = np.arange(len(turn)) + np.concatenate(([0], np.cumsum(group[1:] != group[:-1]))) + 1
    sequence, owner = np.zeros(place[-1] + 2, np.int64), np.full(place[-1] + 2, np.iinfo(np.int64).max)
    sequence[place], owner[place] = symbol[turn], docs[row[turn]]
    count = window // STEP
    index = PassageIndex(sequence, count)
    asked = np.flatnonzero(start + window <= np.diff(bounds)[row])
    last = symbol[asked + (count - 1) * STEP]
    low, high = index.below[last], index.below[last + 1]
    for back in range(count - 2, -1, -1):
        more = high - low > 1  # a single place is the window itself
        asked, low, high = asked[more], low[more], high[more]
        low, high = index.extend(symbol[asked + back * STEP], low, high)
    ranges, which = np.unique(low, return_inverse=True)
    ends = np.zeros(len(ranges), np.int64)
    ends[which] = high
    held = np.append(owner[index.order], np.iinfo(np.int64).max)
    if not len(ranges):
        return ranges, ranges
    smallest = np.minimum.reduceat(held, np.stack([ranges, ends], axis=1).ravel())[::2]
    found = asked[smallest[which] < docs[row[asked]]]
    return row[found], start[found]


def runs(row: np.ndarray, start: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, first word, end) of the runs of neighbouring windows; input in order."""
    if not len(row):
        return row, start, start
    cut = np.flatnonzero((row[1:] != row[:-1]) | (start[1:] > start[:-1] + window))
    begin, end = np.concatenate(([0], cut + 1)), np.concatenate((cut, [len(row) - 1]))
    return row[begin], start[begin], start[end] + window


def find_anchors(docs: DataFrame, window: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = tx.buffers(batch.column(1))
            for a, b in tx.chunks(offsets):
                words, first = tx.word_hashes(data, offsets[a:b + 1])
                text, key, place, size, name = text_anchors(words, first, window)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text + a)), pa.array(key), pa.array(place.astype(np.int32)),
                     pa.array(size.astype(np.int32)), pa.array(name)],
                    ["doc_id", "key", "place", "size", "name"])

    return docs.select("doc_id", "text").mapInArrow(
        tx.lean(find), "doc_id long, key long, place int, size int, name long")


def surroundings(docs: DataFrame, wanted: DataFrame, window: int) -> DataFrame:
    """(doc_id, place, key, words) for each wanted anchor (doc_id, place); words as 4-byte hashes."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = tx.buffers(batch.column(1))
            for a, b in tx.chunks(offsets):
                words, first = tx.word_hashes(data, offsets[a:b + 1])
                places = batch.column(2).slice(a, b - a)
                text = np.repeat(np.arange(b - a), pc.list_value_length(places).to_numpy())
                place = places.flatten().to_numpy().astype(np.int64)
                start, end = reach(place, np.diff(first)[text], window)
                keys = tx.window_hashes(words, GRAM)[first[text] + place].view(np.int64)
                short = (words >> np.uint64(32)).astype(np.uint32)
                spans = zip((first[text] + start).tolist(), (first[text] + end).tolist())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text + a)), pa.array(place.astype(np.int32)), pa.array(keys),
                     pa.array([short[x:y].tobytes() for x, y in spans], pa.binary())],
                    ["doc_id", "place", "key", "words"])

    places = saved(wanted.groupBy("doc_id").agg(F.collect_list("place").alias("places")))
    return (docs.select("doc_id", "text").join(tx.broadcast_within(places), "doc_id")
            .mapInArrow(tx.lean(read), "doc_id long, place int, key long, words binary"))


def search_shards(rows: DataFrame, n_shards: int, window: int) -> DataFrame:
    """(doc_id, place, first, end) of the passages found by an index over each shard of surroundings."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), schema)
        docs, places = table["doc_id"].to_numpy(), table["place"].to_numpy()
        starts = np.maximum(places - (window - GRAM), 0)
        parts = [np.frombuffer(x, np.uint32) for x in table["words"].to_pylist()]
        bounds = np.concatenate(([0], np.cumsum([len(x) for x in parts], dtype=np.int64)))
        words = np.concatenate(parts).astype(np.uint64) if parts else np.zeros(0, np.uint64)
        row, first, end = runs(*earlier_windows(tx.mix(words), bounds, docs, window), window)
        yield pa.RecordBatch.from_arrays(
            [pa.array(docs[row]), pa.array(places[row]), pa.array((first + starts[row]).astype(np.int32)),
             pa.array((end + starts[row]).astype(np.int32))], ["doc_id", "place", "first", "end"])

    schema = pa.schema([("doc_id", pa.int64()), ("place", pa.int32()), ("words", pa.binary())])
    return (rows.repartition(n_shards, "key").select("doc_id", "place", "words")
            .mapInArrow(tx.lean(search), "doc_id long, place int, first int, end int"))


def crowded_windows(rows: DataFrame, window: int) -> DataFrame:
    """(doc_id, first, end) of such windows in surroundings of crowded anchors, by aggregated hashes."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, place, words in zip(*(column.to_pylist() for column in batch.columns)):
                start = max(place - (window - GRAM), 0)
                found = tx.window_hashes(tx.mix(np.frombuffer(words, np.uint32).astype(np.uint64)), window)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), doc)), pa.array(np.arange(start, start + len(found), dtype=np.int32)),
                     pa.array(found.view(np.int64))], ["doc_id", "first", "name"])

    found = saved(rows.select("doc_id", "place", "words").mapInArrow(tx.lean(each), "doc_id long, first int, name long")
                  .distinct())
    earliest = found.groupBy("name").agg(F.min("doc_id").alias("earliest"))
    return (found.join(earliest, "name").where("earliest < doc_id")
            .select("doc_id", "first", (F.col("first") + window).alias("end")))


def repeated_passages(docs: DataFrame, window: int = WINDOW, shard: int = SHARD) -> DataFrame:
    """(doc_id, passages): the word ranges (first, end) to remove from each document that has any."""
    tx.prepare(docs.sparkSession)
    docs = docs.where("doc_id is not null")
    anchors = saved(find_anchors(docs, window))
    once = saved(anchors.groupBy("name").agg(F.min(F.struct("doc_id", "place", "key")).alias("x"))
                 .select("name", "x.*"))
    held = anchors.join(once.select("name", F.col("doc_id").alias("earliest"), F.col("place").alias("searched")),
                        "name")
    copied = (held.where("earliest < doc_id")
              .select("doc_id", F.greatest(F.col("place") - (window - GRAM), F.lit(0)).alias("first"),
                      F.least(F.col("place") + window, "size").alias("end")))
    keys = once.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    again = saved(held.where("earliest = doc_id and searched < place").join(keys, "key")
                  .select("doc_id", F.col("searched").alias("place"), (F.col("place") - F.col("searched")).alias("shift")))
    wanted = saved(once.join(keys, "key").select("doc_id", "place", "n"))
    crowd = F.col("n") > shard
    few, many = wanted.agg(F.count_if(~crowd), F.count_if(crowd)).first()
    found = saved(search_shards(surroundings(docs, wanted.where(~crowd), window), 1 + few // shard, window))
    passages = copied.union(found.select("doc_id", "first", "end"))
    if many:
        windows = saved(crowded_windows(surroundings(docs, wanted.where(crowd), window), window))
        passages = passages.union(windows)
        reached = again.select("doc_id", "place").distinct().join(wanted.where(crowd), ["doc_id", "place"]).select(
            "doc_id", "place", F.explode(F.sequence(
                F.greatest(F.col("place") - (window - GRAM), F.lit(0)), "place")).alias("first"))
        found = found.union(reached.join(windows, ["doc_id", "first"]).select("doc_id", "place", "first", "end"))
    moved = found.join(again, ["doc_id", "place"]).select(
        "doc_id", F.col("first") + F.col("shift"), F.col("end") + F.col("shift"))
    return (passages.union(moved).groupBy("doc_id")
            .agg(F.sort_array(F.collect_set(F.struct("first", "end"))).alias("passages")))


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """All columns of ``docs`` with the passages cut from ``text``, plus n_words and n_removed.

    The words that stay are joined by one space. A text that loses nothing is left as it is.
    """
    columns = [c for c in docs.columns if c.lower() not in ("n_words", "n_removed", "passages")]
    source = docs.select(*[docs[f"`{c}`"] for c in columns]).join(
        tx.broadcast_within(saved(passages)), "doc_id", "left").select(*[f"`{c}`" for c in columns], "passages")
    at = columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_words, n_removed = [], [], []
            for text, spans in zip(batch.column(at), batch.column(len(columns)).to_pylist()):
                text = text.as_py()
                words = (text or "").encode().split()
                kept, reached = [], 0
                for span in spans or []:
                    kept += words[reached:span["first"]]
                    reached = max(reached, span["end"])
                removed = 0
                if spans:
                    kept += words[reached:]
                    removed = len(words) - len(kept)
                    text = b" ".join(kept).decode()
                texts.append(text)
                n_words.append(len(words))
                n_removed.append(removed)
            arrays = list(batch.columns[:-1])
            arrays[at] = pa.array(texts, batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
                                             [*columns, "n_words", "n_removed"])

    schema = tx.with_columns(source.drop("passages").schema, n_words="long", n_removed="long")
    return source.mapInArrow(tx.lean(cut), schema)


def kept_words_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words, removed words and a digest of what is kept, for every document of the folder."""
    docs = tx.read_table(spark, folder, "documents").select("doc_id", "text")
    kept = without_passages(docs, repeated_passages(docs))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [hashlib.sha256(b" ".join((text or "").encode().split())).hexdigest()
                    for text in batch.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.string())],
                                             ["doc_id", "n_words", "n_removed", "kept_sha256"])

    return kept.select("doc_id", "n_words", "n_removed", "text").mapInArrow(
        tx.lean(digest), "doc_id long, n_words long, n_removed long, kept_sha256 string")
