"""Collocations: phrases whose words stand together more often than by chance, for each language.

A text is cut at punctuation and line breaks into pieces, these into words (A-Z
folded). Phrases of up to five words with at least ``least`` occurrences are
candidates. A candidate's score is its count against the counts of its two
parts, for the cut that explains it best.

1. Candidates are searched by length, by 64-bit names. A longer phrase can only be frequent if
   both phrases one word shorter in it are, so only such places are looked at.
   A fixed-size table of bits tells which these may be.
2. The candidates go into double-array tries of bounded size. Every task moves
   the states of all places of its texts through a trie at once, word by word,
   and counts the states that end a phrase. The tasks' counts are added.
3. Scores, overlaps and ranks are joins of the counted phrases.

Null and empty texts have no words, a null language is ``und``, repeated rows
count each time, and other columns do not matter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm import text as tx
from orderlake.llm.sums import SCHEMA, SEGMENTS, segment_rows, sum_segments
from orderlake.session import saved

LONGEST = 5
LEAST = 100
TOP = 2000
MOST_PHRASES = 1 << 20  # in one trie
CELL_BITS = 23

_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BETWEEN = _BREAKS.copy()
_BETWEEN[[0x20, 0x09]] = True


@dataclass
class Words:
    """The words of some texts in turn."""

    names: np.ndarray  # 64-bit names, different for each language
    piece: np.ndarray  # equal for words of one piece
    text: np.ndarray  # index of the text
    begin: np.ndarray
    end: np.ndarray


def language_names(column: pa.Array) -> np.ndarray:
    """A 64-bit name for the language of each text."""
    coded = column.dictionary_encode()
    names = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little")
             for x in coded.dictionary.to_pylist()]
    return np.array(names, dtype=np.uint64)[coded.indices.to_numpy()]


def split_words(data: np.ndarray, offsets: np.ndarray, languages: np.ndarray) -> Words:
    begin, end, first = tx.word_spans(data, offsets, _BETWEEN)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    breaks = np.cumsum(_BREAKS[data[offsets[0]:offsets[-1]]])
    names = tx.mix(tx.span_hashes(data, offsets, begin, end, lower=True) + languages[text])
    return Words(names, breaks[begin] + text, text, begin, end)


def joined_names(phrase: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Name of a phrase with one more word."""
    return tx.mix(phrase * np.uint64(0x9E3779B97F4A7C15) + word)


def batches_of_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, Words]]:
    """The words of texts (lang, text), about a megabyte at a time."""
    for batch in batches:
        data, offsets = tx.buffers(batch.column(1))
        for a, b in tx.chunks(offsets):
            if offsets[b] > offsets[a]:
                rows = batch.slice(a, b - a)
                yield rows, data[offsets[a]:offsets[b]], split_words(
                    data, offsets[a:b + 1], language_names(rows.column(0)))


def count_words(texts: DataFrame) -> DataFrame:
    """(lang, word, name, n) of all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, words in batches_of_words(batches):
            names, example, n = np.unique(words.names, return_index=True, return_counts=True)
            begin, size = words.begin[example], (words.end - words.begin)[example]
            bounds = np.concatenate(([0], np.cumsum(size)))
            letters = data[np.arange(bounds[-1]) + np.repeat(begin - bounds[:-1], size)]
            letters = np.where((letters >= 65) & (letters <= 90), letters + 32, letters).astype(np.uint8)
            shown = pa.StringArray.from_buffers(len(names), pa.py_buffer(bounds.astype(np.int32).tobytes()),
                                                pa.py_buffer(letters.tobytes()))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).take(pa.array(words.text[example])), shown,
                 pa.array(names.view(np.int64)), pa.array(n)], ["lang", "word", "name", "n"])

    return (texts.mapInArrow(tx.lean(count), "lang string, word string, name long, n long")
            .groupBy("lang", "word").agg(F.min("name").alias("name"), F.sum("n").alias("n")))


def possible(phrases: DataFrame) -> np.ndarray:
    """A table of bits that tells by a phrase's name whether it may be among these."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(1 << CELL_BITS, dtype=np.int16)
        for batch in batches:
            cells[batch.column(0).to_numpy().view(np.uint64) >> np.uint64(64 - CELL_BITS)] = 1
        yield segment_rows(cells)

    marked = phrases.select("name").coalesce(8).mapInArrow(tx.lean(mark), SCHEMA)
    return np.packbits(sum_segments(marked, 1 << CELL_BITS, np.int16) > 0)


def longer_phrases(texts: DataFrame, shorter: DataFrame, length: int, least: int) -> DataFrame:
    """(prefix, last, name) of phrases of ``length`` words that occur often enough, by the names of their parts."""
    bits = texts.sparkSession.sparkContext.broadcast(possible(shorter))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.unpackbits(bits.value).view(bool)
        for _, _, words in batches_of_words(batches):
            names, places = words.names, len(words.names) - length + 1
            if places <= 0:
                continue
            phrase = names
            for i in range(1, length - 1):
                phrase = joined_names(phrase[:-1], names[i:])
            known = cells[phrase >> np.uint64(64 - CELL_BITS)]
            at = np.flatnonzero(known[:places] & known[1:places + 1] & (words.piece[length - 1:] == words.piece[:places]))
            prefix, last = phrase[at], names[at + length - 1]
            _, example, n = np.unique(joined_names(prefix, last), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(prefix[example].view(np.int64)), pa.array(last[example].view(np.int64)), pa.array(n)],
                ["prefix", "last", "n"])

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [column.to_numpy().view(np.uint64) for column in batch.columns]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(joined_names(*parts).view(np.int64))],
                                             ["prefix", "last", "name"])

    return (texts.mapInArrow(tx.lean(search), "prefix long, last long, n long")
            .groupBy("prefix", "last").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
            .select("prefix", "last").mapInArrow(tx.lean(name), "prefix long, last long, name long"))


class DoubleArray:
    """A trie over rows of numbers below 256 ** ``digits``, each spelt in ``digits`` steps.

    A state is a place in two arrays. From state s, digit d leads to base[s] + d
    if ``check`` names s there. ``row`` tells which row ends in a state.
    """

    def __init__(self, rows: np.ndarray, sizes: np.ndarray):
        self.digits = max(1, -(-int(rows.max(initial=0)).bit_length() // 8))
        steps = np.stack([(rows >> (8 * (self.digits - 1 - i))) & 255 for i in range(self.digits)], axis=2)
        steps = steps.reshape(len(rows), rows.shape[1] * self.digits)
        node, edges, ends, made = np.zeros(len(rows), np.int64), [], np.zeros(len(rows), np.int64), 1
        for i in range(steps.shape[1]):
            live = np.flatnonzero(sizes * self.digits > i)
            found, index = np.unique(node[live] * 256 + steps[live, i], return_inverse=True)
            edges.append(found)
            node[live] = made + index
            made += len(found)
        ends[:] = node
        self.place(np.concatenate(edges) if edges else np.zeros(0, np.int64), made)
        self.row = np.full(len(self.base), -1, dtype=np.int32)
        self.row[self.state[ends]] = np.arange(len(rows))
        del self.state

    def place(self, edges: np.ndarray, nodes: int) -> None:
        """Find for each node a base at which the states of all its children are free, the largest nodes first.

        ``edges`` holds 256 * parent + digit of the nodes after the root, in their order.
        """
        parent, digit = edges // 256, edges % 256
        children = np.bincount(parent, minlength=nodes)
        order = np.lexsort((parent, -children[parent]))  # edges, with siblings together
        rng, size = np.random.default_rng(7), 4 * nodes + 1024
        used = np.zeros(size, dtype=bool)
        used[0] = True
        base, state = np.zeros(nodes, dtype=np.int64), np.zeros(nodes, dtype=np.int64)
        tries = 0
        while len(order):
            most = children[parent[order[0]]]
            now = order[:np.searchsorted(-children[parent[order]], -(most // 2), side="right")]
            heads = np.flatnonzero(np.diff(parent[now], prepend=-1))
            sizes = np.diff(np.append(heads, len(now)))
            start = rng.integers(1, size - 256, len(heads))
            slots = np.repeat(start, sizes) + digit[now]
            owner = np.full(size, -1, dtype=np.int64)
            owner[slots] = np.repeat(np.arange(len(heads)), sizes)
            free = ~used[slots] & (owner[slots] == np.repeat(np.arange(len(heads)), sizes))
            fits = np.logical_and.reduceat(free, heads)
            placed = np.repeat(fits, sizes)
            used[slots[placed]] = True
            base[parent[now[heads[fits]]]] = start[fits]
            state[now[placed] + 1] = slots[placed]
            order = np.concatenate((now[~placed], order[len(now):]))
            tries = 0 if fits.any() else tries + 1
            if tries == 20:
                used, size, tries = np.concatenate((used, np.zeros(size, dtype=bool))), 2 * size, 0
        self.base, self.check = np.zeros(size, dtype=np.int32), np.full(size, -1, dtype=np.int32)
        self.base[state] = base
        self.check[state[1:]] = state[parent]
        self.state = state

    def follow(self, states: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Move all states by one number each: those that go on, and their new states."""
        alive = np.arange(len(states))
        for i in range(self.digits):
            ahead = self.base[states] + ((numbers[alive] >> (8 * (self.digits - 1 - i))) & 255)
            known = self.check[ahead] == states
            alive, states = alive[known], ahead[known]
        return alive, states


def count_phrases(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Add ``a``, the exact number of occurrences, to phrases (name, words), which are not too many for one trie."""
    given = phrases.select("name", "words").toArrow()
    words, sizes = given["words"].combine_chunks(), given["words"].combine_chunks().value_lengths().to_numpy()
    vocabulary, numbers = np.unique(words.flatten().to_numpy().view(np.uint64), return_inverse=True)
    rows = np.zeros((len(sizes), sizes.max(initial=1)), dtype=np.int64)
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = numbers
    names = given["name"].to_numpy()
    size = -(-len(names) // SEGMENTS) * SEGMENTS
    shared = texts.sparkSession.sparkContext.broadcast((vocabulary, DoubleArray(rows, sizes), rows.shape[1]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, trie, longest = shared.value
        counts = np.zeros(size, dtype=np.int64)
        for _, _, words in batches_of_words(batches):
            if not len(vocabulary):
                continue
            number = np.minimum(np.searchsorted(vocabulary, words.names), len(vocabulary) - 1)
            known = vocabulary[number] == words.names
            start, states = np.arange(len(number)), np.zeros(len(number), dtype=np.int32)
            for i in range(longest):
                here = start + i
                inside = here < len(number)
                inside[inside] = known[here[inside]] & (words.piece[here[inside]] == words.piece[start[inside]])
                start, states = start[inside], states[inside]
                alive, states = trie.follow(states, number[start + i])
                start = start[alive]
                ended = trie.row[states]
                counts += np.bincount(ended[ended >= 0], minlength=len(counts))
        yield segment_rows(counts)

    counts = sum_segments(texts.mapInArrow(tx.lean(count), SCHEMA), size, np.int64)[:len(names)]
    shared.unpersist()
    return phrases.join(texts.sparkSession.createDataFrame(pa.table({"name": names, "a": counts})), "name")


def frequent_phrases(texts: DataFrame, longest: int = LONGEST, least: int = LEAST,
                     most: int = MOST_PHRASES) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, size, a) of all frequent phrases, words included, and (lang, n) with all words counted."""
    words = saved(count_words(texts))
    frequent = saved(words.where(F.col("n") >= least).select("lang", "word", "name"))
    levels = [frequent.select("lang", F.col("word").alias("phrase"), "name", F.array("name").alias("words"))]
    for length in range(2, longest + 1):
        found = longer_phrases(texts, levels[-1], length, least)
        before = levels[-1].select(F.col("name").alias("prefix"), "lang", "phrase", "words")
        levels.append(saved(found.join(before, "prefix").join(frequent.select(F.col("name").alias("last"), "word"), "last")
                            .select("lang", F.concat_ws(" ", "phrase", "word").alias("phrase"), "name",
                                    F.concat("words", F.array("last")).alias("words"))))
    phrases = reduce(DataFrame.union, levels)
    tries = 1 + phrases.count() // most
    shards = [phrases.where(F.pmod(F.xxhash64("name"), F.lit(tries)) == i) for i in range(tries)]
    counted = reduce(DataFrame.union, [saved(count_phrases(texts, shard)) for shard in shards])
    return (counted.where(F.col("a") >= least).select("lang", "phrase", F.size("words").alias("size"), "a"),
            words.groupBy("lang").agg(F.sum("n").alias("n")))


def score_phrases(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, n, score) of phrases of several words that no longer one makes needless.

    The score is floor(1000 * a * n / (l * r)) for the cut into two parts that
    makes it smallest, the first such cut. It is computed in whole numbers.
    """
    several = phrases.where("size > 1")
    words = F.split("phrase", " ")

    def part(start, length):
        return F.array_join(F.slice(words, start, length), " ")

    inner = (several.where("size > 2").select("lang", "a", F.explode(F.array(
        part(F.lit(1), F.col("size") - 1), part(F.lit(2), F.col("size") - 1))).alias("phrase")).distinct())
    kept = several.join(inner, ["lang", "phrase", "a"], "left_anti")
    cuts = kept.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "*", part(F.lit(1), F.col("cut")).alias("first"), part(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("rest"))
    counts = phrases.select("lang", "phrase", "a")
    whole = "cast({} as decimal(19, 0))"
    score = F.expr(f"({whole.format('a')} * {whole.format('n')} * 1000) div ({whole.format('l')} * {whole.format('r')})")
    return (cuts.join(counts.toDF("lang", "first", "l"), ["lang", "first"])
            .join(counts.toDF("lang", "rest", "r"), ["lang", "rest"]).join(totals, "lang")
            .withColumn("score", score)
            .groupBy("lang", "phrase", "a", "n")
            .agg(F.min(F.struct("score", "cut", "l", "r")).alias("s"))
            .select("lang", "phrase", "a", "s.l", "s.r", "n", "s.score"))


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, top: int = TOP,
                 most: int = MOST_PHRASES) -> DataFrame:
    """Each language's ``top`` phrases by score: (lang, rank, phrase, a, l, r, n, score)."""
    tx.prepare(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    phrases, totals = frequent_phrases(texts, longest, least, most)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (score_phrases(phrases, totals).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))


def collocations_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of each language of the folder's documents."""
    return collocations(tx.read_table(spark, folder, "documents"))
