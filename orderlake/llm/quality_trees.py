"""Quality classifier: histogram gradient-boosted trees over statistics of a text.

The statistics (shares of letters, symbols and repeated words, lengths,
compression) come from one vectorised pass over Arrow batches. Trees are
fitted on a bounded sample of labelled rows (``MAX_LABELLED``, chosen by a hash
of the id, so the same at every run) and kept as flat arrays; scoring walks all
texts of a batch down all trees with numpy indexing.

Null and empty texts have all-zero statistics and get a score like any other.
Without any label the score is 0.5. One output row per input row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import text as tx
from orderlake.llm.compression_bands import repeated_words

MAX_LABELLED = 20_000
KEEP_SCORE = 0.7
N_BINS = 64

_CLASSES = {
    "upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "wide": range(128, 256),
    "stop": b".,;:", "shout": b"!?", "bar": b"|", "mark": b"#*$%&<>{}[]=_\\/@~^+", "line": b"\n",
}
FEATURES = [*_CLASSES, "log_bytes", "log_words", "word_length", "distinct_words", "repeated_words",
            "doubled_words", "compression", "words_a_line"]


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of FEATURES for each text of an Arrow column."""
    data, offsets = tx.buffers(column)
    packer = zstandard.ZstdCompressor(level=1)
    out = np.zeros((len(offsets) - 1, len(FEATURES)), dtype=np.float32)
    member = np.zeros((len(_CLASSES), 256), dtype=np.int32)
    for row, codes in enumerate(_CLASSES.values()):
        member[row, list(codes)] = 1
    for a, b in tx.chunks(offsets):
        cut = offsets[a:b + 1]
        raw, size = data[cut[0]:cut[-1]], np.diff(cut)
        words, first = tx.word_hashes(data, cut, lower=True)
        n_words, sums = np.diff(first), np.zeros(len(raw) + 1, dtype=np.int32)
        part, full, some = out[a:b], np.maximum(size, 1), np.maximum(n_words, 1)
        for row in range(len(_CLASSES)):
            np.cumsum(member[row][raw], out=sums[1:])
            part[:, row] = np.diff(sums[cut - cut[0]]) / full
        text = np.repeat(np.arange(b - a), n_words)
        keys = np.sort((words >> np.uint64(24)) | (text.astype(np.uint64) << np.uint64(40)))
        new = np.ones(len(keys), dtype=bool)
        new[1:] = keys[1:] != keys[:-1]
        doubled = np.zeros(len(words), dtype=bool)
        doubled[1:] = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
        at = len(_CLASSES)
        part[:, at] = np.log1p(size)
        part[:, at + 1] = np.log1p(n_words)
        part[:, at + 2] = size / some
        part[:, at + 3] = np.bincount((keys[new] >> np.uint64(40)).astype(np.int64),
                                      minlength=b - a) / some
        part[:, at + 4] = repeated_words(words, first) / some
        part[:, at + 5] = np.bincount(text[doubled], minlength=b - a) / some
        part[:, at + 6] = [len(packer.compress(data[x:y])) / max(y - x, 1)
                           for x, y in zip(cut, cut[1:])]
        part[:, at + 7] = n_words / (1 + np.round(part[:, list(_CLASSES).index("line")] * full))
    return out


@dataclass
class Trees:
    """Complete binary trees as arrays: (tree, inner node) splits and (tree, leaf) values."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), dtype=np.int64)
            while len(node) and node[0] < inner:  # all rows are at the same depth
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, n_trees: int = 80, depth: int = 4, rate: float = 0.15,
              ridge: float = 5.0, least: float = 10.0) -> Trees:
    """Boost logistic loss; splits are searched over histograms of at most N_BINS bins a feature."""
    inner, leaves = 2**depth - 1, 2**depth
    trees = Trees(np.zeros((n_trees, inner), np.int64), np.full((n_trees, inner), np.inf),
                  np.zeros((n_trees, leaves)), 0.0)
    if len(y) == 0:
        return trees
    trees.start = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, N_BINS + 1)[1:-1])) for column in x.T]
    bins = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T)])
    total = np.full(len(y), trees.start)
    for t in range(n_trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend, node = p - y, np.maximum(p * (1 - p), 1e-6), np.zeros(len(y), dtype=np.int64)
        for level in range(depth):
            width, offset = 2**level, 2**level - 1
            best, local = np.full(width, 1e-6), node - offset
            for f, (edge, column) in enumerate(zip(edges, bins)):
                if not len(edge):
                    continue
                cell = local * N_BINS + column
                g, h = (np.cumsum(np.bincount(cell, w, width * N_BINS).reshape(width, N_BINS), axis=1)
                        for w in (slope, bend))
                g_all, h_all, g, h = g[:, -1:], h[:, -1:], g[:, :len(edge)], h[:, :len(edge)]
                gain = (g**2 / (h + ridge) + (g_all - g)**2 / (h_all - h + ridge)
                        - g_all**2 / (h_all + ridge))
                gain[(h * 4 < least) | ((h_all - h) * 4 < least)] = 0
                split = gain.argmax(axis=1)
                top = gain[np.arange(width), split]
                better = np.flatnonzero(top > best)
                best[better] = top[better]
                trees.feature[t, offset + better] = f
                trees.threshold[t, offset + better] = edge[split[better]]
            go = x[np.arange(len(y)), trees.feature[t, node]] > trees.threshold[t, node]
            node = 2 * node + 1 + go
        leaf = node - inner
        trees.value[t] = -rate * np.bincount(leaf, slope, leaves) / (
            np.bincount(leaf, bend, leaves) + ridge)
        total += trees.value[t][leaf]
    return trees


def train_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Trees:
    """Fit on at most ``max_labelled`` rows of (doc_id, quality) whose document exists."""
    chosen = (labels.where("doc_id is not null and quality in (0, 1)")
              .groupBy("doc_id").agg(F.max("quality").cast("double").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    schema = "quality double, stats array<float>"

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = text_statistics(batch.column(1))
            flat = pa.array(stats.ravel())
            ends = pa.array(np.arange(len(stats) + 1, dtype=np.int32) * len(FEATURES))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(ends, flat)], ["quality", "stats"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("quality", "text").mapInArrow(tx.lean(measure), schema).toArrow())
    x = np.array(rows["stats"].to_pylist(), dtype=np.float32).reshape(-1, len(FEATURES))
    y = rows["quality"].to_numpy()
    order = np.lexsort((*x.T, y))  # the fit does not depend on the order of arrival
    return fit_trees(x[order], y[order])


def score_quality(docs: DataFrame, trees: Trees, keep_score: float = KEEP_SCORE) -> DataFrame:
    """All columns of ``docs`` plus ``score`` and ``predicted`` (1 if score >= keep_score)."""
    kept = [c for c in docs.columns if c.lower() not in ("score", "predicted")]
    source = docs.select(*[docs[f"`{c}`"] for c in kept])
    schema = tx.with_columns(source.schema, score="double", predicted="int")
    at = kept.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = trees.score(text_statistics(batch.column(at)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(p), pa.array((p >= keep_score).astype(np.int32))],
                [*batch.schema.names, "score", "predicted"])

    return source.mapInArrow(tx.lean(score), schema)


def document_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a quarter of the ids (by crc32) is never learnt from."""
    docs = tx.read_table(spark, folder, "documents")
    labels = tx.read_table(spark, folder, "labels")
    part = F.crc32(F.col("doc_id").cast("string")) % 4
    trees = train_quality(docs, labels.where(part != 2))
    return score_quality(docs.select("doc_id", "text"), trees).select(
        "doc_id", (part == 2).alias("held_out"), "score", "predicted")
