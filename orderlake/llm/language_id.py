"""Language identification: sparse multinomial logistic regression on character n-grams.

Runs of one to three characters (letters folded to lower case, anything else a
space) are hashed to ``BUCKETS`` features weighted by TF-IDF. Document
frequencies come from every labelled training text. The weights are learnt by
follow-the-regularised-leader with elastic-net penalties on a bounded sample
(``TEXTS_PER_LANGUAGE`` for each language, chosen by a hash of the id), and the
probabilities are then sharpened or softened by one temperature fitted on a
part of that sample kept aside.

A null text, one without any letter, and every text when there is nothing to
learn from get language ``und`` with score 0. One output row per input row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm import text as tx

BUCKETS = 1 << 13
TEXTS_PER_LANGUAGE = 500
UNKNOWN = "und"

_folding: list[np.ndarray] = []


def folding() -> np.ndarray:
    """Lower-case code point of each letter, 32 for any other character."""
    if not _folding:
        table = np.full(0x110000, 32, dtype=np.uint32)
        for code in range(0x323B0):  # the last block with letters ends here
            char = chr(code)
            if char.isalpha():
                low = char.lower()
                table[code] = ord(low) if len(low) == 1 else code
        _folding.append(table)
    return _folding[0]


def ngram_counts(column: pa.Array) -> Iterator[np.ndarray | None]:
    """Counts of each feature for each text; None where a text has no letter."""
    data, offsets = tx.buffers(column)
    for a, b in tx.chunks(offsets, 1 << 20):
        cut = offsets[a:b + 1] - offsets[a]
        raw = data[offsets[a]:offsets[b]]
        begins = np.zeros(len(raw) + 1, dtype=np.int64)
        np.cumsum((raw & 0xC0) != 0x80, out=begins[1:])
        chars = folding()[np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)]
        letters = np.concatenate(([0], np.cumsum(chars != 32)))
        at = begins[cut]
        one = chars * np.uint32(0x9E3779B1)
        two, three = one.copy(), one.copy()
        two[:-1] = (one[:-1] ^ np.uint32(0x5BD1E995)) * np.uint32(0x85EBCA77) + one[1:]
        three[:-1] = (two[:-1] ^ np.uint32(0x27D4EB2F)) * np.uint32(0xC2B2AE3D)
        three[:-2] += one[2:]
        grams = [((h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(19)).astype(np.int64)
                 for h in (one, two, three)]
        for x, y in zip(at, at[1:]):
            if letters[y] == letters[x]:
                yield None
            else:
                yield np.bincount(np.concatenate([g[x:max(x, y - n)] for n, g in enumerate(grams)]),
                                  minlength=BUCKETS)


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, counts: np.ndarray) -> np.ndarray:
        x = np.log1p(counts) * self.idf
        return x / max(np.sqrt(x @ x), 1e-12)

    def predict(self, counts: np.ndarray | None) -> tuple[str, float]:
        if counts is None or not self.languages:
            return UNKNOWN, 0.0
        p = softmax(self.features(counts) @ self.weights / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def follow_the_leader(x: list[tuple[np.ndarray, np.ndarray]], y: np.ndarray, n_classes: int,
                      n_features: int = BUCKETS, passes: int = 2,
                      alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02,
                      l2: float = 0.02) -> np.ndarray:
    """Weights (feature, class) after online FTRL-proximal updates over (features, values) rows."""
    z, n = np.zeros((n_features, n_classes)), np.zeros((n_features, n_classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0,
                        (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    for _ in range(passes):
        for (on, values), label in zip(x, y):
            w = weights(z[on], n[on])
            slope = softmax(values @ w)
            slope[label] -= 1
            g = np.outer(values, slope)
            z[on] += g - (np.sqrt(n[on] + g * g) - np.sqrt(n[on])) / alpha * w
            n[on] += g * g
    return weights(z, n)


def fit_temperature(scores: np.ndarray, y: np.ndarray) -> float:
    """The temperature that makes the true labels of the given rows most likely."""
    if not len(y):
        return 1.0
    grid = np.exp(np.linspace(np.log(0.02), np.log(5), 80))
    loss = [-np.log(softmax(scores / t)[np.arange(len(y)), y] + 1e-9).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def document_frequencies(docs: DataFrame) -> tuple[int, np.ndarray]:
    """Number of texts with letters and, for each feature, of texts that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS + 1, dtype=np.int64)
        for batch in batches:
            for counts in ngram_counts(batch.column(0)):
                if counts is not None:
                    found[:-1] += counts > 0
                    found[-1] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS + 1)), pa.array(found)],
                                         ["bucket", "texts"])

    rows = (docs.select("text").mapInArrow(count, "bucket long, texts long")
            .groupBy("bucket").agg(F.sum("texts").alias("texts")).toArrow())
    found = np.zeros(BUCKETS + 1, dtype=np.int64)
    found[rows["bucket"].to_numpy()] = rows["texts"].to_numpy()
    return int(found[-1]), found[:-1]


def train_languages(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from (doc_id, text, lang) rows; rows without text or lang are left out."""
    known = docs.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    total, found = document_frequencies(known)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (known.where("doc_id is not null").select("doc_id", "lang")
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(lang, place, on.astype(np.int32), counts[on].astype(np.float32))
                    for lang, place, counts in zip(batch.column(0).to_pylist(),
                                                   batch.column(1).to_pylist(),
                                                   ngram_counts(batch.column(2)))
                    if counts is not None for on in [np.flatnonzero(counts)]]
            kinds = pa.string(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.float32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind)
                 for column, kind in zip(zip(*rows) if rows else [[]] * 4, kinds)],
                ["lang", "place", "bucket", "count"])

    rows = (known.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("lang", "place", "text")
            .mapInArrow(measure, "lang string, place int, bucket array<int>, count array<float>")
            .toArrow().sort_by([("place", "ascending"), ("lang", "ascending")]))
    languages = sorted(set(rows["lang"].to_pylist()))
    model = LanguageModel(languages, np.log((1 + total) / (1 + found)) + 1,
                          np.zeros((BUCKETS, len(languages))))
    if not languages:
        return model
    y = np.array([languages.index(lang) for lang in rows["lang"].to_pylist()])
    x = []
    for buckets, counts in zip(rows["bucket"], rows["count"]):
        on = buckets.values.to_numpy()
        values = np.log1p(counts.values.to_numpy().astype(float)) * model.idf[on]
        x.append((on, values / max(np.sqrt(values @ values), 1e-12)))
    aside = np.arange(len(y)) % 5 == 4
    model.weights = follow_the_leader([row for row, out in zip(x, aside) if not out], y[~aside],
                                      len(languages))
    scores = np.array([values @ model.weights[on] for (on, values), out in zip(x, aside) if out])
    model.temperature = fit_temperature(scores, y[aside])
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) of every text."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(counts) for counts in ngram_counts(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double")


def document_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a fifth of the ids (by crc32) is never learnt from."""
    docs = tx.read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return (identify_languages(docs, train_languages(docs.where(~held_out)))
            .withColumn("held_out", held_out))
