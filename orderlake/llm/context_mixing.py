"""Language-model scoring by logistic mixing of hashed-context bit predictors.

A text is a sequence of words (A-Z folded) and one end token. The model gives
each token a probability: first whether it is the end, then the bits of the
word's bytes and of a closing space. Every bit is predicted from five contexts
within the word: one, two, three and four bytes back, and all bytes so far.
Each context owns a slot of a hashed table that holds how often either bit
followed it in all training words. The predictions are combined in the logistic
domain by weights that a gate selects by how often the contexts were seen, and
the result is refined by an adaptive probability map.

Contexts are kept apart by the group of the training document (its language),
so there is one set of predictions for each group. A text's groups are not
looked at when it is scored: its probability is the mean over the groups,
weighted by their share of the training documents.

The tables, the mixing weights and the map are learnt from every training word of
the corpus, as often as it occurs. To learn the weights, each word is predicted as
if one of its occurrences had not been counted.

As no context crosses a word, each distinct word is scored once. Frequent words
are looked up in a bounded table sent to all tasks (fewer than ``FREQUENT``
words, since each makes up more than that share of all words); the others are
joined.

Null and empty texts are a single end token. Rows that share a doc_id count as
parts of one document and give one row.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import text as tx
from orderlake.llm.sums import SCHEMA as SUMS, SEGMENTS, segment_rows, sum_segments
from orderlake.session import saved

TABLE_BITS = (16, 18, 19, 20, 22)  # slots of the tables for 1, 2, 3, 4 and all bytes of context
MIXING_PASSES = 6  # over the distinct words, at most
FREQUENT = 2_000_000
WORDS_A_TASK = 1_000_000
GROUPS = 8  # the groups with most documents; all others share one

_STARTS = np.concatenate(([0], np.cumsum([1 << bits for bits in TABLE_BITS])))
_SLOTS = int(_STARTS[-1])
_GATES = 8 * 4 * 2
_STEPS = 33
_M = np.uint64(0x9E3779B97F4A7C15)


def word_bytes(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of the words, a space after each; the word of each byte; a number per context."""
    data, offsets = tx.buffers(words)
    size, n = np.diff(offsets), len(offsets) - 1
    word = np.repeat(np.arange(n), size + 1)
    first = np.concatenate(([0], np.cumsum(size + 1)))
    codes = np.full(first[-1], 32, dtype=np.uint8)
    inner = np.ones(first[-1], dtype=bool)
    inner[first[1:] - 1] = False
    codes[inner] = data[offsets[0]:offsets[-1]]
    place = np.arange(len(codes)) - first[word]
    wide = codes.astype(np.uint64) + np.uint64(1)
    contexts = np.zeros((len(TABLE_BITS), len(codes)), dtype=np.uint64)
    rolled = np.zeros(len(codes), dtype=np.uint64)
    for back in range(1, 5):
        shifted = np.zeros(len(codes), dtype=np.uint64)
        shifted[back:] = wide[:-back]
        shifted[place < back] = 0
        rolled = rolled * np.uint64(257) + shifted
        contexts[back - 1] = rolled
    up, down = tx.powers(0x9E3779B97F4A7C15 | 5, len(codes) + 1)
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(tx.mix(wide) * up[:len(codes)], out=sums[1:])
    contexts[-1] = (sums[:-1] - sums[first[word]]) * down[first[word]]
    return codes, word, contexts


def in_group(contexts: np.ndarray, group: np.ndarray | int) -> np.ndarray:
    """Hashes of the contexts of words of the given group."""
    return tx.mix(contexts + (np.asarray(group, dtype=np.uint64) + np.uint64(1)) * _M)


def bit_slots(codes: np.ndarray, contexts: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray]:
    """The slot of each context for one bit of each byte (0 the highest), and the bits."""
    node = (np.uint64(1) << np.uint64(bit)) | (codes >> np.uint8(8 - bit) if bit else 0 * codes).astype(np.uint64)
    mixed = (contexts ^ (node * _M)) * _M
    slots = np.stack([(row >> np.uint64(64 - bits)).astype(np.int64) + start
                      for row, bits, start in zip(mixed, TABLE_BITS, _STARTS)])
    return slots, (codes >> np.uint8(7 - bit)) & 1


def squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -14, 14)))


def slot_inputs(zero: np.ndarray, one: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretched prediction of every slot, and its part of the gate: how often it was seen."""
    total = zero + one
    guess = np.log((one + np.float32(0.02)) / (zero + np.float32(0.02))) * (total / (total + np.float32(0.5)))
    seen = np.minimum(np.log2(total + 1), 14)
    level = np.zeros(len(total), dtype=np.uint8)
    level[_STARTS[-2]:] = (seen[_STARTS[-2]:] // 2 * 8 + (np.minimum(zero, one)[_STARTS[-2]:] > 0)).astype(np.uint8)
    level[_STARTS[-3]:_STARTS[-2]] = (seen[_STARTS[-3]:_STARTS[-2]] // 4 * 2).astype(np.uint8)
    return guess, level


def mixer_inputs(slots: np.ndarray, guess: np.ndarray, level: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The predictions of all contexts and a constant, and the gate."""
    x = np.full((len(slots) + 1, slots.shape[1]), 0.3)
    x[:-1] = guess[slots]
    return x, (level[slots[-1]] + level[slots[-2]]).astype(np.int64)


def mix(weights: np.ndarray, x: np.ndarray, gate: np.ndarray) -> np.ndarray:
    return sum(column[gate] * row for column, row in zip(weights.T.copy(), x))


def map_cells(mixed: np.ndarray, gate: np.ndarray) -> np.ndarray:
    """The cell of the refining map."""
    return gate * _STEPS + np.round(np.clip(mixed, -8, 8) * 2).astype(np.int64) + 16


@dataclass
class BitMixer:
    """Predictions and gate of every context slot, mixing weights by gate, and the refining map."""

    guess: np.ndarray
    level: np.ndarray
    weights: np.ndarray
    refined: np.ndarray

    def log10(self, words: pa.Array, groups: int) -> np.ndarray:
        """log10 of each word's probability in each group."""
        out = np.zeros((len(words), groups))
        for a, b in tx.chunks(tx.buffers(words)[1], 1 << 17):
            codes, word, contexts = word_bytes(words.slice(a, b - a))
            for group in range(groups):
                hashed, likely = in_group(contexts, group), np.ones(len(codes))
                for bit in range(8):
                    slots, bits = bit_slots(codes, hashed, bit)
                    x, gate = mixer_inputs(slots, self.guess, self.level)
                    mixed = mix(self.weights, x, gate)
                    p = 0.5 * (squash(mixed) + self.refined[map_cells(mixed, gate)])
                    likely *= np.where(bits == 1, p, 1 - p)
                out[a:b, group] = np.bincount(word, np.log10(likely), minlength=b - a)
        return out


def first_weights() -> np.ndarray:
    """Trust all bytes so far where they have been seen, and the longest short contexts elsewhere."""
    weights = np.zeros((_GATES, len(TABLE_BITS) + 1))
    weights[8:, -2] = 1.0
    weights[:8, -3], weights[:8, -4] = 0.6, 0.3
    return weights


def mixing_errors(words: DataFrame, inputs: Broadcast, weights: np.ndarray) -> list[np.ndarray]:
    """How well weights predict the bits of all (word, part, n) rows, each n times.

    Returns by gate the loss, its gradient and its curvature, and by cell of the
    map the number of bits and of ones. The curvature lies halfway (in logarithms)
    between the true one, whose steps are too long while predictions are overconfident,
    and a bound whose steps never make the loss worse but are short.
    """
    k = weights.shape[1]
    shapes = [(_GATES,), (_GATES, k), (_GATES, k, k), (_GATES * _STEPS,), (_GATES * _STEPS,)]
    ends = np.cumsum([int(np.prod(shape)) for shape in shapes])
    size = -(-int(ends[-1]) // SEGMENTS) * SEGMENTS

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        guess, level = inputs.value
        sums = np.zeros(size)
        loss, gradient, curvature, seen, ones = (
            part.reshape(shape) for part, shape in zip(np.split(sums, ends), shapes))
        for batch in batches:
            column = batch.column(0).cast(pa.string(), safe=False)
            part, n = batch.column(1).to_numpy(), batch.column(2).to_numpy().astype(float)
            for a, b in tx.chunks(tx.buffers(column)[1], 1 << 17):
                codes, word, contexts = word_bytes(column.slice(a, b - a))
                hashed, times = in_group(contexts, part[a:b][word]), n[a:b][word]
                for bit in range(8):
                    slots, bits = bit_slots(codes, hashed, bit)
                    x, gate = mixer_inputs(slots + _SLOTS * bits.astype(np.int64), guess, level)
                    mixed = mix(weights, x, gate)
                    p, cell = squash(mixed), map_cells(mixed, gate)
                    loss -= np.bincount(gate, times * np.log(np.where(bits == 1, p, 1 - p)), _GATES)
                    seen += np.bincount(cell, times, len(seen))
                    ones += np.bincount(cell, times * bits, len(ones))
                    order = np.argsort(gate.astype(np.uint8), kind="stable")
                    x, error = x[:, order], (times * (p - bits))[order]
                    safe = np.where(np.abs(mixed) < 1e-3, 0.25, (p - 0.5) / np.where(mixed == 0, 1, mixed))
                    spread = (times * np.sqrt(p * (1 - p) * safe))[order]
                    bounds = np.concatenate(([0], np.cumsum(np.bincount(gate, minlength=_GATES))))
                    for g in np.flatnonzero(np.diff(bounds)):
                        own = slice(bounds[g], bounds[g + 1])
                        gradient[g] += x[:, own] @ error[own]
                        curvature[g] += (x[:, own] * spread[own]) @ x[:, own].T
        if seen.any():
            yield segment_rows(sums)

    found = sum_segments(words.where("n > 0").select("word", "part", "n").mapInArrow(add, SUMS), size, np.float64)
    return [part.reshape(shape) for part, shape in zip(np.split(found, ends), shapes)]


def learn_mixing(counts: np.ndarray, words: DataFrame) -> BitMixer:
    """Fit the weights of each gate to all training words by Newton steps, then the map to what they predict.

    A step that makes a gate worse is shortened. A weak pull to the first weights
    keeps gates with few bits near them.
    """
    zero, one = counts
    without = [slot_inputs(np.maximum(zero - 1, 0), one), slot_inputs(zero, np.maximum(one - 1, 0))]
    inputs = words.sparkSession.sparkContext.broadcast(tuple(np.concatenate(pair) for pair in zip(*without)))
    first = first_weights()
    kept, step, least = first, np.zeros_like(first), np.full(_GATES, np.inf)
    seen, ones = np.zeros((2, _GATES, _STEPS))
    for _ in range(MIXING_PASSES):
        tried = kept + step
        loss, gradient, curvature, bits_seen, bits_one = mixing_errors(words, inputs, tried)
        loss = loss + ((tried - first) ** 2).sum(axis=1) / 2
        better, before = loss < least, least.sum()
        newton = np.linalg.solve(curvature + np.eye(first.shape[1]), -(gradient + tried - first)[..., None])[..., 0]
        kept, step = np.where(better[:, None], tried, kept), np.where(better[:, None], newton, step / 4)
        seen[better], ones[better] = (n.reshape(_GATES, _STEPS)[better] for n in (bits_seen, bits_one))
        least = np.minimum(loss, least)
        if before - least.sum() <= 1e-4 * before < np.inf:
            break
    inputs.destroy()
    centres = squash((np.arange(_STEPS) - 16) / 2)
    return BitMixer(*slot_inputs(zero, one), kept, ((ones + 10 * centres) / (seen + 10)).ravel())


def count_words(docs: DataFrame) -> DataFrame:
    """(word, part, n) of (text, part) rows: how often each distinct word occurs in each group.

    ``part`` is the group of a training text and -1 for others, whose words get n = 0.
    """

    def rows(found: dict[int, Counter]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([word for words in found.values() for word in words], pa.binary()),
             pa.array(np.repeat(np.array([*found], np.int32), [len(words) for words in found.values()])),
             pa.array([n if part >= 0 else 0 for part, words in found.items() for n in words.values()],
                      pa.int64())], ["word", "part", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, Counter] = {}
        for batch in batches:
            data, offsets = tx.buffers(batch.column(0))
            for part, x, y in zip(batch.column(1).to_pylist(), offsets, offsets[1:]):
                found.setdefault(part, Counter()).update(data[x:y].tobytes().lower().split())
                if sum(map(len, found.values())) > 500_000:
                    yield rows(found)
                    found = {}
        yield rows(found)

    return (docs.select("text", "part").mapInArrow(count, "word binary, part int, n long")
            .groupBy("word", "part").agg(F.sum("n").alias("n")))


def add_bits(counts: np.ndarray, words: pa.Array, part: np.ndarray, n: np.ndarray) -> None:
    """Count the bits of words seen n times each into counts[bit * _SLOTS + slot]."""
    for a, b in tx.chunks(tx.buffers(words)[1], 1 << 18):
        codes, word, contexts = word_bytes(words.slice(a, b - a))
        hashed, times = in_group(contexts, part[a:b][word]), n[a:b][word]
        for bit in range(8):
            slots, bits = bit_slots(codes, hashed, bit)
            for row in slots:
                np.add.at(counts, row + _SLOTS * bits.astype(np.int64), times)


def count_bits(words: DataFrame) -> np.ndarray:
    """How often a zero and a one followed each context slot, over all training words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * _SLOTS)
        for batch in batches:
            add_bits(counts, batch.column(0).cast(pa.string(), safe=False), batch.column(1).to_numpy(),
                     batch.column(2).to_numpy().astype(float))
        if counts.any():
            yield segment_rows(counts.astype(np.float32))

    rows = words.where("n > 0").select("word", "part", "n").mapInArrow(count, SUMS)
    return sum_segments(rows, 2 * _SLOTS, np.float32).reshape(2, _SLOTS)


def score_words(words: DataFrame, model: BitMixer, groups: int, total: int, distinct: int,
                ends: int) -> DataFrame:
    """(key, n, base, scores): log10 probabilities of every distinct word, by group for the mixer."""
    going_on = np.log10((total - ends + 0.5) / (total + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0).cast(pa.string(), safe=False)
            data, offsets = tx.buffers(column)
            n = batch.column(1)
            base = np.log10((n.to_numpy() + 0.1) / (total + 0.1 * (distinct + 1)))
            keys = tx.word_hashes(data, offsets)[0].view(np.int64)
            scores = model.log10(column, groups) + going_on
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), n, pa.array(base), as_lists(scores)], ["key", "n", "base", "scores"])

    return words.select("word", "n").mapInArrow(score, "key long, n long, base double, scores array<double>")


def as_lists(rows: np.ndarray) -> pa.Array:
    """A matrix as an Arrow list column."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))


def score_documents(docs: DataFrame, held_out: Column, group: str | None = None) -> DataFrame:
    """Score every text with a model learnt from the rows that are not held out.

    ``group`` names a column of the training documents by which contexts are
    kept apart. Returns doc_id, held_out, n_tokens, n_known, train_tokens,
    base_score (a smoothed unigram model), score and bits_per_byte.
    """
    spark = docs.sparkSession
    tx.prepare(spark)
    docs = docs.select("doc_id", "text", F.coalesce(~held_out, F.lit(True)).alias("learn"),
                       (F.col(group).cast("string") if group else F.lit("all")).alias("name"))
    sizes = docs.where("learn").groupBy("name").count()
    ends = int(sizes.agg(F.sum("count")).first()[0] or 0)
    largest = sizes.where("name is not null").orderBy(F.desc("count"), "name").limit(GROUPS).collect()
    shares = [r["count"] for r in largest]
    shares += [ends - sum(shares)] if ends > sum(shares) or not shares else []
    names = F.array(*[F.lit(r["name"]) for r in largest]) if largest else F.array(F.lit(""))
    place = F.coalesce(F.array_position(names, F.col("name")), F.lit(0))
    part = F.when(~F.col("learn"), -1).when(place == 0, len(largest)).otherwise(place - 1).cast("int")
    groups = len(shares)

    counted = saved(count_words(docs.withColumn("part", part)))
    words = saved(counted.groupBy("word").agg(F.sum("n").alias("n")))
    size = words.agg(F.sum("n"), F.count_if(F.col("n") > 0), F.count("*")).first()
    total, distinct = int(size[0] or 0) + ends, int(size[1] or 0) + (ends > 0)

    # Every task returns tables of full size, so there are only as many tasks as the words need.
    tables = count_bits(counted.repartition(1 + size[2] // WORDS_A_TASK))
    model = learn_mixing(tables, counted)

    scored = saved(score_words(words, model, groups, total, distinct, ends))
    often = max(total // FREQUENT, 1)
    table = scored.where(F.col("n") > often).toArrow().sort_by("key")
    known = np.column_stack([table["base"].to_numpy(),
                             table["scores"].combine_chunks().flatten().to_numpy().reshape(-1, groups)])
    frequent = spark.sparkContext.broadcast((table["key"].to_numpy(), known))
    parts = known_words(docs, frequent, groups, ends > 0)
    rare = scored.where(F.col("n") <= often).select("key", "n", F.col("base").alias("b"), F.col("scores").alias("s"))
    joined = parts.join(rare, "key", "left")

    def summed(known: Column, rare: Column) -> Column:
        return F.sum(F.coalesce(known, rare * F.col("times"), F.lit(0)))

    end_base = float(np.log10((ends + 0.1) / (total + 0.1 * (distinct + 1))))
    end_score = float(np.log10((ends + 0.5) / (total + 1)))
    by_group = [f"_{g}" for g in range(groups)]
    documents = joined.groupBy("doc_id").agg(
        F.bool_and(~F.col("learn")).alias("held_out"), F.sum("n_tokens").alias("n_tokens"),
        summed(F.col("n_known"), (F.col("n") > 0).cast("long")).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (summed(F.col("base"), F.col("b")) + F.count("n_tokens") * end_base).alias("base_score"),
        F.sum("n_bytes").alias("n_bytes"), F.count("n_tokens").alias("texts"),
        *[summed(F.get("scores", F.lit(g)), F.get("s", F.lit(g))).alias(name) for g, name in enumerate(by_group)])
    weighted = F.array(*[F.col(name) + float(np.log10((n + 0.5) / (ends + 0.5 * groups)))
                         for name, n in zip(by_group, shares)])
    best = F.array_max(weighted)
    mean = best + F.log10(F.aggregate(weighted, F.lit(0.0), lambda total, x: total + F.pow(F.lit(10.0), x - best)))
    score = mean + F.col("texts") * end_score
    return (documents.withColumn("score", score)
            .withColumn("bits_per_byte", F.col("score") * -float(np.log2(10)) / F.greatest("n_bytes", F.lit(1)))
            .drop("n_bytes", "texts", *by_group))


def known_words(docs: DataFrame, frequent: Broadcast, groups: int, end_known: bool) -> DataFrame:
    """For each text one row with the sums over its frequent words, and one for each rare word (key, times)."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, known = frequent.value
        names = ["doc_id", "learn", "key", "times", "n_tokens", "n_known", "n_bytes", "base", "scores"]
        for batch in batches:
            data, offsets = tx.buffers(batch.column(1))
            for a, b in tx.chunks(offsets):
                found, first = tx.word_hashes(data, offsets[a:b + 1], lower=True)
                found, n = found.view(np.int64), b - a
                text = np.repeat(np.arange(n), np.diff(first))
                at = np.minimum(np.searchsorted(keys, found), max(len(keys) - 1, 0))
                hit = keys[at] == found if len(keys) else np.zeros(len(found), dtype=bool)
                sums = np.stack([np.bincount(text[hit], column[at[hit]], minlength=n) for column in known.T], axis=1)
                ids, learn = batch.column(0).slice(a, n), batch.column(2).slice(a, n)
                yield pa.RecordBatch.from_arrays(
                    [ids, learn, pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.array(np.diff(first) + 1),
                     pa.array(np.bincount(text[hit], minlength=n) + end_known), pa.array(np.diff(offsets[a:b + 1])),
                     pa.array(sums[:, 0]), as_lists(sums[:, 1:])], names)
                text, found = text[~hit], found[~hit]
                order = np.lexsort((found, text))
                text, found = text[order], found[order]
                new = np.flatnonzero(np.concatenate(([True], (text[1:] != text[:-1]) | (found[1:] != found[:-1])))
                                     if len(text) else np.zeros(0, bool))
                m, rows = len(new), pa.array(text[new])
                blank = pa.nulls(m, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [ids.take(rows), learn.take(rows), pa.array(found[new]),
                     pa.array(np.diff(np.append(new, len(text)))), blank, blank, blank,
                     pa.nulls(m, pa.float64()), pa.nulls(m, pa.list_(pa.float64()))], names)

    return docs.select("doc_id", "text", "learn").mapInArrow(
        add, "doc_id long, learn boolean, key long, times long, n_tokens long, n_known long, n_bytes long, "
             "base double, scores array<double>")


def document_likelihood_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a tenth of the ids (by crc32) is never learnt from."""
    docs = tx.read_table(spark, folder, "documents")
    return score_documents(docs, F.crc32(F.col("doc_id").cast("string")) % 10 == 0, group="lang")
