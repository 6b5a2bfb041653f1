"""Quality rule: keep texts whose compression ratios lie within limits for their length.

Repetitive text compresses far better than prose, random text far worse. Each
text is compressed with zstandard as a whole and in fixed chunks; a band of
accepted ratios depends on the number of bytes compressed, since short inputs
compress less. The chunk ratios catch a long text that is only in part
repetitive or random.

``BANDS`` are wide limits that suit most prose. ``fit_bands`` raises the lower
ones to what good texts of the corpus compress to at each length, which also
rejects word lists and texts with filler between the words.

Null and empty texts have no words and fail the base rule. Every input row
gives one output row, repeated rows included; other columns are ignored.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import text as tx

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
CHUNK = 4096
MAX_BAD_CHUNKS = 0.25
MAX_LOSS = 0.005  # share of the good texts that may compress better than the limit for their length
PRIOR = 5  # a wide limit counts as much as so many good texts

# (inputs of at least so many bytes, least and greatest accepted compressed / raw)
BANDS = [
    (0, 0.42, 2.00),
    (256, 0.38, 0.95),
    (512, 0.34, 0.85),
    (1024, 0.29, 0.78),
    (4096, 0.25, 0.72),
    (16384, 0.22, 0.70),
]

SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long, n_bytes long, ratio double, bad_chunks double, base_failed boolean, kept boolean")


def within_band(size: int, compressed: int, bands: list[tuple[int, float, float]]) -> bool:
    """Whether compressed / size is accepted for an input of ``size`` bytes."""
    _, low, high = bands[bisect_right(bands, size, key=lambda band: band[0]) - 1]
    return low * size <= compressed <= high * size


def chunk_bounds(size: int, chunk: int) -> list[tuple[int, int]]:
    """Fixed chunks; a rest shorter than half a chunk joins the one before it."""
    cuts = list(range(0, size, chunk)) + [size]
    if len(cuts) > 2 and cuts[-1] - cuts[-2] < chunk // 2:
        del cuts[-2]
    return list(zip(cuts, cuts[1:]))


def repeated_line_count(raw: bytes) -> int:
    """Lines with a word that equal an earlier line of the text."""
    if b"\n" not in raw:
        return 0
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def repeated_words(words: np.ndarray, first: np.ndarray, width: int = 3) -> np.ndarray:
    """Per text, the words that lie in a window of ``width`` words found twice or more in it."""
    windows, bounds = tx.text_windows(words, first, width)
    counts = np.diff(bounds)
    text = np.repeat(np.arange(len(counts)), counts)
    keys = windows ^ tx.mix(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    again = np.zeros(len(keys), dtype=bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    start = np.flatnonzero(again) - bounds[text[again]] + first[text[again]]
    for shift in range(width):
        covered[start + shift + 1] = 1
    return np.diff(np.cumsum(covered)[first])


def score_batches(batches: Iterator[pa.RecordBatch], bands, chunk: int,
                  max_bad_chunks: float) -> Iterator[pa.RecordBatch]:
    packer = zstandard.ZstdCompressor(level=3)
    symbol = np.zeros(256, dtype=np.int64)
    symbol[list(SYMBOLS)] = 1
    for batch in batches:
        data, offsets = tx.buffers(batch.column(1))
        parts = []
        for a, b in tx.chunks(offsets):
            cut = offsets[a:b + 1]
            base, raw_bytes = cut[0], data[cut[0]:cut[-1]]
            words, first = tx.word_hashes(data, cut)
            total = np.zeros((2, len(raw_bytes) + 1), dtype=np.int64)
            np.cumsum(((raw_bytes & 0xC0) != 0x80) & ~tx.SPACES[raw_bytes], out=total[0, 1:])
            np.cumsum(symbol[raw_bytes], out=total[1, 1:])
            n_chars, n_symbols = np.diff(total[:, cut - base], axis=1)
            ratio, bad, lines, good = (np.zeros(b - a) for _ in range(4))
            for i in range(b - a):
                raw = data[cut[i]:cut[i + 1]].tobytes()
                if not raw:
                    continue
                size = len(packer.compress(raw))
                ratio[i] = size / len(raw)
                spans = chunk_bounds(len(raw), chunk)
                if len(spans) > 1:
                    bad[i] = np.mean([not within_band(
                        y - x, len(packer.compress(raw[x:y])), bands) for x, y in spans])
                good[i] = within_band(len(raw), size, bands) and bad[i] <= max_bad_chunks
                lines[i] = repeated_line_count(raw)
            n_words, repeats = np.diff(first), repeated_words(words, first)
            failed = (n_words < MIN_WORDS) | (100 * repeats > 50 * n_words)
            parts.append((n_words, n_chars, n_symbols, lines.astype(np.int64), repeats, np.diff(cut).astype(np.int64), ratio, bad,
                          failed, ~failed & (good > 0)))
        if parts:
            columns = [pa.array(np.concatenate(column)) for column in zip(*parts)]
            names = [field.split()[0] for field in SCHEMA.split(", ")]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), *columns], names)


def compression_bands(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      bands=BANDS, chunk: int = CHUNK,
                      max_bad_chunks: float = MAX_BAD_CHUNKS) -> DataFrame:
    """Word and repetition counts, compression ratios and the verdict for every text.

    ``base_failed``: under 50 words, or over half of the words in repeated
    three-word windows. ``kept``: not failed, and both the whole text and all
    but ``max_bad_chunks`` of its chunks lie in their bands.
    """
    return docs.select(id_col, text_col).mapInArrow(
        lambda batches: score_batches(batches, bands, chunk, max_bad_chunks), SCHEMA)


def fit_bands(docs: DataFrame, labels: DataFrame, bands=BANDS) -> list[tuple[int, float, float]]:
    """Bands with two steps for each doubling of length and lower limits fitted to good texts.

    ``labels`` has (doc_id, quality); every document of quality 1 is used. A limit leaves
    ``MAX_LOSS`` of the good texts of its length below it. The fewer such texts there are,
    the closer it stays to the wide limit.
    """
    good = labels.where("quality = 1").select("doc_id")
    # Ratios are joined instead of texts, and rounded so that a length has few distinct ones to count.
    ratios = (compression_bands(docs, bands=bands).where(~F.col("base_failed"))
              .select("doc_id", "n_bytes", F.round("ratio", 5).alias("ratio")).join(good, "doc_id", "left_semi"))
    fitted = {row["step"]: row for row in (
        ratios.groupBy(F.floor(2 * F.log2("n_bytes")).cast("int").alias("step"))
        .agg(F.count("*").alias("n"), F.percentile("ratio", F.lit(MAX_LOSS)).alias("low"))).collect()}
    found = []
    for step in range(64):
        least = int(np.ceil(2 ** (step / 2))) if step else 0
        _, low, high = bands[bisect_right(bands, least, key=lambda band: band[0]) - 1]
        if step in fitted:
            n = fitted[step]["n"]
            low = max(low, (n * fitted[step]["low"] + PRIOR * low) / (n + PRIOR))
        found.append((least, low, high))
    return found


def compression_bands_job(spark: SparkSession, folder: str) -> DataFrame:
    """The compression verdict on every document of the folder, within limits fitted to its good texts."""
    docs = tx.read_table(spark, folder, "documents")
    return compression_bands(docs, bands=fit_bands(docs, tx.read_table(spark, folder, "labels")))
