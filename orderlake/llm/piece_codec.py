"""Encoding texts with a sentencepiece BPE model, and decoding them, in whole-array steps.

The library merges one pair at a time: always the best known pair of the text,
the leftmost first. The same ids come from many small pieces of work at once:

1. A text is cut wherever no piece of the vocabulary holds the two characters
   side by side, since no merge can cross such a place. Equal parts ("words")
   are encoded once.
2. All words of a batch lie in one flat array of symbols. Each round finds the
   best pair of every word and merges its occurrences from the left, up to the
   first that makes a pair which would come before the next occurrence.
3. Words without a pair left are done and leave the array.

Null and empty texts have no ids. Texts of any length are encoded whole.
Repeated rows and other columns do not matter.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from orderlake.llm import text as tx

MODEL_FILE = "piece_bpe_32k.model"
SPACE = 0x2581  # stands for a space in pieces
MOST_REMEMBERED = 1 << 22  # ids of words that one task keeps
_NONE = np.int32(np.iinfo(np.int32).max)
_HASH_BASE = 0x2545F4914F6CDD1D


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows of the given lengths laid end to end: each element's row and its place in it."""
    rows = np.repeat(np.arange(len(counts)), counts)
    first = np.cumsum(counts) - counts
    return rows, np.arange(len(rows)) - first[rows]


def take_rows(values: np.ndarray, bounds: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The wanted rows of a flat array of rows, end to end, and their lengths."""
    counts = np.diff(bounds)[wanted]
    shift = bounds[wanted] - (np.cumsum(counts) - counts)
    return values[np.arange(counts.sum()) + np.repeat(shift, counts)], counts


def flat_bytes(rows: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return (np.frombuffer(b"".join(rows), dtype=np.uint8),
            np.concatenate(([0], np.cumsum([len(row) for row in rows]))))


def code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The characters of UTF-8 bytes and the byte at which each starts."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    lead = data[at].astype(np.int32)
    if len(at) == len(data):
        return lead, at
    padded = np.concatenate((data, np.zeros(3, np.uint8)))
    out = lead.copy()
    for least, most, size in ((0xC0, 0xE0, 2), (0xE0, 0xF0, 3), (0xF0, 0xF8, 4)):
        some = np.flatnonzero((lead >= least) & (lead < most))
        value = lead[some] & (0xFF >> (size + 1))
        for i in range(1, size):
            value = (value << 6) | (padded[at[some] + i] & 0x3F)
        out[some] = value
    return out, at


class PieceCodec:
    """Arrays of a BPE model with byte fallback and without a normalisation of its own."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.vocab_size()
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(size)]
        pieces = [model.id_to_piece(i) for i in range(size)]
        ids = {piece: i for i, piece in enumerate(pieces) if not special[i]}
        if model.normalize("ﬁ  x") != "▁ﬁ▁▁x" or any(model.is_unused(i) for i in range(size)):
            raise ValueError("only BPE models that keep texts as they are, without unused pieces, are supported")

        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype=np.int32)
        scores = np.array([model.get_score(i) for i in range(size)])
        self.rank = np.unique(-scores, return_inverse=True)[1].astype(np.int32)  # equal scores, equal ranks

        letters = sorted({ord(c) for piece in ids for c in piece})
        self.letter = np.zeros(0x110000, dtype=np.int16)  # 0: in no piece
        self.letter[letters] = np.arange(1, len(letters) + 1)
        self.letter[0x20] = self.letter[SPACE]
        self.letter_id = np.array([-1, *[ids[chr(c)] for c in letters]], dtype=np.int32)
        self.joins = np.zeros((len(letters) + 1,) * 2, dtype=bool)  # letters side by side in some piece
        for piece in ids:
            codes = self.letter[[ord(c) for c in piece]]
            self.joins[codes[:-1], codes[1:]] = True
        self.longest_space = max(len(piece) for piece in ids if not piece.strip("▁"))

        merges = {(ids[piece[:i]] * size + ids[piece[i:]]): made for piece, made in ids.items()
                  for i in range(1, len(piece)) if piece[:i] in ids and piece[i:] in ids}
        self.size = size
        self.pairs = np.array(sorted(merges), dtype=np.int64)
        self.made = np.array([merges[pair] for pair in self.pairs.tolist()] + [-1], dtype=np.int32)

        surface = [piece.replace("▁", " ").encode() for piece in pieces]
        for i in range(size):
            if model.is_control(i):
                surface[i] = b""
            elif model.is_unknown(i):
                surface[i] = " ⁇ ".encode()
            elif model.is_byte(i):
                surface[i] = bytes([int(pieces[i][3:5], 16)])
        self.surface = flat_bytes(surface)
        self.digits = flat_bytes([b"%d," % i for i in range(size)])
        self.forget()

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that two neighbouring symbols make, or -1."""
        pair = left.astype(np.int64) * self.size + right
        at = np.searchsorted(self.pairs, pair)
        at[at == len(self.pairs)] = 0
        return np.where(self.pairs[at] == pair, self.made[at], -1)

    def cost(self, made: np.ndarray) -> np.ndarray:
        return np.where(made >= 0, self.rank[made], _NONE)

    def merge_words(self, symbols: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge all words at once: their final symbols, end to end, and the lengths."""
        word = np.repeat(np.arange(len(counts)), counts)
        done_symbols, done_words = [], []
        inner = np.flatnonzero(word[1:] == word[:-1])
        made = np.full(len(symbols), -1, dtype=np.int32)  # what each symbol makes with the next of its word
        made[inner] = self.merged(symbols[inner], symbols[inner + 1])
        while len(symbols):
            first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            cost = self.cost(made)
            best = np.minimum.reduceat(cost, first)
            lengths = np.diff(np.append(first, len(symbols)))
            open_ = np.repeat(best < _NONE, lengths)
            if not open_.all():
                done_symbols.append(symbols[~open_])
                done_words.append(word[~open_])
                symbols, word, made, cost = symbols[open_], word[open_], made[open_], cost[open_]
                best, lengths = best[best < _NONE], lengths[best < _NONE]
                if not len(symbols):
                    break
            hits = np.flatnonzero(cost == np.repeat(best, lengths))
            hits = self.leftmost(hits, symbols, word, made, cost)

            symbols[hits] = made[hits]
            keep = np.ones(len(symbols), dtype=bool)
            keep[hits + 1] = False
            at = np.cumsum(keep)[hits] - 1  # where the merged symbols now are
            symbols, word, made = symbols[keep], word[keep], made[keep]
            touched = np.zeros(len(symbols) + 1, dtype=bool)
            touched[at] = touched[at - 1] = True  # one before the first is the spare last place
            changed = np.flatnonzero(touched[:-1])
            made[changed] = -1
            changed = changed[changed < len(symbols) - 1]
            changed = changed[word[changed] == word[changed + 1]]
            made[changed] = self.merged(symbols[changed], symbols[changed + 1])
        if not done_words:
            return symbols, counts
        words = np.concatenate(done_words)
        order = np.argsort(words, kind="stable")
        return np.concatenate(done_symbols)[order], np.bincount(words, minlength=len(counts))

    def leftmost(self, hits: np.ndarray, symbols: np.ndarray, word: np.ndarray, made: np.ndarray,
                 cost: np.ndarray) -> np.ndarray:
        """The occurrences of each word's best pair that one-by-one merging would take in turn."""
        runs = np.concatenate(([True], np.diff(hits) != 1))  # overlapping occurrences follow each other
        start = np.maximum.accumulate(np.where(runs, np.arange(len(hits)), 0))
        hits = hits[(np.arange(len(hits)) - start) % 2 == 0]
        same = word[hits[1:]] == word[hits[:-1]]
        several = np.concatenate((same, [False]))
        several[1:] |= same
        if not several.any():
            return hits
        single, hits = hits[~several], hits[several]
        same = word[hits[1:]] == word[hits[:-1]]
        # A merge that makes a new pair at least as good as the current one ends the round for its word.
        new, last = made[hits], len(symbols) - 1
        before = np.maximum(hits - 1, 0)
        left = symbols[before]
        touching = np.flatnonzero(np.diff(hits) == 2) + 1
        left[touching] = new[touching - 1]
        inside = (hits > 0) & (word[before] == word[hits])
        inside[touching] &= same[touching - 1]
        better = inside & (self.cost(self.merged(left, new)) <= cost[hits])
        after = np.minimum(hits + 2, last)
        inside = (hits + 2 <= last) & (word[after] == word[hits])
        better |= inside & (self.cost(self.merged(new, symbols[after])) <= cost[hits])
        ended = np.cumsum(better) - better  # among all occurrences before this one
        heads = np.flatnonzero(np.concatenate(([True], ~same)))
        hits = hits[ended == np.repeat(ended[heads], np.diff(np.append(heads, len(hits))))]
        return np.sort(np.concatenate((single, hits)))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts that lie end to end in UTF-8 bytes, and the number of ids of each text."""
        texts = np.diff(offsets)
        filled = np.flatnonzero(texts > 0)
        if not len(filled):
            return np.zeros(0, dtype=np.int32), np.zeros(len(texts), dtype=np.int64)
        points, at = code_points(data[offsets[0]:offsets[-1]])
        heads = np.searchsorted(at, offsets[filled] - offsets[0])
        points = np.insert(points, heads, SPACE)  # each text begins with a space
        heads = heads + np.arange(len(heads))
        codes = self.letter[points]

        cut = np.ones(len(points), dtype=bool)
        np.logical_not(self.joins[codes[:-1], codes[1:]], out=cut[1:])
        cut[heads] = True
        self.cut_spaces(codes, cut)
        begin = np.flatnonzero(cut)
        counts = np.diff(np.append(begin, len(points)))

        up, down = tx.powers(_HASH_BASE, len(points) + 1)
        sums = np.zeros(len(points) + 1, dtype=np.uint64)
        np.cumsum(tx.mix(points.astype(np.uint64) + np.uint64(7)) * up[:len(points)], out=sums[1:])
        names = tx.mix((sums[begin + counts] - sums[begin]) * down[begin] + counts.astype(np.uint64))
        _, example, word = np.unique(names, return_index=True, return_inverse=True)
        ids, bounds, at = self.known_words(names[example], points, codes, begin[example], counts[example])
        flat, lengths = take_rows(ids, bounds, at[word])
        total = np.concatenate(([0], np.cumsum(lengths)))
        ends = np.searchsorted(begin, np.append(heads, len(points)))
        out = np.zeros(len(texts), dtype=np.int64)
        out[filled] = np.diff(total[ends])
        return flat, out

    def cut_spaces(self, codes: np.ndarray, cut: np.ndarray) -> None:
        """Cut long runs of spaces where merging from the left completes the longest piece of spaces.

        All such pieces come last and in turn from the left. A run's last spaces stay with the next word.
        """
        space = codes == self.letter[SPACE]
        edges = cut.copy()
        edges[1:] |= space[1:] != space[:-1]
        first = np.flatnonzero(edges)
        size = np.diff(np.append(first, len(codes)))
        long = space[first] & (size > 2 * self.longest_space)
        if long.any():
            rows, place = spread((size[long] - 2) // self.longest_space)
            cut[first[long][rows] + (place + 1) * self.longest_space] = True

    def known_words(self, names: np.ndarray, points: np.ndarray, codes: np.ndarray, begin: np.ndarray,
                    counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Remembered ids of words with these (distinct) names; new ones are encoded and added."""
        if len(self.ids) > MOST_REMEMBERED:
            self.forget()
        at = np.minimum(np.searchsorted(self.names, names), len(self.names) - 1)
        new = self.names[at] != names
        if new.any():
            ids, bounds = self.encode_words(points, codes, begin[new], counts[new])
            both = np.concatenate((self.names, names[new]))
            order = np.argsort(both, kind="stable")
            self.ids, sizes = take_rows(np.concatenate((self.ids, ids)),
                                        np.concatenate((self.bounds, len(self.ids) + bounds[1:])), order)
            self.names, self.bounds = both[order], np.concatenate(([0], np.cumsum(sizes)))
            at = np.searchsorted(self.names, names)
        return self.ids, self.bounds, at

    def forget(self) -> None:
        self.names, self.ids = np.zeros(1, dtype=np.uint64), np.zeros(0, dtype=np.int32)
        self.bounds = np.zeros(2, dtype=np.int64)

    def encode_words(self, points: np.ndarray, codes: np.ndarray, begin: np.ndarray,
                     counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words given by their place in a text, flat with bounds; unknown letters become their bytes."""
        known = codes[begin] > 0
        rows, place = spread(counts[known])
        symbols, lengths = self.merge_words(self.letter_id[codes[begin[known][rows] + place]], counts[known])
        raw, raw_bounds = flat_bytes([chr(point).encode() for point in points[begin[~known]]])
        sizes = np.zeros(len(begin), dtype=np.int64)
        sizes[known], sizes[~known] = lengths, np.diff(raw_bounds)
        ids = np.zeros(sizes.sum(), dtype=np.int32)
        of_known = np.repeat(known, sizes)
        ids[of_known], ids[~of_known] = symbols, self.byte_ids[raw]
        return ids, np.concatenate(([0], np.cumsum(sizes)))

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """The text of each run of ids in UTF-8, without the space that encoding put in front."""
        flat, lengths = take_rows(*self.surface, ids)
        ends = np.concatenate(([0], np.cumsum(lengths)))[np.concatenate(([0], np.cumsum(counts)))]
        raw = flat.tobytes()
        return [raw[a + (raw[a:a + 1] == b" " and b > a):b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]

    def listed(self, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """Each run of ids as decimal numbers joined by commas."""
        flat, lengths = take_rows(*self.digits, ids)
        ends = np.concatenate(([0], np.cumsum(lengths)))[np.concatenate(([0], np.cumsum(counts)))]
        raw = flat.tobytes()
        return [raw[a:max(a, b - 1)] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]


@lru_cache(maxsize=1)
def load_codec(path: str | None) -> PieceCodec:
    """The codec of a model file, kept for the next task of the same process."""
    return PieceCodec(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def encoded_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """(doc_id, ids) of every document."""
    tx.prepare(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(path)
        for batch in batches:
            data, offsets = tx.buffers(batch.column(1))
            for a, b in tx.chunks(offsets):
                ids, counts = codec.encode(data, offsets[a:b + 1])
                rows = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(counts))).astype(np.int32), ids)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), rows], ["doc_id", "ids"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decoded_documents(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """(doc_id, text) of documents given by their ids."""
    tx.prepare(encoded.sparkSession)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(path)
        for batch in batches:
            rows = batch.column(1)
            counts = rows.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            texts = codec.decode(rows.flatten().to_numpy(zero_copy_only=False), counts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([text.decode(errors="replace") for text in texts], pa.string())],
                ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def encoding_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): a compact record of each document's encoding.

    It shows whether two runs, models or library versions encode alike, without keeping the ids.
    """
    tx.prepare(docs.sparkSession)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(path)
        for batch in batches:
            data, offsets = tx.buffers(batch.column(1))
            for a, b in tx.chunks(offsets):
                ids, counts = codec.encode(data, offsets[a:b + 1])
                hashed = [pa.array([hashlib.sha256(row).hexdigest() for row in rows])
                          for rows in (codec.listed(ids, counts), codec.decode(ids, counts))]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(counts), *hashed],
                                                 ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoding_digests_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the encoding of every document of the folder."""
    return encoding_digests(tx.read_table(spark, folder, "documents"))
