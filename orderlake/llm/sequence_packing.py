"""Packing documents into training sequences of a fixed number of token ids.

Each document becomes its token ids and one end id. Only documents longer than
a sequence are cut: their first piece takes the remainder, all others fill a
sequence of their own. The remainders are packed by the sum-of-squares rule:
place a piece where the squared counts of open bins per residual gap become
smallest, which keeps gaps of all sizes available and so leaves few unfilled.

Only the remainders, at most one a document, are packed in groups. They are
dealt to groups of about ``GROUP_PIECES`` by a hash, so tasks stay bounded however
long the documents are. If the documents have an order, such as a mix of sources,
each stretch of ``STRETCH`` places is a group instead, and the sequences are
numbered in that order: every sequence by the piece it begins with.

Null and empty texts are documents of one end id. Repeated ids are packed as
separate documents.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import text as tx
from orderlake.session import saved

SEQUENCE = 1024
END_ID = 2
GROUP_PIECES = 1 << 16
STRETCH = 1 << 13
PIECE_BITS = 24  # of a sequence's number in an order; the others hold the document's place
TOKENIZER_FILE = "byte_bpe_50k.json"

PIECE_SCHEMA = ("doc_id long, piece int, start long, length long, ids_crc32 long")
PACKED_SCHEMA = PIECE_SCHEMA + ", sequence_id long, offset long"

# White space as byte-level tokenizers split it; a space before a word belongs to the word.
_WHITE = ("\t\n\x0b\x0c\r \x85\xa0            "
          "    　")
_PARTS = re.compile(f" ?[^{_WHITE}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")


class CachedEncoder:
    """Token ids of whole texts, remembering the ids of each distinct word.

    A byte-level tokenizer never merges across the start of a word, so the ids
    of a text are those of its words in turn.
    """

    def __init__(self, path: str, most: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.id_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        for token, number in vocabulary.items():
            self.id_bytes[number] = len(token)  # one character stands for one byte
        self.known: dict[str, bytes] = {}
        self.most = most

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as native unsigned 32-bit values."""
        parts = [_PARTS.findall(text) for text in texts]
        if len(self.known) > self.most:
            self.known.clear()
        self.learn(list(set().union(*parts).difference(self.known)))
        known = self.known
        return [b"".join([known[part] for part in text]) for text in parts]

    def learn(self, parts: list[str]) -> None:
        """Encode new words as one text, a line break before those without a space, and split its ids."""
        words = [part for part in parts if part[-1] not in _WHITE]
        for part in set(parts).difference(words):
            self.known[part] = array("I", self.tokenizer.encode(
                part, add_special_tokens=False).ids).tobytes()
        if not words:
            return
        broken = [word[0] != " " for word in words]
        joined = "".join(["\n" + word if line else word for word, line in zip(words, broken)])
        ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids,
                       dtype=np.uint32)
        ends = np.cumsum([len(word.encode()) + line for word, line in zip(words, broken)])
        last = np.searchsorted(np.cumsum(self.id_bytes[ids]), ends) + 1
        raw = ids.tobytes()
        first = np.concatenate(([0], last[:-1])) + broken
        for word, x, y in zip(words, (4 * first).tolist(), (4 * last).tolist()):
            self.known[word] = raw[x:y]


def cut_pieces(ids: bytes, size: int) -> list[tuple[int, int, int]]:
    """(start, length, crc32) of each piece of 4-byte ids; the first may be shorter than ``size``."""
    n = len(ids) // 4
    cuts = [0, *range((n - 1) % size + 1, n + 1, size)]
    return [(a, b - a, zlib.crc32(memoryview(ids)[4 * a:4 * b])) for a, b in zip(cuts, cuts[1:])]


def document_pieces(docs: DataFrame, tokenizer_path: str | None = None, size: int = SEQUENCE,
                    end_id: int = END_ID, order: str | None = None) -> DataFrame:
    """The pieces of every document with its ``place`` in the order, without their sequence."""
    end = array("I", [end_id]).tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = CachedEncoder(
            tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
        for batch in batches:
            offsets, out = tx.buffers(batch.column(1))[1], []
            for a, b in tx.chunks(offsets, 1 << 20):
                texts = batch.column(1).slice(a, b - a).to_pylist()
                for doc, place, ids in zip(batch.column(0).slice(a, b - a).to_pylist(),
                                           batch.column(2).slice(a, b - a).to_pylist(),
                                           encoder.encode([text or "" for text in texts])):
                    out += [(doc, i, *piece, place) for i, piece in enumerate(cut_pieces(ids + end, size))]
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*out) if out else [[]] * 6, kinds)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "place"])

    place = (F.col(order) if order else F.lit(None)).cast("long").alias("place")
    return docs.select("doc_id", "text", place).mapInArrow(tx.lean(pieces), PIECE_SCHEMA + ", place long")


def sum_of_squares(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of each length in turn, keeping the sum of squared gap counts smallest.

    A new bin is opened only when no open one has room.
    """
    open_bins = np.zeros(size + 1, dtype=np.int64)  # by residual gap; full bins count 0
    by_gap: list[list[int]] = [[] for _ in range(size + 1)]
    place, offset, used = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    never = 1 << 62
    for i, length in enumerate(lengths.tolist()):
        # moving a bin from gap g to g - length changes the sum by 2 * (N[g - length] - N[g] + 1)
        room = open_bins[length:]
        change = np.where(room > 0, open_bins[:size + 1 - length] - room, never)
        best = int(change.argmin())
        if change[best] == never:
            gap, chosen, used = size, used, used + 1
        else:
            gap = best + length
            chosen = by_gap[gap].pop()
            open_bins[gap] -= 1
        place[i], offset[i] = chosen, size - gap
        if gap > length:
            by_gap[gap - length].append(chosen)
            open_bins[gap - length] += 1
    return place, offset


def pack(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """Give each piece its sequence and offset; each ``pack_group`` is packed apart.

    A sequence takes the ``number`` of its first piece.
    """

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece", "ids_crc32", "number"],
                                ascending=[False, True, True, True, True], ignore_index=True)
        opened, offset = sum_of_squares(rows["length"].to_numpy(), size)
        names = rows["number"].to_numpy()[offset == 0]
        return rows.drop(columns=["pack_group", "number"]).assign(sequence_id=names[opened], offset=offset)

    return pieces.groupBy("pack_group").applyInPandas(fill, PACKED_SCHEMA)


def sequence_packing(docs: DataFrame, tokenizer_path: str | None = None, size: int = SEQUENCE,
                     order: str | None = None, stretch: int = STRETCH) -> DataFrame:
    """Pieces of all documents with sequence_id and offset.

    ``order`` names a column with a distinct place for each document. Sequences
    then follow it: each holds documents of one stretch of places.
    """
    number = (F.shiftleft("place", PIECE_BITS) + F.col("piece") if order
              else F.monotonically_increasing_id()).alias("number")
    pieces = saved(document_pieces(docs, tokenizer_path, size, order=order).select("*", number))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    full = pieces.where(F.col("length") == size).select(
        *columns, F.col("number").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    rest = pieces.where(F.col("length") < size)
    group = (F.floor(F.col("place") / stretch) if order
             else F.pmod(F.xxhash64("doc_id", "piece"), F.lit(1 + rest.count() // GROUP_PIECES)))
    return full.union(pack(rest.select(*columns, "number", group.alias("pack_group")), size))


def packed_sequences_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents of the folder into sequences of at most 1024 ids."""
    return sequence_packing(tx.read_table(spark, folder, "documents"))
