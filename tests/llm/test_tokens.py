import bisect
import math
import os
import random
import time
import zlib
from collections import Counter
from unittest import mock

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import mix_by_source, pack_sequences
from orderlake.llm import sequence_packing as packing
from orderlake.llm.context_mixing import (
    count_bits, first_weights, learn_mixing, mixing_errors, score_documents,
)
from orderlake.llm.sequence_packing import TOKENIZER_FILE, sequence_packing, sum_of_squares
from orderlake.llm.source_mixing import fair_order, mix_sources
from orderlake.llm.token_files import token_documents

from .helpers import ODD_TEXTS, frame, prose, words_of


def test_packed_pieces_hold_the_ids_of_every_text(spark):
    rng = random.Random(8)
    texts = [*ODD_TEXTS, "it's  a\n\n b\r\n c ² 12x　y", *[" ".join(prose(rng, rng.randint(1, 900))) for _ in range(80)]]
    found = sequence_packing(frame(spark, texts, piece="clash"), size=256).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        rows = found[found["doc_id"] == i].sort_values("piece")
        assert rows["length"].sum() == len(ids) and (rows["length"].iloc[1:] == 256).all()
        for row in rows.itertuples():
            assert row.ids_crc32 == zlib.crc32(ids[row.start:row.start + row.length].tobytes())
    placed = found.sort_values(["sequence_id", "offset"])
    ends = placed.groupby("sequence_id")["length"].cumsum()
    assert (ends - placed["length"] == placed["offset"]).all() and ends.max() <= 256
    assert found["sequence_id"].nunique() <= 1.05 * math.ceil(found["length"].sum() / 256)
    assert sequence_packing(frame(spark, [])).count() == 0


def test_only_remainders_are_packed_in_groups(spark, monkeypatch):
    seen, pack = [], packing.pack
    monkeypatch.setattr(packing, "pack", lambda pieces, *more: seen.append(pieces) or pack(pieces, *more))
    found = sequence_packing(frame(spark, ["a b c " * 5000] * 3), size=64).toPandas()
    assert len(found) > 300 and seen[0].count() <= 3
    assert (found[found["length"] == 64].groupby("sequence_id").size() == 1).all()


def test_packed_sequences_keep_the_mix_of_sources(spark, tmp_path):
    docs = spark.range(25_000).selectExpr(
        "id as doc_id", "if(id % 5 = 0, 'small', 'large') as source",
        "repeat('a b ', cast(if(id % 5 = 0, 20, 60) + id % 37 as int)) as text")
    mix_by_source(spark, docs, "").write.parquet(str(tmp_path / "mixed"))
    packed = pack_sequences(spark, spark.read.parquet(str(tmp_path / "mixed")), "").toPandas()
    assert packed["doc_id"].nunique() == len(packed) == 25_000
    small = (packed.sort_values("sequence_id", kind="stable")["doc_id"] % 5 == 0).to_numpy()
    # 5,000 and 20,000 documents weigh 1 : 2 until the small source runs out after 15,000.
    for start in range(0, 8000, 2000):
        assert abs(small[start:start + 2000].mean() - 1 / 3) < 0.05
    assert not small[17_000:].any()


def best_fit(lengths, size):
    """The number of bins when each length goes to the fullest bin with room."""
    gaps, used = [], 0
    for length in lengths:
        at = bisect.bisect_left(gaps, length)
        used += at == len(gaps)
        gap = (gaps.pop(at) if at < len(gaps) else size) - length
        if gap:
            bisect.insort(gaps, gap)
    return used


def test_sum_of_squares_needs_no_more_bins_than_best_fit():
    rng = np.random.default_rng(9)
    for lengths in (rng.integers(1, 1025, 5000), rng.integers(1, 400, 5000), rng.geometric(0.004, 5000) % 1024 + 1):
        lengths = np.sort(lengths)[::-1]
        place, offset = sum_of_squares(lengths, 1024)
        assert place.max() + 1 <= 1.005 * best_fit(lengths.tolist(), 1024)


def most_off(order, weights, slots):
    """The greatest distance of any source from its share of the first slots, in blocks."""
    order, total = np.array(order[:slots]), sum(weights.values())
    return max(np.abs(np.cumsum(order == s) - w / total * np.arange(1, slots + 1)).max() for s, w in weights.items())


def test_every_source_stays_within_one_block_of_its_share():
    rng = random.Random(10)
    assert most_off(fair_order(dict.fromkeys("abc", 70_000), dict.fromkeys("abc", 1 / 3)), dict.fromkeys("abc", 1), 200_000) < 1
    for _ in range(40):
        weights = {str(i): rng.choice([rng.random(), rng.randint(1, 60), 1e-3]) for i in range(rng.randint(1, 12))}
        blocks = {s: rng.randint(1, 3000) for s in weights}
        order = fair_order(blocks, weights)
        assert Counter(order) == blocks
        first_end = int(min(blocks[s] / w for s, w in weights.items()) * sum(weights.values()))
        if first_end:
            assert most_off(order, weights, min(first_end, len(order))) < 1 + 1e-6


def test_many_sources_are_planned_quickly():
    blocks = {str(i): 1 + i % 40 for i in range(10_000)}
    start = time.monotonic()
    order = fair_order(blocks, {s: math.sqrt(n) for s, n in blocks.items()})
    assert Counter(order) == blocks and time.monotonic() - start < 20


def test_source_mix_keeps_weights_until_a_source_runs_out(spark):
    sources = ["a"] * 3000 + ["b"] * 1000 + [None] * 500 + ["late"] * 7
    docs = spark.createDataFrame([(i, s, 1) for i, s in enumerate(sources)], "doc_id long, source string, position int")
    found = mix_sources(docs, {"a": 0.5, "b": 0.3, None: 0.2}, block=4).toPandas().sort_values("position")
    assert sorted(found["doc_id"]) == list(range(len(sources))) and found["position"].is_unique
    for source, weight in (("a", 0.5), ("b", 0.3)):
        so_far = (found["source"] == source).cumsum().to_numpy()[:2400]
        assert (np.abs(so_far - weight * np.arange(1, 2401)) <= 2 * 4).all()
    assert (found["source"].tail(7) == "late").all()
    assert mix_sources(docs.limit(0)).count() == 0


def test_token_files_of_any_block_size(spark, tmp_path):
    rng = np.random.default_rng(11)
    files = {"a.bin": [5, 0, 17, 1], "b.bin": [], "c.bin": [0], "d.bin": [100, 3, 40]}
    expected = set()
    for name, lengths in files.items():
        ids, start = [], 0
        for i, n in enumerate(lengths):
            ids += [*rng.integers(0, 9, n), 9]
            expected.add((name, i, start, n, name != "d.bin" or i < 2))
            start += n + 1
        if name == "d.bin":
            ids.pop()  # the last document has no end
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes())
    for block in (1, 7, 1 << 20):
        rows = token_documents(spark, str(tmp_path), end_id=9, block_ids=block).collect()
        assert {tuple(r) for r in rows} == expected and len(rows) == len(expected)


def test_context_mixing_beats_unigrams_on_held_out_texts(spark):
    rng = random.Random(12)
    texts = [*ODD_TEXTS, *[" ".join(prose(rng, 60)) for _ in range(400)]]
    texts += [" ".join(prose(rng, 60, ["ba", "du", "gne", "hy", "xo"])) for _ in range(200)]
    docs = frame(spark, texts, score="clash").withColumn("tongue", F.when(F.col("doc_id") < 400, "one"))
    found = score_documents(docs, F.col("doc_id") % 10 == 0, "tongue").toPandas().set_index("doc_id")
    counts, ends = Counter(), 0
    for i, text in enumerate(texts):
        if i % 10:
            counts.update((text or "").encode().lower().split())
            ends += 1
    total, distinct = sum(counts.values()) + ends, len(counts) + 1
    for i, text in enumerate(texts):
        tokens = [*(counts[w] for w in (text or "").encode().lower().split()), ends]
        base = sum(math.log10((c + 0.1) / (total + 0.1 * (distinct + 1))) for c in tokens)
        row = found.loc[i]
        assert row["n_tokens"] == len(tokens) and row["n_known"] == sum(c > 0 for c in tokens)
        assert row["train_tokens"] == total and math.isclose(row["base_score"], base, rel_tol=1e-9)
        assert row["held_out"] == (i % 10 == 0)
    held = found[found["held_out"] & (found.index >= len(ODD_TEXTS))]
    assert held["score"].sum() > held["base_score"].sum() and (found["score"] < 0).all()
    assert len(words_of(texts[-1])) == 60 and score_documents(docs.limit(0), F.lit(False)).count() == 0


def test_mixing_is_learnt_from_every_training_word(spark):
    rng = random.Random(13)
    words = [(w.encode(), i % 2, 1 + 2000 * (i % 50 == 0)) for i, w in enumerate(sorted(set(prose(rng, 5000))))]
    counted = spark.createDataFrame([*words, (b"unseen", -1, 0)], "word binary, part int, n long")
    counts, seen = count_bits(counted), []

    def errors(*args):
        seen.append(mixing_errors(*args))
        return seen[-1]

    with mock.patch("orderlake.llm.context_mixing.mixing_errors", errors):
        model = learn_mixing(counts, counted)
    n_bits = sum(8 * (len(w) + 1) * n for w, _, n in words)
    assert sum(n for _, _, n in words) > 100_000 and all(found[3].sum() == n_bits for found in seen)
    assert min(found[0].sum() for found in seen) < seen[0][0].sum()  # the first are the unfitted weights
    assert (model.weights != first_weights()).any()
