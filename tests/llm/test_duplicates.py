import itertools
import random

import numpy as np
import pyarrow as pa

from orderlake.llm import shingle_join, vector_forest
from orderlake.llm import text as tx
from orderlake.llm.passage_index import repeated_passages, text_anchors, without_passages
from orderlake.llm.shingle_join import shingle_classes
from orderlake.llm.vector_forest import vector_classes

from .helpers import ODD_TEXTS, components, edited, frame, prose, words_of


def shingles(text):
    words = [w.encode().lower() for w in words_of(text)]
    return set(zip(*[words[i:] for i in range(5)])) if len(words) >= 5 else {tuple(words)} if words else set()


def test_shingle_classes_equal_brute_force(spark):
    rng = random.Random(5)
    common = " ".join(prose(rng, 40))
    texts = [*ODD_TEXTS]
    for size in (30, 60, 200):
        for _ in range(4):
            base = prose(rng, size)
            texts += [" ".join(edited(rng, base, k)) for k in (0, 0, 1, 1, 2, size // 30, size // 20, size // 10)]
            texts.append(" ".join(base).upper())
            texts.append(common + " " + " ".join(base[:20]))
    base = prose(rng, 120)
    texts += [" ".join(edited(rng, base, rng.randint(1, 6))) for _ in range(60)]  # one large group
    rng.shuffle(texts)
    sets = [shingles(text) for text in texts]
    links = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2) if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = components(range(len(texts)), links)
    found = shingle_classes(frame(spark, texts, size="clash", set_id="x")).toPandas().set_index("doc_id")
    assert len(found) == len(texts)
    assert found["n_shingles"].to_dict() == {i: len(s) for i, s in enumerate(sets)}
    assert found["component_id"].to_dict() == expected
    assert shingle_classes(frame(spark, [])).count() == 0


def test_a_large_group_of_near_copies_is_compared_with_few_leaders(spark, monkeypatch):
    rng = random.Random(9)
    base = prose(rng, 150)
    texts = [" ".join(edited(rng, base, rng.randint(0, 5))) for _ in range(400)]
    compared, linked_pairs = [], shingle_join.linked_pairs

    def counted(pairs, *rest):
        compared.append(pairs.distinct().count())
        return linked_pairs(pairs, *rest)

    monkeypatch.setattr(shingle_join, "linked_pairs", counted)
    shingle_classes(frame(spark, texts)).count()
    assert sum(compared) < 10 * len(texts), compared


def kept_words(texts, window=50):
    first, out = {}, []
    for i, text in enumerate(texts):
        words = words_of(text)
        for j in range(len(words) - window + 1):
            first.setdefault(tuple(words[j:j + window]), i)
    for i, text in enumerate(texts):
        words, gone = words_of(text), set()
        for j in range(len(words) - window + 1):
            if first[tuple(words[j:j + window])] < i:
                gone.update(range(j, j + window))
        out.append([w for j, w in enumerate(words) if j not in gone])
    return out


def test_repeated_passages_equal_brute_force(spark):
    rng = random.Random(6)
    shared = [prose(rng, n) for n in (49, 50, 51, 80, 300)]
    texts = [*ODD_TEXTS, "w " * 60]
    for i in range(80):
        words = prose(rng, rng.randint(0, 120))
        for passage in rng.sample(shared, rng.randint(0, 3)):
            at = rng.randint(0, len(words))
            words[at:at] = edited(rng, passage, 1) if rng.random() < 0.3 else passage
        texts.append(" ".join(words))
    texts += texts[20:30] + [" ".join(shared[4])]
    docs = frame(spark, texts, n_words="clash", passages=3)
    expected = kept_words(texts)
    for shard in (20_000, 3):  # the second makes nearly every anchor a crowded one
        found = without_passages(docs, repeated_passages(docs, shard=shard)).toPandas().set_index("doc_id")
        assert len(found) == len(texts)
        for i, text in enumerate(texts):
            assert words_of(found.loc[i, "text"]) == expected[i], (shard, i)
            assert found.loc[i, "n_removed"] == len(words_of(text)) - len(expected[i])
    assert repeated_passages(frame(spark, [])).count() == 0


def test_passages_repeated_within_a_later_document_equal_brute_force(spark):
    rng = random.Random(8)
    passage, line = prose(rng, 60), prose(rng, 20)
    texts = ["w " * 60, "w " * 1000, " ".join(prose(rng, 30) + passage + prose(rng, 30)), " ".join(passage * 10),
             " ".join((line + passage + line) * 6), " ".join((line + passage[:55]) * 8)]
    docs, expected = frame(spark, texts), kept_words(texts)
    for shard in (20_000, 3):  # the second makes nearly every anchor a crowded one
        found = without_passages(docs, repeated_passages(docs, shard=shard)).toPandas().set_index("doc_id")
        assert [words_of(found.loc[i, "text"]) for i in range(len(texts))] == [expected[i] for i in range(len(texts))]


def test_runs_of_repeated_words_have_few_anchors():
    texts = pa.array(["the " * 1000, "of the " * 500, " ".join(["a b c d e f g h i j k l m n o p q r s t"] * 50)])
    words, first = tx.word_hashes(*tx.buffers(texts))
    assert np.bincount(text_anchors(words, first)[0]).max() <= 60


def test_passages_with_runs_of_repeated_words_equal_brute_force(spark):
    rng = random.Random(9)
    texts = []
    for _ in range(150):  # made up: runs of one to 45 words in turn, between other words
        line = words_of("the of and to in a is it for on " * 5)[:rng.choice([1, 1, 2, 3, 7, 20, 23, 45])]
        run = (line * 200)[:rng.randint(30, 160)]
        texts.append(" ".join(prose(rng, rng.randint(0, 60)) + run + prose(rng, rng.randint(0, 60))))
    docs, expected = frame(spark, texts), kept_words(texts)
    for shard in (20_000, 3):
        found = without_passages(docs, repeated_passages(docs, shard=shard)).toPandas().set_index("doc_id")
        assert [words_of(found.loc[i, "text"]) for i in range(len(texts))] == [expected[i] for i in range(len(texts))]


def test_vector_classes_equal_brute_force(spark):
    rng = np.random.default_rng(7)
    rows = []
    for group, size in enumerate([1] * 300 + [2] * 40 + [10] * 5 + [400]):
        centre = rng.normal(size=16)
        for _ in range(size):
            spread = 0.1 if size < 400 else 0.02
            rows.append(((centre + spread * rng.normal(size=16)).tolist(), group % 3))
    rows += [(rows[0][0], rows[0][1]), (rows[0][0], rows[0][1] + 1), (None, 1), ([0.0] * 16, 1), ([], 1),
             ([float("nan")] * 16, 1), ([None] * 16, 1), ([1.0, 2.0], 1), ([2.0, 4.0], 1), (rows[1][0], None)]
    rows = [(i, v, label) for i, (v, label) in enumerate(rows)]
    frame_ = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = vector_classes(frame_).toPandas().set_index("vec_id")
    usable = [(i, np.array(v, np.float32).astype(float), label) for i, v, label in rows
              if v and label is not None and None not in v and np.isfinite(v).all() and any(v)]
    links = [(i, j) for (i, v, a), (j, w, b) in itertools.combinations(usable, 2)
             if a == b and len(v) == len(w) and v @ w / np.sqrt((v @ v) * (w @ w)) >= 0.93]
    degree = np.bincount(np.array(links).ravel(), minlength=len(rows))
    assert len(found) == len(rows)
    assert found["n_links"].sum() >= 0.98 * degree.sum() and (found["n_links"].sort_index() <= degree).all()
    expected = components(range(len(rows)), links)
    assert np.mean([found.loc[i, "component_id"] == c for i, c in expected.items()]) > 0.98
    assert (found["kept"] == (found["component_id"] == found.index)).all()
    assert vector_classes(frame_.limit(0)).count() == 0


def test_dense_clusters_are_dealt_to_small_groups():
    rng, size, levels = np.random.default_rng(13), 32, 5
    x = rng.normal(size=(1 << 17, size))
    third = len(x) // 3
    for spread in (0.1, 0.0):  # near copies, and vectors of exactly one direction
        x[:third] = x[-1] + spread * rng.normal(size=(third, size))
        unit, ids = x / np.linalg.norm(x, axis=1, keepdims=True), np.arange(len(x))
        planes, near = vector_forest.directions(0, levels, size), vector_forest.margin(0.93, 0.5, size)
        sample = rng.permutation(len(x))[:20_000]
        splits = vector_forest.route(unit[sample], ids[sample], planes, None, levels, near)[2]
        rows, nodes, _ = vector_forest.route(unit, ids, planes, splits, levels, near)
        assert np.sum(rows < third) < 4 * third and np.bincount(nodes).max() < 4 * len(x) / 2**levels


def test_large_clusters_stay_whole_across_groups(spark, monkeypatch):
    monkeypatch.setattr(vector_forest, "GROUP", 256)
    rng = np.random.default_rng(14)
    centre = rng.normal(size=16)
    x = np.concatenate([centre + 0.05 * rng.normal(size=(3000, 16)), np.outer(rng.uniform(1, 9, 1000), -centre),
                        rng.normal(size=(3000, 16))])
    frame_ = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)],
                                   "vec_id long, embedding array<float>, label int")
    found = vector_classes(frame_).toPandas().set_index("vec_id")["component_id"].sort_index()
    assert (found[:3000] == 0).all() and (found[3000:4000] == 3000).all()
