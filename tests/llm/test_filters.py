import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from orderlake.llm import text as tx
from orderlake.llm.compression_bands import BANDS, PRIOR, compression_bands, fit_bands
from orderlake.llm.language_id import identify_languages, train_languages
from orderlake.llm.quality_trees import score_quality, train_quality

from .helpers import ODD_TEXTS, frame, prose, words_of


def test_word_hashes_match_words_whatever_the_chunks():
    rng = random.Random(1)
    texts = [*ODD_TEXTS, *[" ".join(prose(rng, 60)) + "\x0b" * rng.randint(0, 2) for _ in range(50)]]
    for column in (pa.array(texts), pa.array(texts, pa.large_string()), pa.array(["x", *texts])[1:]):
        data, offsets = tx.buffers(column)
        by_word = {}
        for a, b in tx.chunks(offsets, 500):
            hashes, first = tx.word_hashes(data, offsets[a:b + 1], lower=True)
            for i, text in enumerate(texts[a:b]):
                words = (text or "").encode().lower().split()
                assert len(words) == len(words_of(text)) == first[i + 1] - first[i]
                for word, h in zip(words, hashes[first[i]:first[i + 1]]):
                    assert by_word.setdefault(word, h) == h
        assert len(set(by_word.values())) == len(by_word)


def base_counts(text):
    words, text = words_of(text), text or ""
    seen, covered = Counter(zip(words, words[1:], words[2:])), set()
    for i, window in enumerate(zip(words, words[1:], words[2:])):
        if seen[window] > 1:
            covered |= {i, i + 1, i + 2}
    lines = [line for line in text.split("\n") if words_of(line)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(covered), len(words) < 50 or 2 * len(covered) > len(words))


def test_compression_bands(spark):
    rng = random.Random(2)
    good = [" ".join(prose(rng, n)) for n in (60, 200, 900, 5000)]
    noise = [" ".join("".join(rng.choices([chr(c) for c in range(0x4E00, 0x9000)], k=8)) for _ in range(300))]
    line = " ".join(prose(rng, 12))
    repeats = ["\n".join([line] * 40), " ".join(prose(rng, 60) + ["la"] * 500)]
    half = [" ".join(prose(rng, 3000)) + " " + " ".join(f"{a} b" for a in prose(rng, 2) * 6000)]
    texts = [*good, *noise, *repeats, *half, *ODD_TEXTS, good[0], "a#b *|<>\n" * 3]
    found = compression_bands(frame(spark, texts, ratio="other")).toPandas().set_index("doc_id").sort_index()
    for i, text in enumerate(texts):
        row = found.loc[i, ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]]
        assert tuple(row) == base_counts(text), text
    assert found["kept"].tolist() == [True] * 4 + [False] * 4 + [False] * len(ODD_TEXTS) + [True, False]
    assert compression_bands(frame(spark, [])).count() == 0


def test_fitted_bands_reject_filler_and_keep_held_out_prose(spark):
    rng = random.Random(5)
    prose_texts = [" ".join(prose(rng, rng.randint(100, 400))) for _ in range(300)]
    filler = [" | ".join(prose(rng, rng.randint(80, 300))) + "." for _ in range(60)]  # as many bytes as the prose
    docs = frame(spark, [*prose_texts, *filler, *ODD_TEXTS], quality=1)
    labels = spark.createDataFrame([(i, 1) for i in range(200)] + [(300, 0), (None, 1), (0, 1), (9999, 1)],
                                   "doc_id long, quality int")
    kept = {False: None, True: None}
    for fit in kept:
        bands = {"bands": fit_bands(docs, labels)} if fit else {}
        kept[fit] = compression_bands(docs, **bands).toPandas().set_index("doc_id").sort_index()["kept"]
    assert kept[False][:300].all() and kept[False][300:360].mean() > 0.8
    assert kept[True][200:300].mean() > 0.95 and kept[True][300:360].mean() < 0.2
    wide = fit_bands(docs, labels.limit(0))
    assert compression_bands(docs, bands=wide).where("kept").count() == kept[False].sum()


def test_bands_are_fitted_to_every_good_text(spark):
    docs = spark.range(20_001).select(F.col("id").alias("doc_id"))
    last = docs.orderBy(F.xxhash64("doc_id").desc()).first()[0]
    size = F.when(F.col("doc_id") == last, 4000).otherwise(60)  # one good text has a length of its own
    words = F.transform(F.sequence(F.lit(1), size), lambda i: F.hex(i * 7919 + F.col("doc_id")))
    docs = docs.withColumn("text", F.concat_ws(" ", words))
    bands = fit_bands(docs, docs.select("doc_id", F.lit(1).alias("quality")))
    long = docs.where(F.col("doc_id") == last)
    n_bytes, ratio = compression_bands(long).select("n_bytes", "ratio").first()
    wide, fitted = ([low for least, low, _ in found if least <= n_bytes][-1] for found in (BANDS, bands))
    assert abs(fitted - (ratio + PRIOR * wide) / (1 + PRIOR)) < 1e-5 and fitted > wide


def test_quality_trees_learn_held_out_labels(spark):
    rng = random.Random(3)
    texts, labels = [], []
    for i in range(400):
        words, good = prose(rng, rng.randint(5, 300)), i % 3 > 0
        texts.append(" ".join(words if good else [w + "!!" for w in words] if i % 2 else words[:3] * 40))
        labels.append((i, int(good)))
    texts += ODD_TEXTS
    docs = frame(spark, texts, score="clash", predicted=5)
    known = spark.createDataFrame([*labels[:300], (None, 1), (7, None), (9999, 0)], "doc_id long, quality int")
    trees = train_quality(docs, known)
    found = score_quality(docs, trees).toPandas().set_index("doc_id").sort_index()
    assert len(found) == len(texts) and found["score"].between(0, 1).all()
    right = [found.loc[i, "predicted"] == good for i, good in labels[300:]]
    assert np.mean(right) > 0.95
    none = train_quality(docs, known.limit(0))
    assert score_quality(docs, none).where("score = 0.5").count() == len(texts)


def test_language_identification(spark):
    rng = random.Random(4)
    tongues = {"aa": ["sch", "ung", "ein", "keit"], "bb": ["ción", "ado", "que", "ñe"], "cc": ["кра", "сно", "вый"]}
    rows = [(i, " ".join(prose(rng, rng.randint(3, 80), tongues[lang])).upper() if i % 5 == 0 else
             " ".join(prose(rng, rng.randint(3, 80), tongues[lang])), lang)
            for i, lang in enumerate(["aa", "bb", "cc"] * 60)]
    schema = "doc_id long, text string, lang string"
    odd = [(1000, None, "aa"), (1001, "12 $$ ²", "bb"), (1002, "", None), (1003, "schung", None)]
    model = train_languages(spark.createDataFrame(rows[:120] + odd, schema))
    found = identify_languages(spark.createDataFrame(rows[120:] + odd, schema), model).toPandas().set_index("doc_id")
    assert np.mean([found.loc[i, "lang_pred"] == lang for i, _, lang in rows[120:]]) > 0.95
    assert found.loc[[1000, 1001, 1002], "lang_pred"].tolist() == ["und"] * 3
    assert found.loc[1003, "lang_pred"] == "aa" and found["score"].between(0, 1).all()
    nothing = train_languages(spark.createDataFrame([], schema))
    assert identify_languages(spark.createDataFrame(rows[:2], schema), nothing).first()["lang_pred"] == "und"
