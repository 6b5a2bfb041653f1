"""The corpus pipeline, stage by stage and as a whole, over made-up documents."""

import random

import pytest

import corpus_pipeline as corpus

from .helpers import ODD_TEXTS, edited, prose


@pytest.fixture(scope="module")
def texts():
    """By kind: 60 good texts, 3 near copies, 2 that hold a passage of the first, 30 bad ones, odd ones."""
    rng = random.Random(12)
    good = [prose(rng, rng.randint(150, 300)) for _ in range(60)]
    near = [edited(rng, good[i], 1) for i in range(3)]
    holding = [prose(rng, 150) + good[0][20:100] + prose(rng, 150) for _ in range(2)]
    bad = [[w + "$$#" for w in prose(rng, 200)] for _ in range(30)]
    kinds = {"good": good, "near": near, "holding": holding, "bad": bad}
    return {kind: [" ".join(words) for words in found] for kind, found in kinds.items()} | {"odd": ODD_TEXTS}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    """Documents without n_chars, with columns that operators use for their own results."""
    path = str(tmp_path_factory.mktemp("corpus"))
    kinds = [kind for kind, found in texts.items() for _ in found]
    rows = [(i, text, ["a", "b", None][i % 3], kind, 7, 0.5, "x") for i, (kind, text) in
            enumerate(zip(kinds, (text for found in texts.values() for text in found)))]
    spark.createDataFrame(rows, "doc_id long, text string, source string, passages string, n_words int, "
                                "score double, `a.b` string").write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(kind != "bad")) for i, kind in enumerate(kinds) if kind != "odd" and i % 4]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def kinds(rows):
    return {r[0]: r[1] for r in rows.groupBy("passages").count().collect()}


def test_each_stage_decides_on_its_own_input(spark, folder, texts):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = corpus.keep_good(spark, docs, folder)
    assert good.schema == docs.schema
    found = kinds(good)
    assert found["good"] >= 58 and "bad" not in found

    single = corpus.keep_one_of_each(spark, docs, folder)
    assert single.columns == docs.columns
    found = kinds(single)
    assert (found["good"], found.get("near"), found["holding"], found["bad"]) == (60, None, 2, 30)
    assert single.where("text is null or trim(text) = ''").count() == docs.where("text is null or trim(text) = ''").count()

    cut = corpus.cut_repeated_passages(spark, single.withColumn("n_chars", single.n_words.cast("long")), folder)
    assert cut.columns == [*docs.columns, "n_chars"] and cut.count() == single.count()
    before = {r["doc_id"]: r["text"] for r in single.collect()}
    for row in cut.collect():
        old, passage = before[row["doc_id"]], " ".join(texts["good"][0].split()[20:100])
        if row["passages"] == "holding":
            assert row["text"] == old.replace(passage + " ", "") and row["n_chars"] == len(row["text"])
        elif row["passages"] == "good":
            assert row["text"] == old and row["n_chars"] == 7


def test_whole_pipeline_packs_what_its_stages_keep(spark, folder):
    packed = corpus.run(spark, folder).toPandas()
    assert len(set(range(60)) - set(packed["doc_id"])) <= 2
    assert not set(range(60, 63)) & set(packed["doc_id"]) and not set(range(65, 95)) & set(packed["doc_id"])
    assert packed.groupby("sequence_id")["length"].sum().max() <= 1024


def test_pipeline_of_an_empty_table(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus.run(spark, str(tmp_path)).count() == 0
