"""The manifest against trees built node by node in plain Python."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from orderlake.llm import merkle_manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc, add=0):
    n_chars = None if doc[4] is None else doc[4] + add
    fields = [doc[0], doc[3], doc[2], n_chars, doc[1]]
    return sha(*["-" if x is None else f"{len(str(x).encode())}:{x}" for x in fields])


def proofs(nodes):
    """(top, [steps of each node]) with steps (side, digest)."""
    ways, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, joined = [], []
        for i in range(0, len(nodes), 2):
            pair = nodes[i:i + 2]
            for side, members in enumerate(groups[i:i + 2]):
                for member in members:
                    ways[member].append((side, pair[1 - side]) if len(pair) == 2 else (0, ""))
            above.append(sha(*pair))
            joined.append(sum(groups[i:i + 2], []))
        nodes, groups = above, joined
    return nodes[0], ways


def expected(docs, tampered):
    by_lang = {}
    for doc in sorted(docs, key=lambda d: (d[0], leaf(d))):
        by_lang.setdefault(doc[2], []).append(doc)
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: proofs([leaf(d) for d in by_lang[lang]]) for lang in langs}
    root, upper = proofs([trees[lang][0] for lang in langs])
    out = []
    for lang, above in zip(langs, upper):
        for doc, way in zip(by_lang[lang], trees[lang][1]):
            top = leaf(doc, tampered(doc))
            for side, other in way + above:
                top = sha(other, top) if side else sha(top, other)
            out.append((doc[0], leaf(doc), trees[lang][0], root,
                        sha(*[other for _, other in way + above]), top, top == root))
    return sorted(out)


@pytest.mark.parametrize("height", [2, 10])
def test_manifest_equals_plain_trees(spark, height):
    docs = [(i, f"text {i} é" * (i % 3), ["en", "de", "é", None, "zz"][min(i % 7, 3)], "web", i, "x") for i in range(61)]
    docs += [(99, None, "alone", None, None, None), (100, "", "", "", 0, ""), (5, "again", "en", "web", 1, None)]
    docs += [(7, "same", "de", "web", 4, None)] * 2
    frame = spark.createDataFrame(docs, SCHEMA).repartition(5)
    changed = F.when(F.col("doc_id") % 2 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    found = merkle_manifest.dataset_manifest(frame, {"n_chars": changed}, height).collect()
    assert sorted(map(tuple, found)) == expected(docs, lambda d: int(d[0] % 2 == 0))
    assert {row.verified for row in found} == {True, False}


def test_single_document_and_empty_table(spark):
    doc = (3, "a", "en", "s", 1, "x")
    (row,) = merkle_manifest.dataset_manifest(spark.createDataFrame([doc], SCHEMA)).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root == leaf(doc) and row.verified
    assert row.proof_sha256 == sha()
    assert merkle_manifest.dataset_manifest(spark.createDataFrame([], SCHEMA)).count() == 0


def test_job_reveals_changed_counts(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "n_chars").collect()
    bad = {d.doc_id for d in docs if zlib.crc32(str(d.doc_id).encode()) % 7 == 0 and d.n_chars is not None}
    found = merkle_manifest.dataset_manifest_job(spark, sf0001).collect()
    assert len(found) == len(docs) and {r.doc_id for r in found if not r.verified} == bad
