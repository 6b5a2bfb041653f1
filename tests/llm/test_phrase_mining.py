"""Collocations against counts of every phrase in plain Python."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from orderlake.llm import phrase_mining
from tests.llm.helpers import ODD_TEXTS, prose


def expected(docs, least, top, longest=5):
    counts, total = Counter(), Counter()
    for lang, text in docs:
        lang = lang or "und"
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang, *words[i:i + size]) for i in range(len(words) - size + 1))
    kept = {key: a for key, a in counts.items() if len(key) > 2 and a >= least}
    covered = {(*key[:1], *part) for key, a in kept.items() for part in (key[1:-1], key[2:])
               if len(part) > 1 and counts[(key[0], *part)] == a}
    out = {}
    for key, a in kept.items():
        if key in covered:
            continue
        lang, words = key[0], key[1:]
        cuts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
        score, _, l, r = min((1000 * a * total[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r, total[lang]))
    return sorted((lang, rank, p.decode(), -a, l, r, n, -score) for lang, rows in out.items()
                  for rank, (score, a, p, l, r, n) in enumerate(sorted(rows)[:top], 1))


def some_docs():
    rng = random.Random(9)
    vocabulary = prose(rng, 40) + ["É", "New", "york", "the"]
    phrases = [" ".join(rng.choices(vocabulary, k=rng.randint(2, 6))) for _ in range(12)]
    docs = []
    for i in range(400):
        parts = [rng.choice(phrases) if rng.random() < .4 else rng.choice(vocabulary) for _ in range(rng.randint(1, 60))]
        docs.append((["en", "de", None, "und"][i % 4], "".join(p + rng.choice([" ", " ", "  ", "\t", ". ", ",", "\n"]) for p in parts)))
    return docs + [("en", text) for text in ODD_TEXTS] + docs[:20]


@pytest.mark.parametrize("most, top", [(1 << 20, 2000), (200, 15)])
def test_collocations_equal_brute_force(spark, most, top):
    docs = some_docs()
    frame = spark.createDataFrame([(*doc, 1, "x") for doc in docs], "lang string, text string, n int, word string")
    found = phrase_mining.collocations(frame.repartition(5), least=12, top=top, most=most).collect()
    assert sorted(map(tuple, found)) == expected(docs, 12, top)
    assert any(len(row.phrase.split()) > 3 for row in found)


def test_no_phrases(spark):
    for rows in ([], [("en", None)], [(None, "one two")]):
        assert phrase_mining.collocations(spark.createDataFrame(rows, "lang string, text string")).count() == 0


def test_double_array_holds_exactly_its_rows():
    rng = np.random.default_rng(4)
    rows = np.unique(rng.integers(0, 900, (4000, 3)) * [1, 1, 1], axis=0)
    sizes = rng.integers(1, 4, len(rows))
    rows[np.arange(3) >= sizes[:, None]] = 0
    rows, index = np.unique(np.column_stack((rows, sizes)), axis=0, return_index=True)
    rows, sizes = rows[:, :3], sizes[index]
    trie = phrase_mining.DoubleArray(rows, sizes)
    start, states, ended = np.arange(len(rows)), np.zeros(len(rows), np.int32), np.full(len(rows), -1)
    for i in range(3):
        states, start = states[sizes[start] > i], start[sizes[start] > i]
        alive, states = trie.follow(states, rows[start, i])
        assert len(alive) == len(start)
        ended[start] = trie.row[states]
    assert (ended == np.arange(len(rows))).all()
    assert not len(trie.follow(np.zeros(5, np.int32), np.arange(901, 906))[0])
