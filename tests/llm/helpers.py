"""Invented texts for the tests, and plain versions of what operators share."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = ["ka", "lo", "mi", "ter", "ven", "os", "ri", "ta", "un", "sel", "do", "pra", "em", "ist", "gol"]


def words_of(text):
    return WORD.findall(text or "")


def prose(rng: random.Random, n: int, syllables=SYLLABLES) -> list[str]:
    """n made-up words."""
    return ["".join(rng.choice(syllables) for _ in range(rng.randint(1, 4))) for _ in range(n)]


def edited(rng: random.Random, words: list[str], changes: int) -> list[str]:
    """A copy with some words replaced."""
    out = list(words)
    for _ in range(changes):
        out[rng.randrange(len(out))] = "x" + str(rng.random())[2:8]
    return out


ODD_TEXTS = [None, "", " ", "\n\n", "a", "A b\tc", "é　é é", "one two three four five",
             "ONE two three four five", "<|endoftext|> x", "w " * 5000, "z" * 50_000]


def frame(spark, texts, **more):
    """Documents numbered from 0, with further columns that hold the same value everywhere."""
    rows = [(i, text, *more.values()) for i, text in enumerate(texts)]
    kinds = "".join(f", `{name}` {'string' if isinstance(value, str) else 'int'}" for name, value in more.items())
    return spark.createDataFrame(rows, "doc_id long, text string" + kinds)


def components(nodes, links):
    """Smallest node reachable from each node."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}
