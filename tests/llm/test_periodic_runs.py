"""Runs of words against a scan of every period."""

from __future__ import annotations

import random

import numpy as np

from leiledger.llm.periodic_runs import common_extension, find_runs, grammar, mirrored, periodic_runs
from .conftest import prose


def scan(words):
    """Every run of ``words`` as start, length and smallest period."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(24, 3 * q):
                found.setdefault((i, j - i + q), q)
            i = max(i + 1, j)
    return sorted((start, length, q) for (start, length), q in found.items())


def some_words(rng):
    k, n = rng.choice([1, 2, 3, 60]), rng.choice([0, 1, 23, 24, 60, 300])
    words = [rng.randrange(k) for _ in range(n)]
    if n > 5 and rng.random() < 0.7:
        a, p = rng.randrange(n), rng.randrange(1, n // 3 + 1)
        words = [w if i < a else words[a + (i - a) % p] for i, w in enumerate(words)]
        for _ in range(rng.randrange(3)):
            words[rng.randrange(n)] = rng.randrange(k)
    return words


def test_runs_equal_a_scan_of_every_period():
    rng = random.Random(4)
    for _ in range(150):
        texts = [some_words(rng) for _ in range(rng.choice([1, 2, 7]))]
        runs = find_runs(np.array(sum(texts, []), np.int64), np.cumsum([0, *map(len, texts)]))
        got = [[tuple(map(int, r[1:])) for r in zip(*runs) if r[0] == i] for i in range(len(texts))]
        assert got == [scan(words) for words in texts]


def test_extensions_equal_word_by_word_comparison():
    rng = random.Random(5)
    for _ in range(60):
        words = [-1, *some_words(rng), *some_words(rng), -2]
        if len(words) < 5:
            continue
        levels = grammar(np.array(words, np.int64))
        i, j = np.array([rng.sample(range(1, len(words) - 1), 2) for _ in range(50)]).T
        for direction, grammar_of in ((1, levels), (-1, mirrored(levels))):
            text = words[::direction]
            want = [next(k for k in range(len(text)) if text[a + k] != text[b + k] or a + k == len(text) - 1 or b + k == len(text) - 1)
                    for a, b in zip(i, j)]
            assert common_extension(grammar_of, i, j).tolist() == want


def test_texts(spark, table):
    again = "one two three four five"
    texts = [None, "", " \n", "a " * 23, "a " * 24, f"start {' '.join([again] * 9)} end", "no", prose(1, 30_000),
             "\t\x0b" + "b\n" * 100_000, f"x {' '.join([again] * 9)} y", f"x {' '.join([again] * 9)} y"]
    docs = table(texts).selectExpr("*", "1 as runs", "2 as collapsed")
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()}
    assert got[0] == got[1] == got[2] == ([], "")
    assert got[3] == ([], ("a " * 23).strip()) and got[4] == ([(0, 24, 1)], "a")
    assert got[5] == ([(1, 45, 5)], f"start {again} end") and got[9] == got[10] == ([(1, 45, 5)], f"x {again} y")
    assert got[7] == ([], texts[7]) and got[8] == ([(0, 100_000, 1)], "b")
    assert periodic_runs(docs.limit(0)).count() == 0
