"""Small document tables that the tests build themselves."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b + c for a in ("ba", "ke", "li", "mo", "nu") for b in ("r", "st", "nd", "l") for c in ("a", "en", "io", "us")]


def prose(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choices(WORDS, k=words))


@pytest.fixture(scope="session")
def table(spark):
    def build(texts, ids=None, langs=None, sources=None):
        n = len(texts)
        rows = [(i, t, g, s, len(t or "")) for i, t, g, s in zip(
            ids or range(n), texts, langs or [None] * n, sources or ["a"] * n)]
        return spark.createDataFrame(rows, SCHEMA).repartition(3)
    return build
