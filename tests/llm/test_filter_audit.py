"""The filter audit against applying every order of the filters one document at a time."""

from __future__ import annotations

import itertools
import re

import numpy as np

from leiledger.llm.filter_audit import filter_interactions, subset_survivors
from .conftest import prose

LONG = " ".join(f"w{i}" for i in range(120))
TEXTS = [None, "", "A", LONG, LONG, LONG + " w1" * 40, LONG.upper(), LONG + " #", "a | b", prose(1), prose(1), " \t\n", "É" * 3000]
LANGS = ["en", "en", None, "en", None, "en", "", "de", "de", "de", "de", "en", "en"]
LABELS = [(1, 1, 0), (3, 1, 1), (3, 0, 0), (4, 1, None), (6, 0, 1), (9, None, None), (99, 1, 1), (None, 1, 1)]


def failed(texts, i):
    text = texts[i] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return (len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            bool(re.search("[#$%&*|]", text)), any((t or "") == text for t in texts[:i]))


def test_every_order_equals_one_by_one_filtering(spark, table):
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    docs = table(TEXTS, langs=LANGS).selectExpr("*", "1 as part", "2 as mask", "3 as key")
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_interactions(docs, labels).collect()}
    good, toxic = ({i for i, *marks in LABELS if marks[k] == 1} for k in (0, 1))
    want, removed_by = {}, {}
    fails = [failed(TEXTS, i) for i in range(len(TEXTS))]
    for part in {g or "" for g in LANGS}:
        members = [i for i, g in enumerate(LANGS) if (g or "") == part]
        for order in itertools.permutations(range(5)):
            left = members
            for step, f in enumerate(order, 1):
                gone, left = [i for i in left if fails[i][f]], [i for i in left if not fails[i][f]]
                removed_by[part, f] = removed_by.get((part, f), 0) + len(gone)
                want[part, "".join("ABCDE"[k] for k in order), step] = (
                    len(left), len(gone), sum(fails[i][f] for i in members) - len(gone),
                    sum(fails[i][f] and sum(fails[i]) == 1 for i in members), len(good & set(gone)), len(toxic & set(gone)))
    assert got == {k: (*v, removed_by[k[0], "ABCDE".index(k[1][k[2] - 1])]) for k, v in want.items()}


def test_walk_equals_a_sum_per_subset():
    cells = np.random.default_rng(1).integers(0, 50, (32, 3))
    states = subset_survivors(cells)
    for subset in range(32):
        assert (states[subset] == cells[[m for m in range(32) if not m & subset]].sum(axis=0)).all()


def test_no_documents(spark, table):
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    assert filter_interactions(table(["a"]).limit(0), labels).count() == 0
    assert filter_interactions(table([None, "b"]), labels.limit(0)).where("good_lost + toxic_lost > 0").count() == 0


def test_rows_without_an_id_or_with_the_same_one_are_no_copies(spark, table):
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    docs = table(["same"] * 4, ids=[None, 5, 5, 6])
    first = filter_interactions(docs, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (first.kept, first.removed) == (3, 1)
