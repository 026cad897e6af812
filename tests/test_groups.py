"""Parent periods and tops of corporate groups, on landed tables and on chains made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from leiledger.plans import groups

from .compare import assert_same_rows
from .conftest import duck


@pytest.mark.parametrize("query,sql", [(groups.parent_history, groups.PARENT_HISTORY_SQL),
                                       (groups.ultimate_parent_check, groups.ULTIMATE_PARENT_CHECK_SQL),
                                       (groups.subsidiaries, groups.SUBSIDIARIES_SQL)],
                         ids=["parent_history", "ultimate_parent_check", "subsidiaries"])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, sf_dir, odd_dir, query, sql, which):
    folder = sf_dir if which == "sf" else odd_dir
    assert_same_rows(query(spark, folder), duck(folder), sql)


def test_a_parent_reported_again_starts_a_new_period(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    rows = [("C", "direct", "P", (day(1), 1), True), ("C", "direct", "P", (day(2), 1), True),
            ("C", "direct", "P", (day(3), 1), False), ("C", "direct", "P", (day(4), 1), False),
            ("C", "direct", "P", (day(5), 1), True), ("C", "direct", "Q", (day(2), 2), False)]
    versions = spark.createDataFrame(rows, "lei string, level string, parent_lei string, "
                                           "arrival struct<published_at:timestamp_ntz,position:int>, reports boolean")
    got = sorted(tuple(r)[3:] for r in groups.reporting_periods(versions).collect())
    assert got == [(1, day(1), day(3), 2), (2, day(5), None, 1)]


def test_tops_of_long_chains_and_circles(spark):
    chain = [(f"c{i}", f"c{i + 1}") for i in range(37)]
    circle = [("x", "y"), ("y", "z"), ("z", "x"), ("into", "x"), ("self", "self")]
    got = {r.lei: (r.top_lei, r.levels) for r in groups.tops(
        spark.createDataFrame(chain + circle, "lei string, parent_lei string")).collect()}
    assert got == {f"c{i}": ("c37", 37 - i) for i in range(37)} | {a: (None, None) for a, _ in circle}


def test_companies_below_a_parent_by_the_shortest_path(spark):
    # Made-up groups for the test: a chain with a short cut, and a circle with a way in.
    links = [(f"c{i}", f"c{i + 1}") for i in range(11)] + [("c0", "c7"), ("x", "y"), ("y", "z"), ("z", "x"), ("in", "x"),
                                                           ("self", "self")]
    below = {}
    for parent, lei in links:
        below.setdefault(parent, set()).add(lei)
    want = {}
    for top in below:
        level, at = 0, {top}
        while at:
            level, at = level + 1, {b for a in at for b in below.get(a, ())} - {top} - {b for t, b in want if t == top}
            want.update({(top, b): level for b in at})
    got = groups.controlled(spark.createDataFrame(links, "parent_lei string, lei string")).collect()
    assert len(got) == len(want) and {(r.parent_lei, r.lei): r.levels for r in got} == want
