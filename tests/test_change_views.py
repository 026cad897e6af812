"""Change detection views against their SQL statements and a brute-force check."""

from __future__ import annotations

import datetime as dt

import pytest

from leiledger.plans import change_views as cv

from .compare import assert_same_rows
from .conftest import duck

CASES = [
    (cv.entity_replace, cv.ENTITY_REPLACE_SQL),
    (cv.entity_retire, cv.ENTITY_RETIRE_SQL),
    (cv.relationship_replace, cv.RELATIONSHIP_REPLACE_SQL),
    (cv.relationship_delete, cv.RELATIONSHIP_DELETE_SQL),
    (cv.relationship_retire, cv.RELATIONSHIP_RETIRE_SQL),
    (cv.exception_reason_change, cv.EXCEPTION_REASON_CHANGE_SQL),
    (cv.exception_reference_change, cv.EXCEPTION_REFERENCE_CHANGE_SQL),
    (cv.exception_delete, cv.EXCEPTION_DELETE_SQL),
    (cv.parent_child_counts, cv.PARENT_CHILD_COUNTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_change_view_matches_sql(spark, sf_dir, odd_dir, query, sql, which):
    folder = sf_dir if which == "sf" else odd_dir
    assert_same_rows(query(spark, folder), duck(folder), sql)


def _instant(text):
    if text is None:
        return None
    try:
        return dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None


def test_late_versions_brute_force(spark, sf_dir):
    rows = (cv.first_versions(spark, sf_dir, "lei")
            .selectExpr("LEI", "arrival", "version_key", "Registration.LastUpdateDate AS ts")
            .orderBy("arrival").collect())
    seen: dict[str, list] = {}
    want = set()
    for r in rows:
        t = _instant(r.ts)
        earlier = [(e_t, e_k) for e_t, e_k in seen.get(r.LEI, []) if e_t is not None]
        if t is not None and earlier and any(e_t > t for e_t, _ in earlier):
            top = max(e_t for e_t, _ in earlier)
            newest = next(k for e_t, k in earlier if e_t == top)
            want.add((r.version_key, r.LEI, newest))
        seen.setdefault(r.LEI, []).append((t, r.version_key))
    got = {tuple(x) for x in cv.late_versions(spark, sf_dir).collect()}
    assert want and got == want
