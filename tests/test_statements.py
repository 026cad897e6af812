"""Statement views against their SQL statements, on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from leiledger.plans import statements as st

from .compare import assert_same_rows
from .conftest import duck

CASES = [
    (st.entity_statements, st.ENTITY_STATEMENTS_SQL),
    (st.relationship_statements, st.RELATIONSHIP_STATEMENTS_SQL),
    (st.exception_parties, st.EXCEPTION_PARTIES_SQL),
    (st.exception_edges, st.EXCEPTION_EDGES_SQL),
    (st.exception_statements, st.EXCEPTION_STATEMENTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_statement_view_matches_sql(spark, sf_dir, odd_dir, query, sql, which):
    folder = sf_dir if which == "sf" else odd_dir
    assert_same_rows(query(spark, folder), duck(folder), sql)


def test_reported_parents_match_sql(spark, sf_dir, odd_dir):
    from leiledger.plans import parents
    for folder in (sf_dir, odd_dir):
        assert_same_rows(parents.reported_parents(spark, folder), duck(folder), parents.REPORTED_PARENTS_SQL)
