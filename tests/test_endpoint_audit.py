"""Dangling ends of ownership edges, on a small log made up for the test."""

from __future__ import annotations

from leiledger.plans.log_views import dangling_ends
from leiledger.schemas import OOC


def test_each_problem_is_named_once(spark):
    entity = lambda i, void=False, old=None: (i, "entityStatement", void, old, None, None)
    edge = lambda i, subject, party, void=False, old=None: (i, OOC, void, old, subject, party)
    log = spark.createDataFrame([
        entity("a1"), entity("a2", old="a1"), entity("b1"), entity("b2", True, "b1"), entity("ok"),
        edge("e1", "a1", "ok"), edge("e2", "b1", "nowhere"), edge("e3", "b2", "a2"),
        edge("gone", "a1", "a1"), edge("e4", "ok", "ok", old="gone"), edge("dead", "a1", "a1"),
        edge("void", "", "", True, "dead")],
        "statement_id string, statement_type string, is_void boolean, replaces string, subject_id string, "
        "party_id string")
    assert sorted(map(tuple, dangling_ends(log).collect())) == [
        ("e1", "subject", "a1", "replaced"), ("e2", "party", "nowhere", "missing"),
        ("e2", "subject", "b1", "voided"), ("e3", "subject", "b2", "voided")]
