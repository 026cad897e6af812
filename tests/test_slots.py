"""The exception slot timeline on event sequences made up for the test."""

from __future__ import annotations

from leiledger.plans.slots import fold_rows, sid
from leiledger.schemas import OOC


def _event(n, kind="repex", reason="NO_LEI", deleted=None):
    return {"slot_key": "L_C", "kind": kind, "a_pub": n, "a_feed": 2, "a_kind": 1, "a_file": n, "a_pos": 0,
            "record_key": f"r{n}", "version_key": f"v{n}", "reason": reason, "reference": None, "deleted_at": deleted,
            "party_statement_type": "entityStatement", "state": None}


def _steps(events):
    return [(r["record_key"], r["action"], r["target_id"]) for r in fold_rows(events, "2024-01-01") if r["action"] != "state"]


def test_a_void_of_a_superseded_party_is_dropped_and_shown():
    party = sid("v1", "entityStatement")
    # The reason changes, which voids the first party; then the first reason's exception is deleted.
    got = _steps([_event(1), _event(2, reason="NATURAL_PERSONS"), _event(3, deleted="2023-09-03T00:00:00Z")])
    edge = sid("v1", OOC)
    assert got[2:] == [("r2", "void_party_changed", party), ("r2", "party", None), ("r2", "edge", edge),
                       ("r3", "dropped_void", party), ("r3", "dropped_void", edge)]


def test_what_was_superseded_is_remembered_by_the_next_run():
    first = fold_rows([_event(1), _event(2, reason="NATURAL_PERSONS")], "2024-01-01")
    state = {**_event(0, kind="state"), "state": first[-1]["state"]}
    got = _steps([state, _event(3, deleted="2023-09-03T00:00:00Z")])
    assert [a for _, a, _ in got] == ["dropped_void", "dropped_void"]
