"""The exception slot timeline: one entity's reporting exceptions for one category, in arrival order.

A slot ``(LEI, category)`` holds the last exception's edge, party, reason and
reference.  Exceptions, deletions and consolidation relationships of the
child update it one after another, and what an event emits depends on what
the earlier events left (a reason change voids the old party, a deletion
voids the heads of its reason, a consolidation relationship voids the
placeholder party and empties the slot).  That is a small sequential state
machine per slot, so it runs in ``mapInPandas`` over Arrow batches: Spark
shuffles the events by slot and sorts each partition by slot, and the
function folds one slot at a time — one entity's history in one category,
bounded by that entity's own filings.  Everything else in the transform is
plain DataFrame operations.
"""

from __future__ import annotations

import json

import pandas as pd

from leiledger.functions.ids import sid
from leiledger.schemas import OOC

EVENT_ORDER = ["a_pub", "a_feed", "a_kind", "a_file", "a_pos"]

# One emitted statement, the slot's final state (``action`` 'state') or, by an action of
# ``WITHHELD``, what the once-only rule kept out of the log.
EMISSION_SCHEMA = (
    "slot_key string, a_pub timestamp, a_feed int, a_kind int, a_file long, a_pos long, "
    "ordinal int, action string, statement_id string, target_id string, record_key string, "
    "reason string, rule int, void_date string, statement_type string, reference string, content_date string, "
    "subject_id string, state string")

#: What the statements of an exception take from its record besides keys and reason.
OF_RECORD = ["reference", "content_date", "subject_id"]

#: A void whose target something had superseded before, and an edge that lost its link for that reason.
WITHHELD = ("dropped_void", "unlinked_replacement")

VOIDED = "voided"
VOIDED_EDGE = "voided_" + OOC


def empty_state() -> dict:
    return {"slot": None, "reasons": {}, "superseded": []}


def _frame(rows: list[dict]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[c.split(" ")[0] for c in EMISSION_SCHEMA.split(", ")])
    return frame.astype({"a_feed": "Int32", "a_kind": "Int32", "a_file": "Int64", "a_pos": "Int64",
                         "ordinal": "Int32", "rule": "Int32"})


def _sort_key(ev: dict):
    return tuple((ev[c] is None, ev[c]) for c in EVENT_ORDER)


def fold_rows(events: list[dict], run_date: str) -> list[dict]:
    """Run one slot's events; return its emissions and one final 'state' row.

    ``events`` holds at most one ``kind == 'state'`` row (the state left by
    earlier runs, as JSON) and the run's events: ``repex`` rows (an exception
    or, with ``deleted_at``, a deletion) and ``rr`` rows (a consolidation
    relationship of the slot's entity and category).
    """
    slot_key = events[0]["slot_key"]
    prior = [e for e in events if e["kind"] == "state"]
    state = json.loads(prior[0]["state"]) if prior else empty_state()
    slot = state["slot"]
    reasons: dict = state["reasons"]
    superseded = set(state["superseded"])
    out = []

    def emit(ev, ordinal, action, statement_id, target, reason, rule, void_date, stype):
        out.append({"slot_key": slot_key, **{c: ev[c] for c in EVENT_ORDER}, "ordinal": ordinal,
                    "action": action, "statement_id": statement_id, "target_id": target,
                    "record_key": ev["record_key"], "reason": reason, "rule": rule,
                    "void_date": void_date, "statement_type": stype, "state": None,
                    **{c: ev.get(c) if action in ("party", "edge") else None for c in OF_RECORD}})

    def void(ev, ordinal, action, role, target, reason, rule, void_date, stype):
        """Void ``target`` unless it was superseded before; returns the void's ID or None."""
        if target is None:
            return None
        if target in superseded:
            emit(ev, ordinal, "dropped_void", None, target, reason, rule, void_date, stype)
            return None
        superseded.add(target)
        emit(ev, ordinal, action, sid(target, role), target, reason, rule, void_date, stype)
        return sid(target, role)

    run = sorted((e for e in events if e["kind"] != "state"), key=_sort_key)
    for ev in run:
        if ev["kind"] == "rr":
            if slot is not None and slot["ooc_id"] is not None:
                void(ev, 0, "void_party_replaced", VOIDED, slot["other_id"], slot["reason"], 8, run_date,
                     slot["entity_type"])
                reasons.setdefault(slot["reason"], {})["party"] = None
                slot = None
            continue
        reason = ev["reason"]
        heads = reasons.setdefault(reason, {"party": None, "edge": None})
        if ev["deleted_at"] is not None:
            date = ev["deleted_at"][:10]
            party_void = void(ev, 0, "void_party_deleted", VOIDED, heads.get("party"), reason, 9, date, "entityStatement")
            edge_void = void(ev, 1, "void_edge_deleted", VOIDED_EDGE, heads.get("edge"), reason, 9, date, OOC)
            heads["party"] = party_void or heads.get("party")
            heads["edge"] = edge_void or heads.get("edge")
            if party_void is not None or edge_void is not None:
                slot = {"ooc_id": edge_void, "other_id": party_void, "reason": reason,
                        "reference": ev["reference"], "entity_type": ev["party_statement_type"]}
            continue
        party = sid(ev["version_key"], ev["party_statement_type"])
        edge = sid(ev["version_key"], OOC)
        rule, link = 12, None
        if slot is not None and slot["reason"] is not None and slot["reason"] != reason:
            rule, link = 10, slot["ooc_id"]
            void(ev, 0, "void_party_changed", VOIDED, slot["other_id"], slot["reason"], 10, run_date,
                 slot["entity_type"])
        elif slot is not None and slot["reference"] and ev["reference"] != slot["reference"]:
            rule, link = 11, slot["ooc_id"]
        emit(ev, 1, "party", party, None, reason, rule, None, ev["party_statement_type"])
        if link is not None and link in superseded:
            emit(ev, 2, "unlinked_replacement", edge, link, reason, rule, None, OOC)
            link = None
        if link is not None:
            superseded.add(link)
        emit(ev, 2, "edge", edge, link, reason, rule, None, OOC)
        heads["party"], heads["edge"] = party, edge
        slot = {"ooc_id": edge, "other_id": party, "reason": reason, "reference": ev["reference"],
                "entity_type": ev["party_statement_type"]}
    live = {x for h in reasons.values() for x in h.values() if x}
    if slot is not None:
        live |= {slot["ooc_id"], slot["other_id"]}
    final = {"slot": slot, "reasons": reasons, "superseded": sorted(superseded & live)}
    out.append({"slot_key": slot_key, **{c: None for c in EVENT_ORDER}, "ordinal": None,
                "action": "state", "statement_id": None, "target_id": None, "record_key": None,
                "reason": None, "rule": None, "void_date": None, "statement_type": None,
                **{c: None for c in OF_RECORD},
                "state": json.dumps(final, sort_keys=True)})
    return out


def slot_folder(run_date: str, flush_rows: int = 8192):
    """The ``mapInPandas`` function of one run.

    Its input partitions are sorted by slot, so a slot's events are
    consecutive (possibly across Arrow batches); each slot is folded when the
    next one starts.  Only one slot's events are held at a time.
    """
    def fold(batches):
        current, group, out = None, [], []
        for batch in batches:
            for ev in batch.to_dict("records"):
                ev = {k: (None if v is pd.NA or v is pd.NaT or (isinstance(v, float) and v != v) else v)
                      for k, v in ev.items()}
                if ev["slot_key"] != current and group:
                    out.extend(fold_rows(group, run_date))
                    group = []
                current = ev["slot_key"]
                group.append(ev)
                if len(out) >= flush_rows:
                    yield _frame(out)
                    out = []
        if group:
            out.extend(fold_rows(group, run_date))
        if out:
            yield _frame(out)

    return fold
