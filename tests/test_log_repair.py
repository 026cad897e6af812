"""Repairing the log and tracing records, against plain readings of the same log."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F
from leiledger.plans import log_views as lv
from leiledger.plans import record_trace as rt
from leiledger.plans import transform as tr
from leiledger.plans.slots import sid
from leiledger.schemas import OOC
from leiledger.sources.tables import RECORD_TABLES, read_table


@pytest.fixture(scope="module")
def folder(sf_dir):
    return sf_dir.replace("sf0.01", "sf0.001")


def _wanted(spark, folder):
    """Live edges of the log one at a time; keys of the made tables hold no further underscore in an LEI."""
    rows = lv.log_of(spark, folder).drop("statement").collect()
    latest = {r.series_key: r.head_id for r in lv.series_heads(spark, folder).collect()}
    gone = {r.replaces for r in rows if r.replaces}
    want = {}
    for r in rows:
        if r.statement_type == OOC and not r.is_void and r.statement_id not in gone:
            leis = r.series_key.split("_")
            subject = latest.get(leis[0], r.subject_id)
            party = latest.get(leis[1], r.party_id) if r.kind == "rr" else r.party_id
            if (subject, party) != (r.subject_id, r.party_id):
                want[r.statement_id] = (sid(f"{r.series_key}_{subject}_{party}", OOC), subject, party)
    return want


def test_every_record_is_traced(spark, folder):
    got = rt.record_trace(spark, folder).collect()
    assert Counter(r.feed for r in got) == {f: read_table(spark, folder, t).count() for f, t in RECORD_TABLES.items()}
    assert sum(r.statements for r in got) == lv.log_of(spark, folder).where(F.col("phase") == 0).count()
    first = {(r.feed, r.file_id, r.position): r for r in got}
    for r in got:
        assert (r.statements > 0) == (r.outcome == "written")
        own = (r.first_file_id, r.first_position) == (r.file_id, r.position)
        assert own == (r.outcome in ("written", "no_effect")) and (r.first_file_id is None) == (r.outcome == "rejected")
        if r.outcome == "repeated":
            assert first[r.feed, r.first_file_id, r.first_position].outcome in ("written", "no_effect")
    assert {r.outcome for r in got} >= {"rejected", "repeated", "written"}
