"""Views of the statement log against plain-Python readings of the same log."""

from __future__ import annotations

from pyspark.sql import functions as F

from leiledger.plans import log_views as lv


def test_series_heads_are_the_last_statement_of_each_series(spark, sf_dir):
    log = lv.log_of(spark, sf_dir).select(*lv.LOG_ORDER).collect()
    last = {}
    for r in log:
        key = tuple((x is None, x) for x in (r.run_id, r.phase, r.arrival, r.ordinal, r.series_key, r.statement_id))
        if r.series_key not in last or key > last[r.series_key][0]:
            last[r.series_key] = (key, r.statement_id)
    got = {r.series_key: r.head_id for r in lv.series_heads(spark, sf_dir).collect()}
    assert got == {k: v[1] for k, v in last.items()}


def test_statement_order_numbers_the_log_in_order(spark, sf_dir):
    rows = lv.statement_order(spark, sf_dir).collect()
    positions = sorted(r.position for r in rows)
    assert positions == list(range(1, len(rows) + 1))
    ordered = [r for r in sorted(rows, key=lambda r: r.position)]
    phases = [(r.run_id, r.phase) for r in ordered]
    assert phases == sorted(phases)


def test_reference_index_lists_tracked_ends_of_live_edges(spark, sf_dir):
    idx = lv.reference_index(spark, sf_dir).collect()
    heads = {r.series_key: r for r in lv.state_of(spark, sf_dir).heads.collect() if r.kind == "rr"}
    for r in idx:
        head = heads[r.series_key]
        assert not head.is_void and head.head_id == r.edge_statement_id
        assert r.entity_statement_id == (head.subject_id if r.end == "subject" else head.party_id)
        assert r.end == "subject" or head.party_tracked
    live = [h for h in heads.values() if not h.is_void]
    assert len([r for r in idx if r.end == "subject"]) == len(live)


def test_each_target_superseded_once_and_filters(spark, sf_dir):
    tries = lv.supersede_once(spark, sf_dir).groupBy("target_id").agg(
        F.count_if(F.col("decision").isin("voided", "replaced")).alias("took"))
    assert tries.count() > 0 and tries.where("took <> 1").count() == 0
    assert lv.all_statements(spark, sf_dir).where("is_void OR phase <> 0").count() == 0
    assert lv.void_parties(spark, sf_dir).where("statement_type = 'ownershipOrControlStatement'").count() == 0
    assert lv.void_edges(spark, sf_dir).where("statement_type <> 'ownershipOrControlStatement'").count() == 0
    reissued = lv.reissue_edges(spark, sf_dir)
    assert reissued.count() > 0 and reissued.where("replaces IS NULL").count() == 0


def test_views_of_the_second_run_read_what_it_left(spark, sf_dir, monkeypatch):
    lv.ledger_for(spark, sf_dir)

    def planned_again(*_):
        raise AssertionError("the run was planned a second time")

    monkeypatch.setattr(lv.tr, "plan_run", planned_again)
    ends = {(r.edge_statement_id, r.old_entity_id, r.new_entity_id) for r in lv.affected_edges(spark, sf_dir).collect()}
    rewrites = {(r.edge_statement_id, old, new) for r in lv.pending_rewrites(spark, sf_dir).collect()
                for old, new in r.rewrites.items()}
    assert ends and ends == rewrites
    assert lv.cancel_rewrites(spark, sf_dir).count() > 0


def test_current_exceptions_hold_live_or_voided_slots(spark, sf_dir):
    rows = lv.current_exceptions(spark, sf_dir).collect()
    assert rows
    for r in rows:
        assert r.reason is not None and "_" in r.slot_key
        assert r.party_type in ("entityStatement", "personStatement")
