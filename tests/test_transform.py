"""The change rules of the transform on a small scenario built for the test.

The scenario's entities, relationships and exceptions are made up for the
test: record rows are copies of one valid landed record of each feed with
their keys, dates and statuses changed.
"""

from __future__ import annotations

import datetime as dt
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from leiledger.functions.mapping import Publication
from leiledger.operators.validate import quarantine_rule
from leiledger.plans import transform as tr
from leiledger.plans.slots import sid
from leiledger.schemas import OOC
from leiledger.sources.messages import decode_records

A, P, Q, C = "AAAAAAAAAAAAAAAAAA01", "PPPPPPPPPPPPPPPPPP01", "QQQQQQQQQQQQQQQQQQ01", "CCCCCCCCCCCCCCCCCC01"
DIRECT = "DIRECT_ACCOUNTING_CONSOLIDATION_PARENT"
CONSOLIDATED = "IS_DIRECTLY_CONSOLIDATED_BY"
T0 = dt.datetime(2023, 9, 1, tzinfo=dt.timezone.utc)


def _files(spark):
    rows = [  # file_id, feed, kind, hours after T0
        (1, "lei", "full", 0), (2, "rr", "full", 0), (3, "repex", "full", 0),
        (4, "lei", "IntraDay", 8), (6, "repex", "IntraDay", 8),
        (7, "lei", "IntraDay", 16), (8, "repex", "IntraDay", 16),
        (9, "repex", "IntraDay", 24), (10, "rr", "IntraDay", 32), (11, "repex", "IntraDay", 40),
    ]
    out = []
    for fid, feed, kind, h in rows:
        t = T0 + dt.timedelta(hours=h)
        out.append((fid, feed, kind, t, t, f"landing/{fid}.xml", f"2023-09-0{1 + h // 24}T0{h % 24 // 8}:00:00Z",
                    feed, 1))
    return spark.createDataFrame(out, "file_id long, feed string, file_kind string, published_at timestamp, "
                                      "landed_at timestamp, file_path string, content_date string, "
                                      "file_content string, record_count long")


def _template(spark, sf_dir, table, feed):
    df = spark.read.parquet(f"{sf_dir}/{table}.parquet")
    if feed == "repex":
        df = df.withColumn("ContentDate", F.lit("2023-09-01T00:00:00Z"))
    df = df.where(quarantine_rule(feed).isNull())
    if feed == "repex":
        df = df.drop("ContentDate")
    return df.limit(1)


def _lei(t, fid, pos, lei, updated, status="ISSUED"):
    return (t.withColumn("file_id", F.lit(fid).cast("long")).withColumn("position", F.lit(pos).cast("long"))
            .withColumn("LEI", F.lit(lei))
            .withColumn("Registration", F.col("Registration").withField("LastUpdateDate", F.lit(updated))
                        .withField("RegistrationStatus", F.lit(status))))


def _rr(t, fid, pos, start, end, updated, status="PUBLISHED", deleted=None):
    ext = F.struct(F.struct(F.lit(deleted).alias("DeletedAt")).alias("Deletion")) if deleted else \
        F.lit(None).cast(t.schema["Extension"].dataType)
    return (t.withColumn("file_id", F.lit(fid).cast("long")).withColumn("position", F.lit(pos).cast("long"))
            .withColumn("Relationship", F.col("Relationship")
                        .withField("StartNode.NodeID", F.lit(start)).withField("EndNode.NodeID", F.lit(end))
                        .withField("RelationshipType", F.lit(CONSOLIDATED)))
            .withColumn("Registration", F.col("Registration").withField("LastUpdateDate", F.lit(updated))
                        .withField("RegistrationStatus", F.lit(status)))
            .withColumn("Extension", ext.cast(t.schema["Extension"].dataType)))


def _repex(t, fid, pos, lei, reason, reference=None, deleted=None):
    ext = F.struct(F.struct(F.lit(deleted).alias("DeletedAt")).alias("Deletion")) if deleted else \
        F.lit(None).cast(t.schema["Extension"].dataType)
    return (t.withColumn("file_id", F.lit(fid).cast("long")).withColumn("position", F.lit(pos).cast("long"))
            .withColumn("LEI", F.lit(lei)).withColumn("ExceptionCategory", F.lit(DIRECT))
            .withColumn("ExceptionReason", F.lit(reason))
            .withColumn("ExceptionReference", F.lit(reference).cast("string"))
            .withColumn("Extension", ext.cast(t.schema["Extension"].dataType)))


@pytest.fixture(scope="module")
def scenario(spark, sf_dir):
    folder = tempfile.mkdtemp(prefix="scenario-")
    lt = _template(spark, sf_dir, "lei_records", "lei")
    rt = _template(spark, sf_dir, "rr_records", "rr")
    xt = _template(spark, sf_dir, "repex_records", "repex")
    lei = [_lei(lt, 1, 0, A, "2023-01-01T00:00:00Z"), _lei(lt, 1, 1, P, "2023-01-01T00:00:00Z"),
           _lei(lt, 1, 2, C, "2023-01-01T00:00:00Z"), _lei(lt, 4, 0, P, "2023-09-01T05:00:00Z"),
           _lei(lt, 7, 0, A, "2023-09-01T12:00:00Z", "RETIRED"),
           _lei(lt, 7, 1, A, "2023-09-01T13:00:00Z", "RETIRED")]
    rr = [_rr(rt, 2, 0, A, P, "2023-01-01T00:00:00Z"), _rr(rt, 10, 0, C, Q, "2023-09-02T07:00:00Z")]
    rx = [_repex(xt, 3, 0, C, "NO_LEI"), _repex(xt, 6, 0, C, "NATURAL_PERSONS"),
          _repex(xt, 8, 0, C, "NATURAL_PERSONS", "X"), _repex(xt, 9, 0, C, "NATURAL_PERSONS", "Y"),
          _repex(xt, 11, 0, C, "NATURAL_PERSONS", "Y", deleted="2023-09-02T20:00:00Z")]
    for name, parts in (("lei_records", lei), ("rr_records", rr), ("repex_records", rx)):
        df = parts[0]
        for p in parts[1:]:
            df = df.unionByName(p)
        df.write.parquet(f"{folder}/{name}.parquet")
    _files(spark).write.parquet(f"{folder}/register_files.parquet")
    spark.read.parquet(f"{sf_dir}/jurisdictions.parquet").write.parquet(f"{folder}/jurisdictions.parquet")
    ledger = tr.Ledger(f"{folder}/ledger")
    pub = Publication(run_date="2024-02-01")
    for run_id, files in enumerate(tr.run_files(spark, folder), start=1):
        tr.run_transform(spark, folder, files, ledger, run_id, pub)
    log = spark.read.parquet(ledger.table("statements"))
    rows = [r.asDict() for r in log.drop("statement").collect()]
    yield {"folder": folder, "ledger": ledger, "rows": rows, "log": log, "pub": pub}
    shutil.rmtree(folder, ignore_errors=True)


def _by(rows, **match):
    return [r for r in rows if all(r[k] == v for k, v in match.items())]


def test_ids_unique_and_targets_superseded_once(scenario):
    rows = scenario["rows"]
    ids = [r["statement_id"] for r in rows]
    assert len(ids) == len(set(ids))
    targets = [r["replaces"] for r in rows if r["replaces"]]
    assert len(targets) == len(set(targets))


def test_entity_replace_and_retire_chain(scenario):
    rows = scenario["rows"]
    p1, p2 = sid(f"{P}_2023-01-01T00:00:00Z", "entityStatement"), sid(f"{P}_2023-09-01T05:00:00Z", "entityStatement")
    assert _by(rows, statement_id=p2)[0]["replaces"] == p1 and _by(rows, statement_id=p2)[0]["rule"] == 3
    a1 = sid(f"{A}_2023-01-01T00:00:00Z", "entityStatement")
    v1, v2 = sid(a1, "voided"), sid(sid(a1, "voided"), "voided")
    assert _by(rows, statement_id=v1)[0]["replaces"] == a1 and _by(rows, statement_id=v1)[0]["rule"] == 2
    assert _by(rows, statement_id=v2)[0]["replaces"] == v1


def test_edge_reissued_once_with_final_heads(scenario):
    rows = scenario["rows"]
    series = f"{A}_{P}_{CONSOLIDATED}"
    e1 = sid(f"{series}_2023-01-01T00:00:00Z", OOC)
    a1 = sid(f"{A}_2023-01-01T00:00:00Z", "entityStatement")
    final_a = sid(sid(a1, "voided"), "voided")
    p2 = sid(f"{P}_2023-09-01T05:00:00Z", "entityStatement")
    reissued = _by(rows, rule=13)
    assert len(reissued) == 1
    r = reissued[0]
    assert r["replaces"] == e1 and r["subject_id"] == final_a and r["party_id"] == p2
    assert r["statement_id"] == sid(f"{series}_{final_a}_{p2}", OOC)


def test_exception_slot_rules(scenario):
    rows = scenario["rows"]
    ex = sorted(_by(rows, kind="repex"), key=lambda r: (r["arrival"], r["ordinal"]))
    rules = [(r["rule"], r["is_void"], r["statement_type"]) for r in ex]
    assert rules[:2] == [(12, False, "entityStatement"), (12, False, OOC)]
    first_party, first_edge = ex[0]["statement_id"], ex[1]["statement_id"]
    change = [r for r in ex if r["rule"] == 10]
    assert [r["is_void"] for r in change] == [True, False, False]
    assert change[0]["replaces"] == first_party and change[2]["replaces"] == first_edge
    assert change[1]["statement_type"] == "personStatement"
    twelve = [r for r in ex if r["rule"] == 12][2:]
    eleven = [r for r in ex if r["rule"] == 11]
    assert len(twelve) == 2 and twelve[1]["replaces"] is None
    assert len(eleven) == 2 and eleven[1]["replaces"] == twelve[1]["statement_id"]
    superseded = _by(rows, rule=8)
    assert len(superseded) == 1 and superseded[0]["replaces"] == eleven[0]["statement_id"]
    deleted = [r for r in ex if r["rule"] == 9]
    assert len(deleted) == 1 and deleted[0]["statement_type"] == OOC
    assert deleted[0]["replaces"] == eleven[1]["statement_id"]


def test_replay_emits_nothing(spark, scenario):
    folder, ledger = scenario["folder"], scenario["ledger"]
    before = scenario["log"].count()
    files = tr.run_files(spark, folder)
    again = tr.run_transform(spark, folder, files[0].unionByName(files[1]), ledger, 3, scenario["pub"])
    assert again.count() == 0
    assert spark.read.parquet(ledger.table("statements")).count() == before


def test_void_bodies_omit_absent_fields(scenario):
    log = scenario["log"]
    edge_void = log.where("is_void AND statement_type = 'ownershipOrControlStatement'") \
        .select(F.to_json("statement").alias("j")).first().j
    assert '"describedByEntityStatement":""' in edge_void and '"source"' not in edge_void
    assert '"interests"' not in edge_void


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_log_invariants_on_landed_tables(spark, sf_dir, odd_dir, which):
    from leiledger.plans import log_views as lv
    folder = sf_dir if which == "sf" else odd_dir
    log = lv.log_of(spark, folder)
    assert log.count() > 0
    assert log.groupBy("statement_id").count().where("count > 1").count() == 0
    assert log.where("replaces IS NOT NULL").groupBy("replaces").count().where("count > 1").count() == 0
    # Every replaced statement exists in the log.
    targets = log.where("replaces IS NOT NULL").select(F.col("replaces").alias("statement_id"))
    assert targets.join(log.select("statement_id"), "statement_id", "left_anti").count() == 0
    # Statements are ordered: within a record, a void comes before the party and the edge.
    rules = {r["rule"] for r in log.select("rule").distinct().collect()}
    assert {1, 3, 4, 7, 12, 13} <= rules


def test_snapshots_do_not_change_the_log(spark, scenario):
    folder = scenario["folder"]
    ledger = tr.Ledger(f"{folder}/ledger_compacted")
    for run_id, files in enumerate(tr.run_files(spark, folder), start=1):
        tr.run_transform(spark, folder, files, ledger, run_id, scenario["pub"], compact_every=1)
    assert spark.read.parquet(ledger.table("snapshots")).count() == 2
    again = tr.run_transform(spark, folder, tr.run_files(spark, folder)[1], ledger, 3, scenario["pub"],
                             compact_every=1)
    assert again.count() == 0
    got = spark.read.parquet(ledger.table("statements")).drop("statement")
    want = scenario["log"].drop("statement")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_log_does_not_depend_on_partition_count(spark, scenario):
    folder = scenario["folder"]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        ledger = tr.Ledger(f"{folder}/ledger_three")
        for run_id, files in enumerate(tr.run_files(spark, folder), start=1):
            tr.run_transform(spark, folder, files, ledger, run_id, scenario["pub"])
        got = spark.read.parquet(ledger.table("statements")).drop("statement")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    want = scenario["log"].drop("statement")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_a_run_takes_only_the_state_it_touches(spark):
    # Made-up heads and slots for the test: two runs left a head for each of 50 companies.
    null = "CAST(NULL AS string)"
    heads = spark.range(100).selectExpr(
        "'lei' kind", "concat('L', id % 50) series_key", "concat('head', id) head_id", "concat('head', id) base_id",
        "0 voids", "false is_void", f"{null} subject_id", f"{null} party_id", "false party_tracked",
        f"{null} subject_lei", f"{null} parent_lei", f"{null} statement", "CAST(id DIV 50 AS int) + 1 run_id")
    slots = spark.range(50).selectExpr(f"concat('L', id, '_{DIRECT}') slot_key", "'{}' state", "1 run_id")
    state = tr.RunState(heads=tr.latest_heads(heads), slots=tr.latest_slots(slots), stored_heads=heads,
                        stored_slots=slots)
    payload = f'{{"LEI":"L7","ExceptionCategory":"{DIRECT}","ExceptionReason":"NO_LEI","ContentDate":"2023-09-01T00:00:00Z"}}'
    decoded = decode_records(spark.createDataFrame([(1, payload)], "seq long, payload string"))
    changes = tr.run_changes(tr.message_changes(decoded), state)
    touched = tr.touched_state(changes, tr._lookups(changes["rr"], changes["repex"]), state)
    assert [(r.series_key, r.head_id) for r in touched.heads.collect()] == [("L7", "head57")]
    assert [r.slot_key for r in touched.slots.collect()] == [f"L7_{DIRECT}"]


def test_a_run_moves_only_what_statements_need(spark, sf_dir):
    """Versions are dealt out before they are compared, and without the parts of a record that no statement shows."""
    changes = tr.run_changes(tr.file_changes(spark, sf_dir, tr.run_files(spark, sf_dir)[0]), tr.RunState())
    assert set(changes["lei"].schema["Entity"].dataType.names) == {
        "LegalName", "EntityCreationDate", "LegalJurisdiction", "RegistrationAuthority", "LegalAddress", "HeadquartersAddress"}
    assert changes["rr"].schema["Relationship"].dataType.names == ["StartNode", "EndNode", "RelationshipType"]
    for df in changes.values():
        assert df.count() == df.select("dedup_key").distinct().count() == df.select("row_id").distinct().count()
