"""The transform against a plain sequential model of the entity and relationship rules.

Random sequences of entity and relationship versions (made up for the test,
built from one valid landed record of each feed) run through two committed
runs; the statements, their replaced IDs and rules must equal what a
one-record-at-a-time model of the rules produces.
"""

from __future__ import annotations

import datetime as dt
import random
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from leiledger.functions.mapping import Publication
from leiledger.plans import transform as tr
from leiledger.plans.slots import sid
from leiledger.schemas import OOC

from .test_transform import _lei, _template

REL_TYPE = "IS_FUND-MANAGED_BY"
T0 = dt.datetime(2023, 9, 1, tzinfo=dt.timezone.utc)
VOID_EDGE = "voided_" + OOC


def _rr(t, fid, pos, start, end, updated, status, deleted):
    ext_type = t.schema["Extension"].dataType
    ext = F.struct(F.struct(F.lit(deleted).alias("DeletedAt")).alias("Deletion")) if deleted else F.lit(None)
    return (t.withColumn("file_id", F.lit(fid).cast("long")).withColumn("position", F.lit(pos).cast("long"))
            .withColumn("Relationship", F.col("Relationship")
                        .withField("StartNode.NodeID", F.lit(start)).withField("EndNode.NodeID", F.lit(end))
                        .withField("RelationshipType", F.lit(REL_TYPE)))
            .withColumn("Registration", F.col("Registration").withField("LastUpdateDate", F.lit(updated))
                        .withField("RegistrationStatus", F.lit(status)))
            .withColumn("Extension", ext.cast(ext_type)))


def _events(seed: int):
    rnd = random.Random(seed)
    leis = [f"L{i:019d}" for i in range(4)]
    files, events, clock = [], [], 0
    for fid in range(1, 13):
        feed = "lei" if fid % 2 else "rr"
        kind = "full" if fid <= 2 else "IntraDay"
        hours = 0 if fid <= 2 else 8 * ((fid - 1) // 2)
        files.append((fid, feed, kind, hours))
        for pos in range(rnd.randint(1, 5)):
            clock += 1
            stamp = f"2023-08-{1 + clock // 24:02d}T{clock % 24:02d}:00:00Z"
            if events and rnd.random() < 0.15:
                old = rnd.choice([e for e in events])
                if old[0] == feed:
                    events.append((feed, fid, pos, *old[3:]))
                    continue
            if feed == "lei":
                status = rnd.choice(["ISSUED", "ISSUED", "LAPSED", "RETIRED"])
                events.append(("lei", fid, pos, rnd.choice(leis), stamp, status))
            else:
                start, end = rnd.sample(leis, 2)
                status = rnd.choice(["PUBLISHED", "PUBLISHED", "PENDING", "RETIRED"])
                deleted = stamp if rnd.random() < 0.2 else None
                events.append(("rr", fid, pos, start, end, stamp, status, deleted))
    return files, events


def model(files, events):
    """One record at a time: entity and relationship chains, then the end-of-run re-issue."""
    when = {fid: (hours, 0 if feed == "lei" else 1, 0 if kind == "full" else 1) for fid, feed, kind, hours in files}
    out, heads, edges, seen = [], {}, {}, set()
    for run in (1, 2):
        batch = [e for e in events if (when[e[1]][2] == 0) == (run == 1)]
        batch.sort(key=lambda e: (when[e[1]], e[1], e[2]))
        olds, finals = set(), {}
        for e in batch:
            if e[0] == "lei":
                _, _, _, lei, stamp, status = e
                key = f"{lei}_{stamp}"
                if ("lei", key) in seen:
                    continue
                seen.add(("lei", key))
                head = heads.get(lei)
                if head is None:
                    new, rule = sid(key, "entityStatement"), 1
                elif status == "RETIRED":
                    new, rule = sid(head, "voided"), 2
                else:
                    new, rule = sid(key, "entityStatement"), 3
                out.append((new, head, rule))
                if head is not None:
                    olds.add(head)
                heads[lei], finals[lei] = new, new
            else:
                _, _, _, start, end, stamp, status, deleted = e
                series = f"{start}_{end}_{REL_TYPE}"
                key = f"{series}_{stamp}"
                dedup = f"{key}_{deleted}" if deleted else key
                if ("rr", dedup) in seen:
                    continue
                seen.add(("rr", dedup))
                subject = heads.get(start, sid(start, "entityStatement"))
                party = heads.get(end, sid(end, "entityStatement"))
                head = edges.get(series)
                if head is None or (not deleted and status != "RETIRED"):
                    new = sid(key, OOC)
                    out.append((new, head and head[0], 4 if head is None else 7))
                    edges[series] = (new, subject, party, status == "PUBLISHED", False)
                else:
                    new = sid(head[0], VOID_EDGE)
                    out.append((new, head[0], 5 if deleted else 6))
                    edges[series] = (new, "", "", False, True)
        moved = {old: finals[lei] for lei in finals for old in olds if old in _chain_of(out, finals[lei])}
        for series, (eid, subject, party, tracked, void) in sorted(edges.items()):
            if void:
                continue
            ns = moved.get(subject, subject)
            np_ = moved.get(party, party) if tracked else party
            if (ns, np_) != (subject, party):
                new = sid(f"{series}_{ns}_{np_}", OOC)
                out.append((new, eid, 13))
                edges[series] = (new, ns, np_, True, False)
    return sorted(out, key=repr)


def _chain_of(out, final):
    """Every ID that led to ``final`` through replacements and voids."""
    back = {new: old for new, old, _ in out if old}
    ids, cur = set(), final
    while cur in back:
        cur = back[cur]
        ids.add(cur)
    return ids


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_transform_matches_sequential_model(spark, sf_dir, seed):
    files, events = _events(seed)
    folder = tempfile.mkdtemp(prefix="model-")
    try:
        lt = _template(spark, sf_dir, "lei_records", "lei")
        rt = _template(spark, sf_dir, "rr_records", "rr")
        lei_parts = [_lei(lt, e[1], e[2], e[3], e[4], e[5]) for e in events if e[0] == "lei"]
        rr_parts = [_rr(rt, e[1], e[2], *e[3:]) for e in events if e[0] == "rr"]
        for name, parts, template in (("lei_records", lei_parts, lt), ("rr_records", rr_parts, rt)):
            df = template.limit(0)
            for p in parts:
                df = df.unionByName(p)
            df.write.parquet(f"{folder}/{name}.parquet")
        spark.read.parquet(f"{sf_dir}/repex_records.parquet").limit(0).write.parquet(f"{folder}/repex_records.parquet")
        rows = []
        for fid, feed, kind, hours in files:
            t = T0 + dt.timedelta(hours=hours)
            rows.append((fid, feed, kind, t, t, f"landing/{fid}.xml", "2023-09-01T00:00:00Z", feed, 1))
        spark.createDataFrame(rows, "file_id long, feed string, file_kind string, published_at timestamp, "
                                    "landed_at timestamp, file_path string, content_date string, "
                                    "file_content string, record_count long").write.parquet(f"{folder}/register_files.parquet")
        spark.read.parquet(f"{sf_dir}/jurisdictions.parquet").write.parquet(f"{folder}/jurisdictions.parquet")
        ledger = tr.Ledger(f"{folder}/ledger")
        for run_id, run in enumerate(tr.run_files(spark, folder), start=1):
            tr.run_transform(spark, folder, run, ledger, run_id, Publication())
        log = spark.read.parquet(ledger.table("statements"))
        got = sorted(((r.statement_id, r.replaces, r.rule) for r in log.collect()), key=repr)
        assert got == model(files, events)
    finally:
        shutil.rmtree(folder, ignore_errors=True)


def test_long_series_equals_sequential_chain(spark):
    """A long series, many voids in a row and stored heads, against one pass in order."""
    rnd = random.Random(7)
    rows, want = [], {}
    for series, prior, size in (("S1", None, 3_000), ("S2", (sid(sid("b0", "voided"), "voided"), "b0", 2), 40), ("S3", None, 40)):
        head = prior and prior[0]
        for i in range(size):
            ends = rnd.random() < 0.4 or 1_000 <= i < 1_040
            arrival = (dt.datetime(2023, 9, 1) + dt.timedelta(minutes=i), 0, 0, 0, i)
            own = f"{series}-{i}"
            rows.append((series, arrival, ends, own, *(prior or (None, None, None))))
            after = sid(head, "voided") if ends and head else own
            want[series, i] = (bool(ends and head), head, after, i == size - 1)
            head = after
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "s string, arrival struct<published_at:timestamp,feed_rank:int,"
                                     "kind_rank:int,file_id:bigint,position:bigint>, ends boolean, own string, "
                                     "p_head string, p_base string, p_voids int")
    got = tr._chain(df, "s", F.col("ends"), F.col("own"), "voided").select(
        "s", "arrival.position", "is_void", "head_before", "head_after", "is_last").collect()
    assert {(r.s, r.position): tuple(r)[2:] for r in got} == want and len(got) == len(want)
