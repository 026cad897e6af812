"""Streaming jobs: delivery resumes after stops without losing or repeating messages."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from leiledger.functions.mapping import Publication
from leiledger.plans import transform as tr
from leiledger.streaming import jobs


def _land(spark, rows, folder):
    df = spark.createDataFrame(rows, jobs.MESSAGE_SCHEMA)
    df.coalesce(1).write.parquet(folder)


def test_delivery_resumes_and_drops_redeliveries(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    t = dt.datetime(2023, 9, 1)
    # Made-up messages for the test; seq 3 is redelivered in a later file, seq 5 twice in one file.
    first = [(1, t, "s0", "k", '{"a":1}'), (2, t, "s0", "k", '{"a":2}'), (3, t, "s0", "k", '{"a":3}')]
    second = [(3, t, "s0", "k", '{"a":3}'), (4, t, "s0", "k", "not json"), (5, t, "s0", "k", "{}"),
              (5, t, "s0", "k", "{}")]
    third = [(6, t, "s0", "k", '{"a":6}')]
    landing, out, ckpt = f"{root}/landing", f"{root}/out", f"{root}/ckpt"
    _land(spark, first, f"{landing}/b0")
    jobs.deliver_messages(spark, f"{landing}/*", out, ckpt, max_files_per_trigger=1)
    assert sorted(r.seq for r in spark.read.parquet(out).collect()) == [1, 2, 3]
    _land(spark, second, f"{landing}/b1")
    _land(spark, third, f"{landing}/b2")
    jobs.deliver_messages(spark, f"{landing}/*", out, ckpt, max_files_per_trigger=1)
    jobs.deliver_messages(spark, f"{landing}/*", out, ckpt, max_files_per_trigger=1)
    got = sorted((r.seq, r.payload) for r in spark.read.parquet(out).collect())
    assert got == [(1, '{"a":1}'), (2, '{"a":2}'), (3, '{"a":3}'), (4, "not json"), (5, "{}"), (6, '{"a":6}')]
    assert os.path.isdir(f"{ckpt}/offsets")


def test_messages_without_a_record_are_kept_with_the_reason(spark, sf_dir):
    root = tempfile.mkdtemp(prefix="stream-")
    t = dt.datetime(2023, 9, 1)
    # Made-up messages for the test: one exception, one cut off, one of no record kind.
    record = ('{"LEI":"L7","ExceptionCategory":"DIRECT_ACCOUNTING_CONSOLIDATION_PARENT",'
              '"ExceptionReason":"NATURAL_PERSONS","ContentDate":"2023-09-01T00:00:00Z"}')
    _land(spark, [(1, t, "s", "k", record), (2, t, "s", "k", record[:40]), (3, t, "s", "k", '{"flush":true}')],
          f"{root}/landing/b0")
    ledger = tr.Ledger(f"{root}/ledger")
    jobs.transform_stream(spark, f"{root}/landing/*", sf_dir, ledger, f"{root}/ckpt", Publication())
    kept = spark.read.parquet(ledger.table("undecoded"))
    assert sorted((r.seq, r.reason, r.run_id) for r in kept.collect()) == [(2, "unparsable", 1), (3, "unknown_kind", 1)]
    assert sorted(r.statement_type for r in tr.recorded(spark, ledger).collect()) \
        == ["ownershipOrControlStatement", "personStatement"]


def test_stored_keys_are_read_by_bucket_and_cut_to_the_batch(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    # Made-up keys for the test: three batches; the second one finds some keys in an earlier file.
    schema = "dedup_key string, arrival struct<published_at:timestamp,position:int>"
    for batch, keys in enumerate([range(2, 1000), range(500, 510), range(1000, 1003)]):
        rows = [(f"k{i}", (dt.datetime(2023, 9, 2 if batch != 1 else 1), i)) for i in keys]
        for feed in jobs.FEEDS:
            spark.createDataFrame(rows, schema).write.parquet(f"{root}/stored/batch_id={batch}/feed={feed}")
        if batch == 1:
            jobs.snapshot_keys(spark, root, batch)
    met = spark.createDataFrame([("k505",), ("k7",), ("k1001",), ("new",)], "dedup_key string")
    found = jobs.stored_keys(spark, root, "rr", 3, met)
    assert {r.dedup_key: r.stored_arrival.published_at.day for r in found.collect()} == {"k505": 1, "k7": 2, "k1001": 2}
    read = [f for f in found.inputFiles() if "stored_snapshot" in f]
    scanned = found._jdf.queryExecution().executedPlan().toString()
    assert len(read) > 0 and "PartitionFilters" in scanned and "bucket" in scanned.split("PartitionFilters", 1)[1]
    assert jobs.stored_keys(spark, root, "rr", 3).count() == 1001


def test_ingest_batches_publish_new_versions_once(spark, sf_dir):
    root = tempfile.mkdtemp(prefix="stream-")
    # Made-up exceptions for the test: the second file repeats one of the first and one of its own.
    files = [(i, "repex", "IntraDay", dt.datetime(2023, 9, i), dt.datetime(2023, 9, i), f"f{i}", f"2023-09-0{i}T00:00:00Z", "x", 2)
             for i in (1, 2)]
    leis = [(1, 0, "L1"), (1, 1, "L2"), (2, 0, "L3"), (2, 1, "L3")]
    spark.createDataFrame(files, jobs.CATALOGUE_SCHEMA).write.parquet(f"{root}/in/register_files.parquet")
    spark.createDataFrame([(f, p, lei, "DIRECT_ACCOUNTING_CONSOLIDATION_PARENT", "NATURAL_PERSONS", None, None) for f, p, lei in leis],
                          "file_id long, position long, LEI string, ExceptionCategory string, ExceptionReason string, "
                          "ExceptionReference string, Extension struct<Deletion:struct<DeletedAt:string>>") \
        .write.parquet(f"{root}/in/repex_records.parquet")
    for feed in ("lei", "rr"):
        spark.read.parquet(f"{sf_dir}/{feed}_records.parquet").limit(0) \
            .write.parquet(f"{root}/in/{feed}_records.parquet")
    catalogue = spark.read.schema(jobs.CATALOGUE_SCHEMA).parquet(f"{root}/in/register_files.parquet")
    for batch, wanted in enumerate(([1], [1, 2])):
        jobs.ingest_batch(spark, f"{root}/in", f"{root}/out", catalogue.where(catalogue.file_id.isin(wanted)), batch)
    published = spark.read.json(f"{root}/out/published/feed=repex")
    assert sorted((r.batch_id, r.file_id, r.position, r.LEI) for r in published.collect()) \
        == [(0, 1, 0, "L1"), (0, 1, 1, "L2"), (1, 2, 0, "L3")]
    assert all(name.endswith(".json.gz") for name in published.inputFiles())
