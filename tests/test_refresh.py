"""The refresh: gaps between publications, and a second refresh straight after the first."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from leiledger.plans import refresh, transform
from leiledger.session import new_output_dir
from leiledger.sources.tables import publications, read_table


def test_uncovered_times(spark):
    at = lambda hours: dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hours)
    rows = [("lei", "full", "f0", 0), ("lei", "IntraDay", "f1", 8), ("lei", "LastDay", "f2", 40),
            ("lei", "IntraDay", "f3", 56), ("rr", "full", "r0", 0), ("rr", "IntraDay", "r1", 8)]
    files = spark.createDataFrame([(i, a, b, len(b), c, at(h)) for i, (a, b, c, h) in enumerate(rows)],
                                  "file_id long, feed string, file_kind string, kind_rank int, file_path string, published_at timestamp")
    loaded = spark.createDataFrame([("f0",), ("r0",), ("r1",)], "file_path string")
    # The daily file at 40 h covers 24, 32 and 40 h; nothing covers 16 and 48 h.
    got = refresh.uncovered_times(files, loaded).select(F.unix_seconds("published_at").alias("s"), "feed").collect()
    assert sorted((r.feed, r.s) for r in got) == [("lei", int(at(h).timestamp())) for h in (16, 48)]


def test_second_refresh_writes_nothing(spark, sf_dir):
    folder = sf_dir.replace("sf0.01", "sf0.001")
    ledger = transform.Ledger(new_output_dir(spark, "refresh_test"))
    files = publications(spark, folder)
    loaded = read_table(spark, folder, "file_ledger").select("file_path").distinct()
    transform.run_transform(spark, folder, files.join(loaded, "file_path", "left_semi"), ledger, 1,
                            transform.Publication())
    first = refresh.refresh(spark, folder, ledger, 2, loaded)
    assert first.count() > 0
    assert spark.read.text(f"{ledger.table('published')}/run_id=2").count() == first.count()
    added = spark.read.parquet(ledger.table("loaded_files")).select("file_path")
    again = refresh.refresh(spark, folder, ledger, 3, loaded.unionByName(added))
    assert again.count() == 0
    rejected = transform.recorded(spark, ledger, "quarantine")
    keyed = transform.file_changes(spark, folder, files)
    assert rejected.count() == sum(df.where("quarantine_rule IS NOT NULL").count() for df in keyed.values())
