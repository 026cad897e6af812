"""Ingest jobs against their SQL statements, and the replay property."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from leiledger.plans import ingest

from .compare import assert_same_rows
from .conftest import duck

CASES = [
    (ingest.full_load_ingest, ingest.FULL_LOAD_INGEST_SQL),
    (ingest.delta_catchup_ingest, ingest.DELTA_CATCHUP_INGEST_SQL),
    (ingest.new_records, ingest.NEW_RECORDS_SQL),
    (ingest.insert_if_absent, ingest.INSERT_IF_ABSENT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_ingest_matches_sql(spark, sf_dir, odd_dir, query, sql, which):
    folder = sf_dir if which == "sf" else odd_dir
    assert_same_rows(query(spark, folder), duck(folder), sql)


def test_replayed_feed_yields_nothing(spark, sf_dir):
    files = ingest.full_files(spark, sf_dir)
    first, run = ingest.run_ingest(spark, sf_dir, files)
    assert first.count() > 0
    again, _ = ingest.run_ingest(spark, sf_dir, files, ingest.stored_tables(spark, [run]))
    assert again.count() == 0
    quarantined = spark.read.parquet(run.quarantine)
    assert quarantined.where(F.col("rule").isNull()).count() == 0
    assert spark.read.json(f"{run.published}/feed=lei").count() == \
        first.where(F.col("feed") == "lei").count()


def test_catchup_names_missing_publications(spark, sf_dir):
    from leiledger.sources import publications as pubs
    wanted = pubs.catchup_files(spark, sf_dir)
    assert pubs.complete_catchup(wanted) is wanted
    with pytest.raises(LookupError, match="lei"):
        pubs.complete_catchup(wanted.withColumn("file_id", F.when(F.col("feed") != "lei", F.col("file_id"))))


def test_ingest_counts_are_observed(spark, sf_dir):
    out, run = ingest.run_ingest(spark, sf_dir, ingest.full_files(spark, sf_dir))
    counts = {r.feed: r for r in spark.read.parquet(run.counts).collect()}
    assert set(counts) == {"lei", "rr", "repex"}
    for feed in counts:
        assert counts[feed].new == out.where(F.col("feed") == feed).count()
        assert counts[feed].seen >= counts[feed].new + counts[feed].quarantined


def test_snapshot_and_delta_selection(spark, sf_dir):
    import datetime as dt

    from leiledger.sources import publications as pubs
    by_date = pubs.snapshot_scan(spark, sf_dir, "rr", dt.date(2023, 9, 1)).count()
    latest = pubs.snapshot_scan(spark, sf_dir, "rr").count()
    assert by_date == latest > 0
    assert pubs.snapshot_scan(spark, sf_dir, "rr", dt.date(2023, 9, 2)).count() == 0
    week = pubs.delta_files(spark, sf_dir, "lei", dt.date(2023, 9, 29), "LastWeek").collect()
    assert [r.published_at.date() for r in week] == [dt.date(2023, 10, 6)]
