"""Reports, merges and lookups against their SQL statements."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from leiledger.plans import lookups, record_views, reports
from leiledger.session import new_output_dir
from leiledger.sinks import merge
from leiledger.sources import publications
from leiledger.sources.tables import read_table

from .compare import assert_same_rows
from .conftest import duck

CASES = [
    (reports.quarantine_report, reports.QUARANTINE_REPORT_SQL),
    (reports.delta_overlap_report, reports.DELTA_OVERLAP_REPORT_SQL),
    (reports.ingest_counts, reports.INGEST_COUNTS_SQL),
    (reports.last_run, reports.LAST_RUN_SQL),
    (merge.keyed_merge, merge.KEYED_MERGE_SQL),
    (lookups.lookup_by_key, lookups.LOOKUP_BY_KEY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_report_matches_sql(spark, sf_dir, odd_dir, query, sql, which):
    folder = sf_dir if which == "sf" else odd_dir
    assert_same_rows(query(spark, folder), duck(folder), sql)


def test_run_log_gains_each_finished_run_once(spark):
    at = lambda hour: dt.datetime(2024, 1, 1, hour)
    shape = "run_id long, stage_name string, started_at timestamp, ended_at timestamp"
    log = new_output_dir(spark, "run_log_test")
    early = spark.createDataFrame([(1, "ingest", at(1), at(2)), (2, "ingest", at(3), None)], shape)
    assert [r.run_id for r in reports.log_finished(spark, early, log).collect()] == [1]
    late = spark.createDataFrame([(1, "ingest", at(1), at(2)), (2, "ingest", at(3), at(4)), (2, None, at(3), at(4))],
                                 shape)
    for _ in range(2):
        got = reports.log_finished(spark, late, log).collect()
        assert sorted((r.run_id, r.stage_name or "") for r in got) == [(1, "ingest"), (2, ""), (2, "ingest")]


def _only_folder_with(spark, monkeypatch, module):
    """Let ``module`` write to a known folder."""
    folder = new_output_dir(spark, "known")
    monkeypatch.setattr(module, "new_output_dir", lambda *_: folder)
    return folder


def test_new_files_are_read_and_then_in_the_ledger(spark, odd_dir, monkeypatch):
    folder = _only_folder_with(spark, monkeypatch, publications)
    listed = publications.new_file_scan(spark, odd_dir)
    assert listed.count() > 0
    ledger = spark.read.parquet(f"{folder}/file_ledger")
    files = read_table(spark, odd_dir, "register_files")
    assert files.where("file_path IS NOT NULL").join(ledger, "file_path", "left_anti").count() == 0
    assert ledger.count() == read_table(spark, odd_dir, "file_ledger").count() + listed.count()
    read = spark.read.parquet(f"{folder}/records/lei_records")
    want = read_table(spark, odd_dir, "lei_records").join(listed, "file_id", "left_semi")
    assert read.count() == want.count()


def test_versions_without_a_date_are_quarantined(spark, odd_dir, tmp_path, monkeypatch):
    folder = _only_folder_with(spark, monkeypatch, record_views)
    stamp = "Registration.LastUpdateDate"
    recs = read_table(spark, odd_dir, "lei_records")
    # Made up for the test: a date that the calendar lacks.
    broken = recs.withColumn("Registration", F.col("Registration").withField(
        "LastUpdateDate", F.when(F.col("position") % 2 == 0, F.lit("2023-02-30T00:00:00Z")).otherwise(F.col(stamp))))
    broken.write.parquet(f"{tmp_path}/lei_records.parquet")
    undated = record_views.statement_dates(spark, str(tmp_path)).where("statement_date IS NULL")
    held = spark.read.parquet(f"{folder}/quarantine")
    assert held.where("found = '2023-02-30T00:00:00Z' AND rule = 'bad_timestamp'").count() > 0
    assert held.select("file_id", "position").exceptAll(undated.select("file_id", "position")).count() == 0
    assert held.count() == undated.count()
