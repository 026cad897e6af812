"""Choosing publications: snapshots, deltas, catch-up sets, unread files and gaps.

The catalogue of published files is small (one row per file), so every choice
is a filter or a small join on it; the record tables are then read through a
semi-join to the chosen files, which Spark runs as a broadcast hash join
without shuffling the records.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leiledger.operators.ordering import global_rank
from leiledger.schemas import DELTA_OFFSET_DAYS
from leiledger.session import new_output_dir
from leiledger.sources import coverage
from leiledger.sources.tables import RECORD_TABLES, publications, read_table


def records_of(spark: SparkSession, data_dir: str, feed: str, files: DataFrame) -> DataFrame:
    """Record rows of ``feed`` that belong to ``files`` (a semi-join on file_id)."""
    recs = read_table(spark, data_dir, RECORD_TABLES[feed])
    return recs.join(files.select("file_id"), "file_id", "left_semi")


def as_instant(at: dt.date | dt.datetime) -> dt.datetime:
    """A publication time: a date means 00:00:00 that day, and a time without offset is UTC."""
    if not isinstance(at, dt.datetime):
        at = dt.datetime(at.year, at.month, at.day)
    return at if at.tzinfo is not None else at.replace(tzinfo=dt.timezone.utc)


def snapshot_files(spark: SparkSession, data_dir: str, feed: str,
                   at: dt.date | dt.datetime | None = None) -> DataFrame:
    """The full file of ``feed`` published at ``at`` (UTC, a date meaning midnight), or the latest full file."""
    full = publications(spark, data_dir).where((F.col("feed") == feed) & (F.col("file_kind") == "full"))
    if at is not None:
        return full.where(F.col("published_at") == F.lit(as_instant(at)))
    latest = full.select(F.max("published_at")).scalar()
    return full.where(F.col("published_at") == latest)


def snapshot_scan(spark: SparkSession, data_dir: str, feed: str = "lei",
                  at: dt.date | dt.datetime | None = None) -> DataFrame:
    """Record rows (file_id, position) of a full publication; not deduplicated or validated."""
    return records_of(spark, data_dir, feed, snapshot_files(spark, data_dir, feed, at)) \
        .select("file_id", "position")


SNAPSHOT_SCAN_SQL = """
SELECT r.file_id, r.position FROM lei_records r
WHERE r.file_id IN (SELECT file_id FROM register_files WHERE feed = 'lei' AND file_kind = 'full'
                    AND published_at = (SELECT max(published_at) FROM register_files
                                        WHERE feed = 'lei' AND file_kind = 'full'))
"""


def delta_files(spark: SparkSession, data_dir: str, feed: str, base: dt.datetime,
                kind: str) -> DataFrame:
    """LastMonth/LastWeek/LastDay published 31/7/1 days after ``base``; or IntraDay after it."""
    files = publications(spark, data_dir).where((F.col("feed") == feed) & (F.col("file_kind") == kind))
    base = as_instant(base)
    if kind == "IntraDay":
        return files.where(F.col("published_at") > F.lit(base))
    when = base + dt.timedelta(days=DELTA_OFFSET_DAYS[kind])
    return files.where(F.col("published_at") == F.lit(when))


DEFAULT_BASE = dt.datetime(2023, 11, 1, tzinfo=dt.timezone.utc)


def delta_scan(spark: SparkSession, data_dir: str, feed: str = "rr",
               base: dt.datetime = DEFAULT_BASE, kind: str = "IntraDay") -> DataFrame:
    """Record rows of the chosen deltas with their 1-based rank in publication order."""
    files = delta_files(spark, data_dir, feed, base, kind).select("file_id", "published_at")
    recs = read_table(spark, data_dir, RECORD_TABLES[feed]).select("file_id", "position") \
        .join(files, "file_id")
    ranked = global_rank(recs, ["published_at", "file_id", "position"], "seq_rank")
    return ranked.select("file_id", "position", "seq_rank")


DELTA_SCAN_SQL = """
SELECT r.file_id, r.position,
       row_number() OVER (ORDER BY f.published_at, r.file_id, r.position) AS seq_rank
FROM rr_records r JOIN register_files f USING (file_id)
WHERE f.feed = 'rr' AND f.file_kind = 'IntraDay' AND f.published_at > TIMESTAMPTZ '2023-11-01 00:00:00+00'
"""


def last_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed, the publication time (epoch seconds) of the newest file in the load ledger."""
    ledger = read_table(spark, data_dir, "file_ledger").select("file_path")
    files = read_table(spark, data_dir, "register_files")
    return files.join(ledger, "file_path", "left_semi").groupBy("feed") \
        .agg(F.max(F.unix_seconds("published_at")).alias("since_s"))


def catchup_files(spark: SparkSession, data_dir: str, since: dt.datetime | None = None) -> DataFrame:
    """The fewest published files that cover the gap since the last load, per feed.

    The last load of a feed is the newest of its files in the load ledger
    (else the end of the last finished ingest run), or ``since`` when given.
    Every eighth hour from then up to the feed's newest publication must be covered
    by a file that exists, however long the gap is (:mod:`leiledger.sources.coverage`).
    A time that no file covers appears with a null ``file_id`` so that the caller
    can refuse to run on an incomplete set.
    """
    files = publications(spark, data_dir)
    gaps = files.groupBy("feed").agg(F.max("published_at").alias("newest"))
    if since is not None:
        gaps = gaps.withColumn("since", F.lit(as_instant(since)))
    else:
        runs = read_table(spark, data_dir, "stage_runs")
        last_run_s = runs.where((F.col("stage_name") == "ingest") & F.col("ended_at").isNotNull()) \
            .select(F.max(F.unix_seconds("ended_at"))).scalar()
        gaps = gaps.join(last_loaded(spark, data_dir), "feed", "left") \
            .withColumn("since", F.timestamp_seconds(F.coalesce(F.col("since_s"), F.lit(last_run_s).cast("long"))))
    gaps = gaps.select("feed", "since", "newest")
    chosen = coverage.closing_files(files, gaps).join(gaps, "feed").where("last_load = since") \
        .select(F.explode("file_ids").alias("file_id"))
    return files.join(chosen, "file_id").select("feed", "file_kind", "published_at", "file_id").unionByName(
        coverage.uncovered(files, gaps).select("feed", F.lit("IntraDay").alias("file_kind"), "published_at",
                                               F.lit(None).cast("long").alias("file_id")))


def complete_catchup(wanted: DataFrame) -> DataFrame:
    """``wanted`` itself if the files cover the whole gap."""
    missing = wanted.where(F.col("file_id").isNull()).orderBy("feed", "published_at").collect()
    if missing:
        raise LookupError("no file covers " + ", ".join(f"{r.feed} {r.file_kind} {r.published_at}" for r in missing))
    return wanted


def catchup_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record rows of the catch-up deltas of all three feeds, with their file's kind and time.

    Fails with the list of publication times that no file covers.
    """
    chosen = complete_catchup(catchup_files(spark, data_dir))
    parts = []
    for feed in RECORD_TABLES:
        recs = read_table(spark, data_dir, RECORD_TABLES[feed]).select("file_id", "position")
        parts.append(recs.join(chosen.where(F.col("feed") == feed), "file_id")
                     .select("feed", "file_kind", "published_at", "file_id", "position"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def new_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published files missing from the load ledger; their records are read, then the files recorded as loaded.

    The listing is written first and read back, so that reading and recording
    see the same files.  Records go to ``records/<table>`` and the ledger with
    its new rows to ``file_ledger``, both in a fresh folder below the shared
    one.  If reading fails, no file counts as loaded.
    """
    files = read_table(spark, data_dir, "register_files")
    ledger = read_table(spark, data_dir, "file_ledger")
    unread = files.join(ledger.select("file_path"), "file_path", "left_anti") \
        .select("file_id", "feed", "file_kind", "file_path", "published_at")
    out = new_output_dir(spark, "file_ledger")
    unread.write.parquet(f"{out}/listed")
    listed = spark.read.parquet(f"{out}/listed")
    for feed, table in RECORD_TABLES.items():
        records_of(spark, data_dir, feed, listed).write.parquet(f"{out}/records/{table}")
    ledger.unionByName(listed.select("file_path", F.current_timestamp().alias("loaded_at"))) \
        .write.parquet(f"{out}/file_ledger")
    return listed


NEW_FILE_SCAN_SQL = """
SELECT file_id, feed, file_kind, file_path, published_at FROM register_files f
WHERE NOT EXISTS (SELECT 1 FROM file_ledger l WHERE l.file_path = f.file_path)
"""


def missing_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected 8-hourly IntraDay publications absent from the catalogue, per feed."""
    files = read_table(spark, data_dir, "register_files")
    bounds = files.groupBy("feed").agg(
        F.min(F.when(F.col("file_kind") == "full", F.col("published_at"))).alias("first_full"),
        F.max(F.when(F.col("file_kind") == "IntraDay", F.col("published_at"))).alias("last_intraday"))
    bounds = bounds.where(F.col("first_full").isNotNull() & F.col("last_intraday").isNotNull()
                          & (F.col("last_intraday") > F.col("first_full")))
    expected = bounds.select("feed", F.explode(F.sequence(
        F.col("first_full") + F.expr("INTERVAL 8 HOURS"), F.col("last_intraday"),
        F.expr("INTERVAL 8 HOURS"))).alias("published_at"))
    present = files.where(F.col("file_kind") == "IntraDay").select("feed", "published_at")
    return expected.join(present, ["feed", "published_at"], "left_anti")


MISSING_PUBLICATIONS_SQL = """
WITH b AS (
  SELECT feed, min(published_at) FILTER (WHERE file_kind = 'full') AS first_full,
         max(published_at) FILTER (WHERE file_kind = 'IntraDay') AS last_intraday
  FROM register_files GROUP BY feed),
e AS (SELECT feed, unnest(generate_series(first_full + INTERVAL 8 HOURS, last_intraday,
                                          INTERVAL 8 HOURS)) AS published_at
      FROM b WHERE last_intraday > first_full)
SELECT feed, published_at FROM e
WHERE NOT EXISTS (SELECT 1 FROM register_files f WHERE f.feed = e.feed
                  AND f.file_kind = 'IntraDay' AND f.published_at = e.published_at)
"""
