"""Ingest jobs: validate landed records, keep each version once, store and publish the new ones.

A run reads a set of publications, quarantines invalid rows with their rule,
keeps the first arrival of each (feed, version key, DeletedAt), drops the
versions already stored, then writes the new versions to the per-feed stored
tables, publishes them as JSON lines and appends the run to the run log.  All
writes go to a fresh folder below the session's shared folder, and the result
is read back from what was written, so a retried run never sees half a run.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from leiledger.operators.dedup import first_arrival_keys, first_copies, not_stored, with_keys
from leiledger.operators.validate import with_rule
from leiledger.plans.sql_parts import ARRIVALS, FIRSTS
from leiledger.schemas import FEEDS
from leiledger.session import new_output_dir
from leiledger.sources.tables import feed_records, publications, read_table

RESULT_COLUMNS = ["feed", "version_key", "file_id", "position"]


@dataclass
class IngestRun:
    """Where one ingest run wrote its tables."""

    root: str

    def stored(self, feed: str) -> str:
        return f"{self.root}/stored/{feed}"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def published(self) -> str:
        return f"{self.root}/published"

    @property
    def run_log(self) -> str:
        return f"{self.root}/run_log"

    @property
    def counts(self) -> str:
        return f"{self.root}/counts"


def keyed_records(spark: SparkSession, data_dir: str, feed: str,
                  files: DataFrame | None = None) -> DataFrame:
    """Records of ``feed`` in ``files`` with keys and their first failing validation rule."""
    return with_keys(with_rule(feed_records(spark, data_dir, feed, files), feed), feed)


def new_versions(keyed: DataFrame, stored: DataFrame | None) -> DataFrame:
    """First copy of each valid dedup key that is not stored yet."""
    valid = keyed.where(F.col("quarantine_rule").isNull() & F.col("dedup_key").isNotNull())
    firsts = first_copies(valid.drop("quarantine_rule"), ["feed", "dedup_key"])
    if stored is not None:
        firsts = not_stored(firsts, stored, ["feed", "dedup_key"])
    return firsts


def run_ingest(spark: SparkSession, data_dir: str, files: DataFrame,
               stored: dict[str, DataFrame] | None = None, stage: str = "ingest",
               run: IngestRun | None = None) -> tuple[DataFrame, IngestRun]:
    """Ingest every record of ``files``; returns the new versions and the run's folders."""
    run = run or IngestRun(new_output_dir(spark, "ingest"))
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    counts = []
    for feed in FEEDS:
        keyed = keyed_records(spark, data_dir, feed, files.where(F.col("feed") == feed))
        # Counts are observed while the writes run, with no extra pass over the records.
        seen = Observation(f"seen_{feed}")
        new = Observation(f"new_{feed}")
        (keyed.observe(seen, F.count(F.lit(1)).alias("seen"),
                       F.count_if(F.col("quarantine_rule").isNotNull()).alias("quarantined"))
              .where(F.col("quarantine_rule").isNotNull())
              .select("feed", "file_id", "position", F.col("quarantine_rule").alias("rule"))
              .write.mode("append").parquet(run.quarantine))
        fresh = new_versions(keyed, None if stored is None else stored.get(feed))
        fresh.observe(new, F.count(F.lit(1)).alias("new")).write.mode("overwrite").parquet(run.stored(feed))
        counts.append((feed, seen.get["seen"], seen.get["quarantined"], new.get["new"]))
    results = []
    for feed in FEEDS:
        written = spark.read.parquet(run.stored(feed))
        record_cols = [c for c in written.columns if c not in (
            "feed", "arrival", "version_key", "deleted_at", "dedup_key", "file_kind",
            "published_at", "feed_rank", "kind_rank")]
        written.select(*record_cols).write.mode("append").json(f"{run.published}/feed={feed}")
        results.append(written.select(*RESULT_COLUMNS))
    ended = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    run_id = int(started.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    spark.createDataFrame([(run_id, stage, started, ended)],
                          "run_id long, stage_name string, started_at timestamp, ended_at timestamp") \
        .write.mode("append").parquet(run.run_log)
    spark.createDataFrame(counts, "feed string, seen long, quarantined long, new long") \
        .write.mode("append").parquet(run.counts)
    out = results[0].unionByName(results[1]).unionByName(results[2])
    return out, run


def stored_tables(spark: SparkSession, runs: list[IngestRun]) -> dict[str, DataFrame]:
    """The stored-record tables of earlier runs, per feed."""
    out: dict[str, DataFrame] = {}
    for feed in FEEDS:
        parts = [spark.read.parquet(r.stored(feed)).select("feed", "dedup_key", "version_key")
                 for r in runs]
        df = parts[0]
        for p in parts[1:]:
            df = df.unionByName(p)
        out[feed] = df
    return out


def full_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return publications(spark, data_dir).where(F.col("file_kind") == "full")


def full_load_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the full publication of all three feeds into an empty store."""
    out, _ = run_ingest(spark, data_dir, full_files(spark, data_dir))
    return out


FULL_LOAD_INGEST_SQL = f"""
WITH {ARRIVALS}, full_rows AS (SELECT * FROM arrivals WHERE file_kind = 'full'),
{FIRSTS.format(src='full_rows')}
SELECT feed, version_key, file_id, position FROM firsts
"""


def last_finished(spark: SparkSession, data_dir: str, stage: str = "ingest"):
    """Scalar subquery: the greatest end time of a finished run of ``stage``."""
    runs = read_table(spark, data_dir, "stage_runs")
    return runs.where((F.col("stage_name") == stage) & F.col("ended_at").isNotNull()) \
        .select(F.max("ended_at")).scalar()


def delta_catchup_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """After a full load, ingest every IntraDay delta published since the last ingest run."""
    _, first_run = run_ingest(spark, data_dir, full_files(spark, data_dir))
    deltas = publications(spark, data_dir).where(
        (F.col("file_kind") == "IntraDay") & (F.col("published_at") > last_finished(spark, data_dir)))
    out, _ = run_ingest(spark, data_dir, deltas, stored_tables(spark, [first_run]))
    return out


DELTA_CATCHUP_INGEST_SQL = f"""
WITH {ARRIVALS},
full_rows AS (SELECT * FROM arrivals WHERE file_kind = 'full'),
{FIRSTS.format(src='full_rows')},
last_ingest AS (SELECT max(ended_at) AS t FROM stage_runs
                WHERE stage_name = 'ingest' AND ended_at IS NOT NULL),
delta_rows AS (SELECT * FROM arrivals WHERE file_kind = 'IntraDay'
               AND published_at > (SELECT t FROM last_ingest)),
delta_firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY feed, dedup_key
                                 ORDER BY published_at, feed_rank, kind_rank, file_id, position) AS rn
    FROM delta_rows WHERE rule IS NULL AND dedup_key IS NOT NULL) WHERE rn = 1)
SELECT feed, version_key, file_id, position FROM delta_firsts d
WHERE NOT EXISTS (SELECT 1 FROM firsts s WHERE s.feed = d.feed AND s.dedup_key = d.dedup_key)
"""


def new_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of the non-full files not stored by the full load, at their first arrival.

    The stored side is the valid records of the full files; the batch is the
    records of every other file.  A null key identifies nothing and is skipped.
    """
    files = publications(spark, data_dir)
    parts = []
    for feed in FEEDS:
        recs = keyed_records(spark, data_dir, feed)
        stored = recs.where((F.col("file_kind") == "full") & F.col("quarantine_rule").isNull()) \
            .select("feed", "dedup_key")
        batch = recs.where((F.col("file_kind") != "full") & F.col("dedup_key").isNotNull())
        firsts = first_arrival_keys(batch, ["feed", "dedup_key"])
        parts.append(not_stored(firsts, stored, ["feed", "dedup_key"])
                     .select("feed", "dedup_key", "file_id", "position"))
    del files
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


NEW_RECORDS_SQL = f"""
WITH {ARRIVALS},
stored AS (SELECT feed, dedup_key FROM arrivals WHERE file_kind = 'full' AND rule IS NULL),
batch AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY feed, dedup_key
                                 ORDER BY published_at, feed_rank, kind_rank, file_id, position) AS rn
    FROM arrivals WHERE file_kind <> 'full' AND dedup_key IS NOT NULL) WHERE rn = 1)
SELECT feed, dedup_key, file_id, position FROM batch b
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.feed = b.feed AND s.dedup_key = b.dedup_key)
"""


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward entity versions of later files whose key is new; the first write of a key wins.

    The store starts as the entity records of the full file; forwarded rows are
    appended to it in a fresh folder, and the result is read back from there.
    """
    recs = feed_records(spark, data_dir, "lei").withColumn("version_key", F.concat(
        F.col("LEI"), F.lit("_"), F.col("Registration.LastUpdateDate")))
    stored = recs.where(F.col("file_kind") == "full").select("version_key")
    changes = recs.where((F.col("file_kind") != "full") & F.col("version_key").isNotNull())
    forwarded = not_stored(first_arrival_keys(changes, ["version_key"]), stored, ["version_key"])
    root = new_output_dir(spark, "insert_if_absent")
    stored.where(F.col("version_key").isNotNull()).write.parquet(f"{root}/store")
    forwarded.select("version_key", "file_id", "position").write.mode("append").parquet(f"{root}/forwarded")
    spark.read.parquet(f"{root}/forwarded").select("version_key").write.mode("append").parquet(f"{root}/store")
    return spark.read.parquet(f"{root}/forwarded")


INSERT_IF_ABSENT_SQL = f"""
WITH {ARRIVALS},
changes AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY version_key
                                 ORDER BY published_at, feed_rank, kind_rank, file_id, position) AS rn
    FROM arrivals WHERE feed = 'lei' AND file_kind <> 'full' AND version_key IS NOT NULL) WHERE rn = 1)
SELECT version_key, file_id, position FROM changes c
WHERE NOT EXISTS (SELECT 1 FROM arrivals s WHERE s.feed = 'lei' AND s.file_kind = 'full'
                  AND s.version_key = c.version_key)
"""
