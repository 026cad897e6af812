"""Operational reports over the landed feeds: rejections, delta overlap, per-file ingest counts, runs.

All are grouped aggregates whose partial aggregation runs map-side, so each
shuffles at most one row per group and map task.  Copies of a key inside one
file are collapsed before the only join, which then works on one row per
(key, file) rather than per record.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leiledger.functions import ids
from leiledger.operators.validate import quarantine_rule
from leiledger.plans.sql_parts import ARRIVALS, rule_sql
from leiledger.schemas import FEEDS
from leiledger.session import is_written, new_output_dir
from leiledger.sources.tables import RECORD_TABLES, feed_records, read_table


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _with_content_date(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """All rows of a record table; exceptions get their file's ContentDate (null without a file)."""
    recs = read_table(spark, data_dir, RECORD_TABLES[feed])
    if feed != "repex":
        return recs
    files = read_table(spark, data_dir, "register_files").select(
        "file_id", F.col("content_date").alias("ContentDate"))
    return recs.join(files, "file_id", "left")


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows rejected by validation, per feed and first failing rule."""
    parts = [_with_content_date(spark, data_dir, feed)
             .select(F.lit(feed).alias("feed"), quarantine_rule(feed).alias("rule"))
             for feed in FEEDS]
    return _union(parts).where(F.col("rule").isNotNull()) \
        .groupBy("feed", "rule").agg(F.count(F.lit(1)).alias("rows"))


QUARANTINE_REPORT_SQL = f"""
SELECT feed, rule, count(*) AS rows FROM (
  SELECT 'lei' AS feed, {rule_sql('lei')} AS rule FROM lei_records
  UNION ALL SELECT 'rr', {rule_sql('rr')} FROM rr_records
  UNION ALL SELECT 'repex', {rule_sql('repex')}
  FROM (SELECT r.*, f.content_date AS ContentDate
        FROM repex_records r LEFT JOIN register_files f USING (file_id)))
WHERE rule IS NOT NULL GROUP BY feed, rule
"""


def _keyed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = []
    for feed in FEEDS:
        recs = feed_records(spark, data_dir, feed)
        parts.append(recs.select(
            F.lit(feed).alias("feed"), "file_id", "position", "file_kind",
            F.struct("published_at", "kind_rank", "file_id").alias("file_order"),
            ids.dedup_key(ids.version_key_for(feed), ids.deleted_at_for(feed)).alias("dedup_key"),
            quarantine_rule(feed).alias("rule")))
    return _union(parts)


def delta_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per feed and file kind, and how many repeat a version published in an earlier file."""
    rows = _keyed_rows(spark, data_dir)
    per_file = rows.groupBy("feed", "file_kind", "file_order", "dedup_key") \
        .agg(F.count(F.lit(1)).alias("n"))
    first = per_file.where(F.col("dedup_key").isNotNull()).groupBy("feed", "dedup_key") \
        .agg(F.min("file_order").alias("first_file"))
    joined = per_file.join(first, ["feed", "dedup_key"], "left")
    repeated = F.when(F.col("first_file").isNotNull() & (F.col("file_order") > F.col("first_file")),
                      F.col("n")).otherwise(F.lit(0))
    return joined.groupBy("feed", "file_kind").agg(
        F.sum("n").cast("long").alias("rows"), F.sum(repeated).cast("long").alias("repeated"))


DELTA_OVERLAP_REPORT_SQL = f"""
WITH {ARRIVALS},
r AS (SELECT *, min(CASE WHEN dedup_key IS NOT NULL THEN (published_at, kind_rank, file_id) END)
                  OVER (PARTITION BY feed, dedup_key) AS first_file
      FROM arrivals)
SELECT feed, file_kind, count(*) AS rows,
       count(*) FILTER (WHERE dedup_key IS NOT NULL AND (published_at, kind_rank, file_id) > first_file)
         AS repeated
FROM r GROUP BY feed, file_kind
"""


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: record rows seen, rows that first bring a valid version, rows quarantined."""
    rows = _keyed_rows(spark, data_dir)
    valid = rows.where(F.col("rule").isNull() & F.col("dedup_key").isNotNull())
    firsts = valid.groupBy("feed", "dedup_key").agg(
        F.min(F.struct("file_order", "position")).alias("first")) \
        .select(F.col("first.file_order.file_id").alias("file_id"),
                F.col("first.position").alias("position"))
    new_per_file = firsts.groupBy("file_id").agg(F.count(F.lit(1)).alias("new"))
    seen = rows.groupBy("file_id", "feed").agg(
        F.count(F.lit(1)).alias("seen"),
        F.count(F.when(F.col("rule").isNotNull(), 1)).alias("quarantined"))
    return seen.join(new_per_file, "file_id", "left").select(
        "file_id", "feed", "seen", F.coalesce("new", F.lit(0)).cast("long").alias("new"),
        F.col("quarantined").cast("long").alias("quarantined"))


INGEST_COUNTS_SQL = f"""
WITH {ARRIVALS},
firsts AS (
  SELECT file_id, position FROM (
    SELECT *, row_number() OVER (PARTITION BY feed, dedup_key
                                 ORDER BY published_at, feed_rank, kind_rank, file_id, position) AS rn
    FROM arrivals WHERE rule IS NULL AND dedup_key IS NOT NULL) WHERE rn = 1),
n AS (SELECT file_id, count(*) AS new FROM firsts GROUP BY file_id)
SELECT a.file_id, a.feed, count(*) AS seen, coalesce(any_value(n.new), 0) AS new,
       count(*) FILTER (WHERE a.rule IS NOT NULL) AS quarantined
FROM arrivals a LEFT JOIN n USING (file_id) GROUP BY a.file_id, a.feed
"""


def log_finished(spark: SparkSession, runs: DataFrame, run_log: str) -> DataFrame:
    """Append to the run log the finished runs of ``runs`` that it lacks; returns the whole log."""
    done = runs.where(F.col("ended_at").isNotNull()).select("run_id", "stage_name", "started_at", "ended_at")
    if is_written(spark, run_log):
        known = spark.read.parquet(run_log).select(F.col("run_id").alias("_run"), F.col("stage_name").alias("_stage"))
        done = done.join(known, (F.col("run_id") == F.col("_run")) & F.col("stage_name").eqNullSafe(F.col("_stage")),
                         "left_anti")
    done.write.mode("append").parquet(run_log)
    return spark.read.parquet(run_log)


def last_run(spark: SparkSession, data_dir: str, run_log: str | None = None) -> DataFrame:
    """The finished run with the greatest end time per stage, and over all stages (null stage).

    Finished runs are first appended to the run log, by default a new one, which
    is then read.  Ties on the end time go to the greater run_id.
    """
    done = log_finished(spark, read_table(spark, data_dir, "stage_runs"), run_log or new_output_dir(spark, "run_log"))
    best = F.max_by(F.struct("run_id", "started_at", "ended_at"), F.struct("ended_at", "run_id"))
    return done.rollup("stage_name").agg(best.alias("r")) \
        .select("stage_name", "r.run_id", "r.started_at", "r.ended_at")


LAST_RUN_SQL = """
SELECT stage_name, run_id, started_at, ended_at FROM (
  SELECT *, row_number() OVER (PARTITION BY stage_name ORDER BY ended_at DESC, run_id DESC) AS k
  FROM stage_runs WHERE ended_at IS NOT NULL) WHERE k = 1
UNION ALL
SELECT * FROM (
  SELECT NULL AS stage_name, run_id, started_at, ended_at FROM stage_runs WHERE ended_at IS NOT NULL
  ORDER BY ended_at DESC, run_id DESC LIMIT 1)
"""
