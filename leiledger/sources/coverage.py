"""Which published files cover a stretch of time, and the fewest that close a gap.

The register publishes every eight hours.  An IntraDay file covers its own time; a
daily, weekly or monthly one also the day, week or calendar month before it.  A gap
is closed greedily: of the files that cover the oldest time still open, the one
published last reaches furthest, so no smaller choice covers as much.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leiledger.sources.tables import publications

STEP = "INTERVAL 8 HOURS"
STEP_SECONDS = 8 * 3600
PERIODS = {"LastDay": "INTERVAL 1 DAY", "LastWeek": "INTERVAL 7 DAYS", "LastMonth": "INTERVAL 1 MONTH"}
LONGEST = "INTERVAL 31 DAYS"


def open_times(gaps: DataFrame) -> DataFrame:
    """(feed, step, published_at): every eighth hour after ``since`` up to ``newest`` of ``gaps`` (feed, since, newest)."""
    first = F.col("since") + F.expr(STEP)
    return gaps.where(first <= F.col("newest")).select("feed", F.posexplode(F.sequence(first, "newest", F.expr(STEP)))) \
        .select("feed", (F.col("pos") + 1).alias("step"), F.col("col").alias("published_at"))


def covering_files(files: DataFrame, gaps: DataFrame) -> DataFrame:
    """Per open time that some file covers: the file published last (ties: shortest kind, lowest file_id).

    ``files`` has feed, file_kind, kind_rank, published_at and file_id.  A file meets the times it
    covers by counting steps back from its own, so the catalogue is never joined with all times.
    """
    kind = F.col("file_kind")
    ends = F.coalesce(*[F.when(kind == k, F.col("time") + F.expr(p)) for k, p in PERIODS.items()])
    earliest = F.when(kind == "IntraDay", F.col("published_at")).otherwise(F.col("published_at") - F.expr(LONGEST))

    def steps(to: Column | str) -> Column:
        return (F.unix_micros(to) - F.unix_micros("since")) / (STEP_SECONDS * 1_000_000)

    deltas = files.where(kind.isin("IntraDay", *PERIODS)).join(gaps, "feed") \
        .withColumn("low", F.greatest(F.ceil(steps(earliest)), F.lit(1))).withColumn("high", F.floor(steps(F.col("published_at"))))
    reached = deltas.where("low <= high").withColumn("step", F.explode(F.sequence("low", "high"))) \
        .withColumn("time", F.timestamp_micros(F.unix_micros("since") + F.col("step") * STEP_SECONDS * 1_000_000))
    covers = F.when(kind == "IntraDay", F.col("time") == F.col("published_at")).otherwise(F.col("published_at") < ends)
    return reached.where(covers).groupBy("feed", F.col("step").cast("int").alias("step")).agg(F.max_by(
        F.struct("file_id", F.col("high").cast("int").alias("upto")),
        F.struct("published_at", -F.col("kind_rank"), -F.col("file_id"))).alias("best")).select("feed", "step", "best.*")


def uncovered(files: DataFrame, gaps: DataFrame) -> DataFrame:
    """(feed, published_at): the open times that no file covers."""
    return open_times(gaps).join(covering_files(files, gaps), ["feed", "step"], "left_anti").select("feed", "published_at")


def closing_files(files: DataFrame, gaps: DataFrame) -> DataFrame:
    """(feed, last_load, file_ids, uncovered): the fewest files that close the gap after every time in ``gaps``.

    Each open time leads to the one after its best file's, so a feed's times form chains that are
    followed from the newest back.  A feed has one row per time, three a day.
    """
    times = open_times(gaps).join(covering_files(files, gaps), ["feed", "step"], "left").groupBy("feed").agg(
        F.sort_array(F.collect_list(F.struct("step", "published_at", "file_id", "upto"))).alias("times"))

    def follow(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for feed, steps in zip(batch["feed"], batch["times"]):
                plans = {len(steps): ([], 0)}
                for at in range(len(steps) - 1, -1, -1):
                    best = steps[at]["file_id"]
                    chosen, missing = plans[at + 1 if best is None else min(steps[at]["upto"], len(steps))]
                    plans[at] = (chosen, missing + 1) if best is None else ([best, *chosen], missing)
                rows = [(feed, at, *plans[at]) for at in range(len(steps))]
                yield pd.DataFrame(rows, columns=["feed", "step", "file_ids", "uncovered"])

    plans = times.mapInPandas(follow, "feed string, step int, file_ids array<long>, uncovered int")
    return plans.join(gaps, "feed").select(
        "feed", F.timestamp_micros(F.unix_micros("since") + F.col("step") * F.lit(STEP_SECONDS * 1_000_000)).alias("last_load"),
        "file_ids", "uncovered")


def catchup_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every time at which loading may have stopped: the fewest published files that close the gap."""
    files = publications(spark, data_dir)
    gaps = files.groupBy("feed").agg(F.min(F.when(F.col("file_kind") == "full", F.col("published_at"))).alias("since"),
                                     F.max("published_at").alias("newest"))
    return closing_files(files, gaps)


CATCHUP_PLAN_SQL = """
WITH RECURSIVE bounds AS (
  SELECT feed, min(published_at) FILTER (WHERE file_kind = 'full') AS since, max(published_at) AS newest
  FROM register_files GROUP BY feed),
times AS (
  SELECT feed, unnest(generate_series(since + INTERVAL 8 HOURS, newest, INTERVAL 8 HOURS)) AS t FROM bounds),
best AS (
  SELECT t.feed, t.t, f.file_id, f.published_at,
         row_number() OVER (PARTITION BY t.feed, t.t ORDER BY f.published_at DESC,
           CASE f.file_kind WHEN 'IntraDay' THEN 1 WHEN 'LastDay' THEN 2 WHEN 'LastWeek' THEN 3 ELSE 4 END, f.file_id) AS k
  FROM times t LEFT JOIN register_files f ON f.feed = t.feed AND f.published_at >= t.t AND (
    (f.file_kind = 'IntraDay' AND f.published_at = t.t) OR
    (f.file_kind = 'LastDay' AND f.published_at < t.t + INTERVAL 1 DAY) OR
    (f.file_kind = 'LastWeek' AND f.published_at < t.t + INTERVAL 7 DAYS) OR
    (f.file_kind = 'LastMonth' AND f.published_at < t.t + INTERVAL 1 MONTH))),
steps AS (
  SELECT b.feed, b.t, b.file_id, (SELECT min(n.t) FROM times n WHERE n.feed = b.feed AND n.t > coalesce(b.published_at, b.t)) AS next
  FROM best b WHERE k = 1),
walk AS (
  SELECT feed, t - INTERVAL 8 HOURS AS last_load, next,
         CASE WHEN file_id IS NULL THEN [] ELSE [file_id] END AS file_ids, CAST(file_id IS NULL AS INTEGER) AS uncovered
  FROM steps
  UNION ALL
  SELECT w.feed, w.last_load, s.next,
         CASE WHEN s.file_id IS NULL THEN w.file_ids ELSE list_append(w.file_ids, s.file_id) END,
         w.uncovered + CAST(s.file_id IS NULL AS INTEGER)
  FROM walk w JOIN steps s ON s.feed = w.feed AND s.t = w.next)
SELECT feed, last_load, file_ids, uncovered FROM walk WHERE next IS NULL
"""
