"""The regular refresh: read every published file not loaded yet and publish the statements that change.

A refresh first makes sure that the files at hand cover the time since the last load;
if some publication is missing it stops with a list before anything is written.  It then
commits one run of the transform over the new files, writes the run's statements as JSON
lines, adds the files to the load ledger and the run to the run log, in that order, so a
refresh that fails halfway is done again from the same files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leiledger.functions.mapping import Publication
from leiledger.plans import transform as tr
from leiledger.session import new_output_dir
from leiledger.sinks.json_lines import write_json_lines
from leiledger.sources import coverage
from leiledger.sources.tables import publications, read_table


def uncovered_times(files: DataFrame, loaded: DataFrame) -> DataFrame:
    """(feed, published_at): 8-hourly times since each feed's last load that no file covers.

    ``files`` is the catalogue, ``loaded`` has the ``file_path`` of each file already read.
    """
    newest = files.groupBy("feed").agg(F.max("published_at").alias("newest"))
    since = files.join(loaded, "file_path", "left_semi").groupBy("feed").agg(F.max("published_at").alias("since"))
    return coverage.uncovered(files, since.join(newest, "feed"))


def refresh(spark: SparkSession, data_dir: str, ledger: tr.Ledger, run_id: int, loaded: DataFrame,
            pub: Publication = Publication()) -> DataFrame:
    """Run ``run_id`` over all files whose path is not in ``loaded``; returns the statements it wrote."""
    started = dt.datetime.now(dt.timezone.utc)
    files = publications(spark, data_dir)
    missing = uncovered_times(files, loaded).orderBy("feed", "published_at").collect()
    if missing:
        raise LookupError("no file covers " + ", ".join(f"{r.feed} {r.published_at}" for r in missing))
    new = files.join(loaded, "file_path", "left_anti")
    statements = tr.run_transform(spark, data_dir, new, ledger, run_id, pub)
    write_json_lines(statements, f"{ledger.table('published')}/run_id={run_id}")
    new.select("file_path", F.current_timestamp().alias("loaded_at")) \
        .write.mode("overwrite").parquet(f"{ledger.table('loaded_files')}/run_id={run_id}")
    spark.createDataFrame([(run_id, "refresh", started, dt.datetime.now(dt.timezone.utc))],
                          "run_id long, stage_name string, started_at timestamp, ended_at timestamp") \
        .write.mode("append").parquet(ledger.table("run_log"))
    return statements


def register_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements of a refresh on top of the files in the load ledger, re-issued edges included."""
    loaded = read_table(spark, data_dir, "file_ledger").select("file_path").distinct()
    ledger = tr.Ledger(new_output_dir(spark, "register_refresh"))
    files = publications(spark, data_dir).join(loaded, "file_path", "left_semi")
    tr.run_transform(spark, data_dir, files, ledger, 1, Publication())
    statements = refresh(spark, data_dir, ledger, 2, loaded)
    keys = tr.recorded(spark, ledger, "records").where("run_id = 2").select(
        F.col("feed").alias("kind"), F.col("dedup_key").alias("record_key"), "version_key")
    return statements.join(keys, ["kind", "record_key"], "left").select(
        "statement_id", "statement_type", F.col("replaces").alias("replaces_id"),
        F.col("rule").cast("string").alias("rule"), "version_key")
