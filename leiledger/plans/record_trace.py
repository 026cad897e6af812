"""What became of every delivered record: rejected, a repeat, without effect, or written."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leiledger.plans.ingest import keyed_records
from leiledger.plans.log_views import log_of
from leiledger.schemas import FEEDS


def delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys and place of every landed record; ``turn`` orders them as the two runs of the log take them."""
    run = F.when(F.col("file_kind") == "full", 1).otherwise(2)
    return reduce(DataFrame.unionByName, [keyed_records(spark, data_dir, feed).select(
        "feed", "file_id", "position", F.struct(run.alias("run"), "arrival").alias("turn"),
        F.when(F.col("quarantine_rule").isNull(), F.col("dedup_key")).alias("dedup_key")) for feed in FEEDS])


def trace(records: DataFrame, log: DataFrame) -> DataFrame:
    """One row per record: its outcome, the statements it led to, and its first copy.

    Edges re-issued at the end of a run belong to no record.  First copies and
    statements are counted per key before they meet the records.
    """
    key = ["feed", "dedup_key"]
    first = records.where(F.col("dedup_key").isNotNull()).groupBy(*key).agg(F.min("turn").alias("first"))
    made = log.where(F.col("phase") == 0).groupBy(F.col("kind").alias("feed"), F.col("record_key").alias("dedup_key")) \
        .agg(F.count(F.lit(1)).cast("int").alias("made"))
    found = records.join(first.join(made, key, "left"), key, "left")
    outcome = (F.when(F.col("dedup_key").isNull(), "rejected").when(F.col("turn") != F.col("first"), "repeated")
               .when(F.col("made").isNotNull(), "written").otherwise("no_effect"))
    return found.withColumn("outcome", outcome).select(
        "feed", "file_id", "position", "outcome",
        F.when(F.col("outcome") == "written", F.col("made")).otherwise(0).alias("statements"),
        F.col("first.arrival.file_id").alias("first_file_id"), F.col("first.arrival.position").alias("first_position"))


def record_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered record of the three feeds with what the statement log made of it."""
    return trace(delivered(spark, data_dir), log_of(spark, data_dir))
