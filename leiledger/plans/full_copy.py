"""The register's full copy, kept up to date from the deltas instead of a new full publication.

What a record does to the copy depends on when it arrived, not on its own time stamp.
A company's last record stays, also a RETIRED one.  A relationship's last record stays
unless it is a deletion.  Of a company's exceptions in one category the last one stays,
unless a deletion with the same reason arrived after it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leiledger.functions import ids
from leiledger.operators.dedup import first_copies
from leiledger.plans.change_views import BASE_SQL, pruned
from leiledger.plans.ingest import keyed_records
from leiledger.plans.sql_parts import ORDER
from leiledger.plans.transform import rejected
from leiledger.schemas import FEEDS
from leiledger.session import new_output_dir
from leiledger.sources.tables import RECORD_TABLES, read_table

#: The fields that make up each feed's record key.
KEY_FIELDS = {"lei": ["LEI"],
              "rr": ["Relationship.StartNode.NodeID", "Relationship.EndNode.NodeID", "Relationship.RelationshipType"],
              "repex": ["LEI", "ExceptionCategory", "ExceptionReason"]}


def _record_key(feed: str) -> Column:
    return {"lei": F.col("LEI"), "rr": ids.relationship_series_key(), "repex": ids.exception_slot()}[feed]


def standing(versions: DataFrame, feed: str) -> DataFrame:
    """The version that is in the register, per ``record_key``; keys that have left it give no row.

    ``versions`` has ``record_key, version_key, file_id, position, arrival, deleted`` and,
    for exceptions, ``reason``.  Both steps are aggregates that combine before the shuffle,
    so a company with very many versions is no burden for one task.
    """
    row = F.struct("arrival", "deleted", "version_key", "file_id", "position")
    if feed != "repex":
        last = versions.groupBy("record_key").agg(F.max(row).alias("last"))
        return last.where(~F.col("last.deleted")).select("record_key", "last.version_key", "last.file_id", "last.position")
    reasons = versions.groupBy("record_key", "reason").agg(
        F.max(F.when(~F.col("deleted"), row)).alias("last"), F.max(F.when(F.col("deleted"), F.col("arrival"))).alias("gone"))
    slots = reasons.where(F.col("last").isNotNull()).groupBy("record_key").agg(F.max(F.struct("last", "gone")).alias("s"))
    return slots.where(F.col("s.gone").isNull() | (F.col("s.gone") < F.col("s.last.arrival"))).select(
        "record_key", "s.last.version_key", "s.last.file_id", "s.last.position")


def rebuild_full_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the register as it stands after the last file, one table per feed; returns its index.

    Keys alone decide which records stay; whole records are read once more for those.
    Rejected records are written to ``quarantine`` with the rule that they break.
    """
    root = new_output_dir(spark, "full_copy")
    keyed = {feed: keyed_records(spark, data_dir, feed) for feed in FEEDS}
    rejected(keyed).write.parquet(f"{root}/quarantine")
    for feed, records in keyed.items():
        valid = records.where(F.col("quarantine_rule").isNull() & F.col("dedup_key").isNotNull())
        narrow = valid.select("dedup_key", "version_key", "arrival", "file_id", "position",
                              F.col("deleted_at").isNotNull().alias("deleted"), *pruned(KEY_FIELDS[feed]))
        versions = first_copies(narrow, ["dedup_key"]).withColumn("record_key", _record_key(feed))
        if feed == "repex":
            versions = versions.withColumnRenamed("ExceptionReason", "reason")
        place = ["file_id", "position"]
        whole = read_table(spark, data_dir, RECORD_TABLES[feed]).join(standing(versions, feed), place)
        whole.dropDuplicates(place).write.parquet(f"{root}/records/{feed}")
    return reduce(DataFrame.unionByName, [
        spark.read.parquet(f"{root}/records/{feed}").select(
            F.lit(feed).alias("feed"), "record_key", "version_key", "file_id", "position") for feed in FEEDS])


REBUILD_FULL_COPY_SQL = f"""{BASE_SQL},
v AS (SELECT *, CASE feed WHEN 'repex' THEN lei || '_' || category ELSE series_key END AS record_key,
             row_number() OVER (ORDER BY {ORDER}) AS n
      FROM firsts),
live AS (SELECT * FROM v WHERE feed <> 'repex' OR deleted_at IS NULL
         QUALIFY row_number() OVER (PARTITION BY feed, record_key ORDER BY n DESC) = 1)
SELECT feed, record_key, version_key, file_id, position FROM live
WHERE deleted_at IS NULL AND NOT EXISTS (
  SELECT 1 FROM v WHERE live.feed = 'repex' AND v.feed = 'repex' AND v.record_key = live.record_key
    AND v.reason = live.reason AND v.deleted_at IS NOT NULL AND v.n > live.n)
"""
