"""Lookups of stored versions by natural key.

Keys arrive as a DataFrame (or a short list), and the lookup is a left
semi-join: with a small key set Spark broadcasts it, with a large one it
shuffles both sides on the key; either way no record leaves the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leiledger.functions import ids
from leiledger.operators.dedup import first_copies
from leiledger.sources.tables import feed_records, read_table


def entity_versions_of(spark: SparkSession, data_dir: str, leis: DataFrame | list[str]) -> DataFrame:
    """All distinct versions of the given LEIs, each with the fields of its first copy."""
    if isinstance(leis, list):
        leis = spark.createDataFrame([(x,) for x in leis], "lei string")
    keys = leis.select(F.col(leis.columns[0]).alias("LEI")).distinct()
    recs = feed_records(spark, data_dir, "lei").join(keys, "LEI", "left_semi")
    recs = recs.select("LEI", "arrival", ids.entity_version_key().alias("version_key"),
                       F.col("Registration.LastUpdateDate").alias("last_update"),
                       F.col("Registration.RegistrationStatus").alias("status"))
    firsts = first_copies(recs.where(F.col("version_key").isNotNull()), ["version_key"])
    return firsts.select(F.col("LEI").alias("lei"), "last_update", "status")


def parent_leis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every LEI named as a parent in a relationship record."""
    return read_table(spark, data_dir, "rr_records") \
        .select(F.col("Relationship.EndNode.NodeID").alias("lei")).where("lei IS NOT NULL").distinct()


def lookup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored versions of every entity that some relationship names as its parent."""
    return entity_versions_of(spark, data_dir, parent_leis(spark, data_dir))


LOOKUP_BY_KEY_SQL = """
WITH keys AS (SELECT DISTINCT Relationship.EndNode.NodeID AS lei FROM rr_records
              WHERE Relationship.EndNode.NodeID IS NOT NULL),
v AS (
  SELECT r.LEI AS lei, r.Registration.LastUpdateDate AS last_update,
         r.Registration.RegistrationStatus AS status,
         row_number() OVER (PARTITION BY r.LEI || '_' || r.Registration.LastUpdateDate
           ORDER BY f.published_at,
                    CASE f.file_kind WHEN 'full' THEN 0 WHEN 'IntraDay' THEN 1 WHEN 'LastDay' THEN 2
                         WHEN 'LastWeek' THEN 3 ELSE 4 END, r.file_id, r.position) AS k
  FROM lei_records r JOIN register_files f USING (file_id)
  WHERE r.LEI IN (SELECT lei FROM keys) AND r.Registration.LastUpdateDate IS NOT NULL)
SELECT lei, last_update, status FROM v WHERE k = 1
"""
