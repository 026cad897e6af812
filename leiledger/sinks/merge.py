"""Keyed merge: upsert and delete rows of a stored table by key, the last action winning.

Plain Parquet has no MERGE, so a merge writes a new table version to a fresh
folder: the last action per key is found with one ``max_by`` aggregate (which
combines map-side, so a key touched many times shuffles one row per task),
base rows whose key was touched are dropped with a left anti-join, and the
surviving upserts are appended.  Readers switch to the new folder only after
the write finished, so a failed merge leaves the old version intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leiledger.session import new_output_dir
from leiledger.sources.tables import feed_records


def last_actions(changes: DataFrame, key_cols: list[str], order_col: str, delete_col: str) -> DataFrame:
    """The last change per key (by ``order_col``), with its ``delete_col`` flag."""
    value_cols = [c for c in changes.columns if c not in key_cols and c != order_col]
    last = F.max_by(F.struct(*value_cols), F.col(order_col)).alias("_last")
    return changes.groupBy(*key_cols).agg(last).select(*key_cols, "_last.*")


def merge_by_key(base: DataFrame | None, changes: DataFrame, key_cols: list[str], order_col: str,
                 delete_col: str, out_path: str) -> DataFrame:
    """Write ``base`` merged with ``changes`` to ``out_path`` and read the new version back."""
    last = last_actions(changes, key_cols, order_col, delete_col)
    upserts = last.where(~F.col(delete_col)).drop(delete_col)
    if base is None:
        merged = upserts
    else:
        kept = base.join(last.select(*key_cols), key_cols, "left_anti")
        merged = kept.unionByName(upserts.select(*base.columns))
    merged.write.parquet(out_path)
    return changes.sparkSession.read.parquet(out_path)


def _exception_actions(records: DataFrame) -> DataFrame:
    return records.select(
        F.col("LEI").alias("lei"), F.col("ExceptionCategory").alias("category"), "arrival",
        F.col("Extension.Deletion.DeletedAt").isNotNull().alias("is_delete"),
        F.col("ExceptionReason").alias("reason"), F.col("ExceptionReference").alias("reference"),
        "file_id")


def keyed_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current exception per (LEI, category) after every exception record, merged in two steps.

    The full publication is merged into an empty table first, then every later
    record into that version; the second version is the result, identical to
    one merge of all actions because later actions always win.
    """
    root = new_output_dir(spark, "keyed_merge")
    actions = _exception_actions(feed_records(spark, data_dir, "repex"))
    keys = ["lei", "category"]
    first = merge_by_key(None, actions.where(F.col("arrival.kind_rank") == 0), keys, "arrival",
                         "is_delete", f"{root}/v1")
    return merge_by_key(first, actions.where(F.col("arrival.kind_rank") != 0), keys, "arrival",
                        "is_delete", f"{root}/v2")


KEYED_MERGE_SQL = """
WITH a AS (
  SELECT r.LEI AS lei, r.ExceptionCategory AS category, r.ExceptionReason AS reason,
         r.ExceptionReference AS reference, r.file_id,
         r.Extension.Deletion.DeletedAt IS NOT NULL AS is_delete,
         row_number() OVER (PARTITION BY r.LEI, r.ExceptionCategory
           ORDER BY f.published_at DESC,
                    CASE f.file_kind WHEN 'full' THEN 0 WHEN 'IntraDay' THEN 1 WHEN 'LastDay' THEN 2
                         WHEN 'LastWeek' THEN 3 ELSE 4 END DESC,
                    r.file_id DESC, r.position DESC) AS k
  FROM repex_records r JOIN register_files f USING (file_id))
SELECT lei, category, reason, reference, file_id FROM a WHERE k = 1 AND NOT is_delete
"""
