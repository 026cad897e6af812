"""Keep each record version once: keys, first arrivals and anti-joins against the store.

First copies are chosen with ``groupBy(key).agg(min_by(row, arrival))`` rather
than a window: the aggregate combines map-side, so a key repeated in many
files (or a hot key holding a large share of rows) collapses before the
shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leiledger.functions.ids import dedup_key, deleted_at_for, version_key_for


def with_keys(df: DataFrame, feed: str) -> DataFrame:
    """Add ``version_key``, ``deleted_at`` and ``dedup_key`` to records of ``feed``.

    An empty Extension (no Deletion) counts as no deletion.
    """
    return (df.withColumn("version_key", version_key_for(feed))
              .withColumn("deleted_at", deleted_at_for(feed))
              .withColumn("dedup_key", dedup_key(F.col("version_key"), F.col("deleted_at"))))


def first_copies(df: DataFrame, key_cols: list[str], order_col: str = "arrival") -> DataFrame:
    """One row per key: the whole row of its earliest ``order_col``."""
    others = [c for c in df.columns if c not in key_cols]
    first = F.min_by(F.struct(*[F.col(c) for c in others]), F.col(order_col)).alias("_first")
    return df.groupBy(*key_cols).agg(first).select(*key_cols, "_first.*")


def first_arrival_keys(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """One row per key with the file_id and position of its first arrival."""
    return (df.groupBy(*key_cols).agg(F.min("arrival").alias("first"))
              .select(*key_cols, F.col("first.file_id").alias("file_id"),
                      F.col("first.position").alias("position"), F.col("first").alias("arrival")))


def not_stored(batch: DataFrame, stored_keys: DataFrame, key_cols: list[str]) -> DataFrame:
    """Rows of ``batch`` whose key is absent from ``stored_keys`` (left anti-join)."""
    return batch.join(stored_keys.select(*key_cols), key_cols, "left_anti")
