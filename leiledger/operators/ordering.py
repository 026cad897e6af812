"""Distributed global ranking and output order.

A global rank needs a total order over all rows.  Instead of one window over
the whole table (one task), rows are range-partitioned on the order columns,
numbered inside each partition, and offset by the row counts of the earlier
partitions.  Only the per-partition counts (one row per partition) are
gathered into a small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leiledger.session import written_once


def global_rank(df: DataFrame, order_cols: list[str], name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add a 1-based rank in ascending ``order_cols`` order (ties broken arbitrarily).

    The rows are shuffled once, by range, and sorted within their partitions.  They are written
    to the shared folder with their place before the partitions are counted, so the counts and
    the numbering read the very same partitions (a second evaluation could place boundary rows
    differently) and an executor loss recomputes nothing.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The ID holds the number of the partition above 33 bits with the place of the row in it.
    placed = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols) \
        .withColumn("_place", F.monotonically_increasing_id())
    local = written_once(placed, "ranked_rows").withColumn("_pid", F.shiftright("_place", 33))
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(
            Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    # One row per partition: bounded by the partition count, so it is broadcast.
    ranked = local.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
    rank = F.col("_offset") + F.col("_place") - F.shiftleft("_pid", 33) + 1
    return ranked.withColumn(name, rank.cast("long")).drop("_pid", "_place", "_offset")
