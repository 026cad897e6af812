"""Landed register tables: records joined to their publication, in arrival order.

Arrival order is ascending (file published_at, feed rank lei<rr<repex,
file_kind rank full<IntraDay<LastDay<LastWeek<LastMonth, file_id, position).
It is carried as one orderable struct column ``arrival`` so that windows,
``min_by`` and comparisons all use the same total order.  It is stable across
runs because it depends only on the record's own file, never on a global rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leiledger.schemas import FEED_RANK, FILE_KIND_RANK

RECORD_TABLES = {"lei": "lei_records", "rr": "rr_records", "repex": "repex_records"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table, read as Parquet from ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def rank_of(col: Column, ranks: dict[str, int]) -> Column:
    out = F.lit(None).cast("int")
    for key, value in ranks.items():
        out = F.when(col == key, F.lit(value)).otherwise(out)
    return out


def publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """The file catalogue with feed and kind ranks (one row per published file)."""
    files = read_table(spark, data_dir, "register_files")
    return files.select(
        "file_id", "feed", "file_kind", "published_at", "landed_at", "file_path", "content_date",
        "file_content", "record_count",
        rank_of(F.col("feed"), FEED_RANK).alias("feed_rank"),
        rank_of(F.col("file_kind"), FILE_KIND_RANK).alias("kind_rank"),
    )


def arrival_struct(published_at="published_at", feed_rank="feed_rank", kind_rank="kind_rank",
                   file_id="file_id", position="position") -> Column:
    return F.struct(F.col(published_at).alias("published_at"), F.col(feed_rank).alias("feed_rank"),
                    F.col(kind_rank).alias("kind_rank"), F.col(file_id).alias("file_id"),
                    F.col(position).alias("position"))


def feed_records(spark: SparkSession, data_dir: str, feed: str,
                 files: DataFrame | None = None) -> DataFrame:
    """Records of one feed with their file's publication columns and ``arrival``.

    ``files`` restricts the read to some publications (a snapshot, deltas, a
    catch-up); by default every published file counts.  Records whose file is
    not in the catalogue belong to no publication and are left out.  Exceptions
    get ``ContentDate`` from their file's header (left join semantics are in
    :func:`attach_content_date`).  The catalogue has one row per published
    file, so the planner broadcasts it on size; the record side is never
    shuffled for this join.
    """
    recs = read_table(spark, data_dir, RECORD_TABLES[feed])
    if files is not None:
        # Parts of the table that hold none of these files are left out by their smallest and largest file_id.
        ends = files.agg(F.min("file_id").alias("low"), F.max("file_id").alias("high"))
        recs = recs.where(F.col("file_id").between(ends.select("low").scalar(), ends.select("high").scalar()))
    cat = publications(spark, data_dir) if files is None else files
    cat = cat.select("file_id", "file_kind", "published_at", "content_date", "feed_rank",
                     "kind_rank")
    joined = recs.join(cat, "file_id", "inner")
    if feed == "repex":
        joined = joined.withColumn("ContentDate", F.col("content_date"))
    return (joined.drop("content_date")
            .withColumn("feed", F.lit(feed))
            .withColumn("arrival", arrival_struct()))


def attach_content_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each exception record with its file's ContentDate text, null when no file matches."""
    recs = read_table(spark, data_dir, "repex_records").select("file_id", "position")
    files = read_table(spark, data_dir, "register_files").select("file_id", "content_date")
    return recs.join(files, "file_id", "left").select("file_id", "position", "content_date")
