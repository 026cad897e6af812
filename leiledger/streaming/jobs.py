"""Structured Streaming jobs: resumable message delivery, the ingest stream and the transform stream.

Progress lives in each query's checkpoint folder: offsets and commits of the
source, the deduplication state, and for file sinks the sink's own commit
log, so a restart neither skips nor repeats input.  ``foreachBatch`` jobs
make their writes idempotent on the batch ID (each batch overwrites its own
``batch_id=N`` partition and reads only earlier batches), so a batch that is
replayed after a failure rewrites exactly what it wrote before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leiledger.functions.mapping import Publication
from leiledger.operators.dedup import first_copies
from leiledger.plans.ingest import keyed_records
from leiledger.plans import transform as tr
from leiledger.schemas import FEED_RANK, FILE_KIND_RANK, FEEDS
from leiledger.sinks.outputs import fan_out
from leiledger.session import is_written, one_row, written_once
from leiledger.sources.messages import decode_records, undecoded
from leiledger.sources.tables import rank_of

#: Parts by which the snapshot of stored keys is split; a batch reads those that its keys fall into.
KEY_BUCKETS = 256

MESSAGE_SCHEMA = ("seq bigint, arrived_at timestamp, shard_id string, partition_key string, "
                  "payload string")
CATALOGUE_SCHEMA = ("file_id bigint, feed string, file_kind string, published_at timestamp, "
                    "landed_at timestamp, file_path string, content_date string, file_content string, "
                    "record_count bigint")


def deliver_messages(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                     max_files_per_trigger: int | None = None) -> None:
    """Copy every message of ``source_dir`` to ``out_dir`` once, until caught up.

    Redelivered copies (same ``seq``) are dropped by streaming deduplication
    whose state is checkpointed; the file sink commits each batch's files and
    the source offsets together, so a stop at any point resumes where the last
    committed batch ended.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir).dropDuplicates(["seq"]).select("seq", "payload")
    query = (stream.writeStream.format("parquet").option("path", out_dir)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()


def _catalogue_ranks(files: DataFrame) -> DataFrame:
    return files.select("file_id", "feed", "file_kind", "published_at", "content_date",
                        rank_of(F.col("feed"), FEED_RANK).alias("feed_rank"),
                        rank_of(F.col("file_kind"), FILE_KIND_RANK).alias("kind_rank"))


def _latest_marker(spark: SparkSession, path: str, before: int) -> int | None:
    if not is_written(spark, path):
        return None
    marks = spark.read.parquet(path)
    return marks.where(F.col("batch_id") < before).select(F.max("batch_id")).first()[0]


def _bucket() -> Column:
    return F.pmod(F.xxhash64("dedup_key"), F.lit(KEY_BUCKETS)).cast("int").alias("bucket")


def stored_keys(spark: SparkSession, root: str, feed: str, before: int, met: DataFrame | None = None) -> DataFrame | None:
    """Earliest stored arrival per key of ``feed`` over the batches before ``before``.

    Read from the newest snapshot of the keys plus the batches stored after it.  With
    ``met`` (``dedup_key``), only these keys: the snapshot is split by a hash of the key,
    so the buckets that hold none of them are not read, and what is left is cut down to
    them before anything is aggregated or copied.
    """
    if before == 0 or not is_written(spark, f"{root}/stored/batch_id=*/feed=*"):  # the first batch has ID 0
        return None
    snap = _latest_marker(spark, f"{root}/stored_snapshots", before)
    tail = spark.read.parquet(f"{root}/stored").where((F.col("batch_id") < before) & (F.col("feed") == feed))
    if snap is not None:
        tail = tail.where(F.col("batch_id") > snap)
    keys = tail.select("dedup_key", F.col("arrival").alias("stored_arrival"))
    if snap is not None:
        old = spark.read.parquet(f"{root}/stored_snapshot/batch_id={snap}").where(F.col("feed") == feed)
        if met is not None:
            old = old.where(F.col("bucket").isin([r.bucket for r in met.select(_bucket()).distinct().collect()]))
        keys = old.select("dedup_key", "stored_arrival").unionByName(keys)
    if met is not None:
        keys = keys.join(met.select("dedup_key"), "dedup_key", "left_semi")
    return keys.groupBy("dedup_key").agg(F.min("stored_arrival").alias("stored_arrival"))


def snapshot_keys(spark: SparkSession, root: str, batch_id: int) -> None:
    """Write the keys stored up to ``batch_id``, split by feed and bucket; later batches start from them."""
    keys = reduce(DataFrame.unionByName, [
        stored_keys(spark, root, feed, batch_id + 1).withColumn("feed", F.lit(feed)) for feed in FEEDS])
    keys.select("*", _bucket()).repartition("feed", "bucket").write.mode("overwrite").partitionBy("feed", "bucket") \
        .parquet(f"{root}/stored_snapshot/batch_id={batch_id}")
    one_row(spark, batch_id=F.lit(batch_id).cast("long")).write.mode("append").parquet(f"{root}/stored_snapshots")


def ingest_batch(spark: SparkSession, data_dir: str, root: str, files: DataFrame, batch_id: int,
                 compact_every: int = 8) -> None:
    """One micro-batch of the ingest stream: the records of the batch's files.

    Invalid rows go to ``quarantine``; the first copy of each valid version in
    the batch is compared with what earlier batches stored.  Versions never
    seen are stored and published; a version seen before but now found in a
    file earlier in arrival order (a file that landed late) is stored again
    with its earlier location, and not published again.  Every
    ``compact_every`` batches the stored keys are snapshotted.
    """
    files = _catalogue_ranks(files)
    for feed in FEEDS:
        keyed = keyed_records(spark, data_dir, feed, files.where(F.col("feed") == feed))
        keyed.where(F.col("quarantine_rule").isNotNull()) \
            .select("feed", "file_id", "position", F.col("quarantine_rule").alias("rule")) \
            .write.mode("overwrite").parquet(f"{root}/quarantine/feed={feed}/batch_id={batch_id}")
        valid = keyed.where(F.col("quarantine_rule").isNull() & F.col("dedup_key").isNotNull())
        # Dealt out by key before they are compared, so that whole records are sorted once and in small parts.
        valid = valid.drop("quarantine_rule", "file_kind", "published_at", "feed_rank", "kind_rank").repartition("dedup_key")
        firsts = written_once(first_copies(valid, ["feed", "dedup_key"]), "stream_batches")
        stored = stored_keys(spark, root, feed, batch_id, firsts)
        keys = firsts.select("dedup_key", "version_key", "arrival", "file_id", "position")
        if stored is None:
            seen = keys.withColumn("stored_arrival", F.lit(None).cast(firsts.schema["arrival"].dataType))
        else:
            seen = keys.join(stored, "dedup_key", "left")
        seen.where(F.col("stored_arrival").isNull() | (F.col("arrival") < F.col("stored_arrival"))) \
            .select(*keys.columns, F.col("stored_arrival").isNull().alias("is_new")) \
            .write.mode("overwrite").parquet(f"{root}/stored/batch_id={batch_id}/feed={feed}")
        published = firsts
        if stored is not None:
            written = spark.read.parquet(f"{root}/stored/batch_id={batch_id}/feed={feed}")
            published = firsts.join(written.where("is_new").select("dedup_key"), "dedup_key", "left_semi")
        published.drop("feed", "arrival", "version_key", "deleted_at", "dedup_key").write.mode("overwrite") \
            .json(f"{root}/published/feed={feed}/batch_id={batch_id}", compression="gzip")
    if compact_every and (batch_id + 1) % compact_every == 0:
        snapshot_keys(spark, root, batch_id)


def ingest_stream(spark: SparkSession, catalogue_dir: str, data_dir: str, root: str,
                  checkpoint_dir: str, max_files_per_trigger: int | None = None, compact_every: int = 8) -> None:
    """Ingest every file listed in ``catalogue_dir`` as it appears, until caught up."""
    reader = spark.readStream.schema(CATALOGUE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    catalogue = reader.parquet(catalogue_dir)

    def each(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(spark, data_dir, root, batch, batch_id, compact_every)

    query = (catalogue.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stored_versions(spark: SparkSession, root: str) -> DataFrame:
    """The ingest stream's result: each stored version at its earliest known arrival."""
    stored = spark.read.parquet(f"{root}/stored")
    first = stored.groupBy("feed", "dedup_key").agg(
        F.min(F.struct("arrival", "version_key", "file_id", "position")).alias("f"))
    return first.select("feed", F.col("f.version_key").alias("version_key"),
                        F.col("f.file_id").alias("file_id"), F.col("f.position").alias("position"))


def transform_stream(spark: SparkSession, message_dir: str, data_dir: str, ledger: tr.Ledger,
                     checkpoint_dir: str, pub: Publication,
                     max_files_per_trigger: int | None = None, sinks_root: str | None = None) -> None:
    """The transform on the record stream: each micro-batch of messages is one run of the log.

    Messages are decoded and ordered by their producer sequence.  Those that
    are not JSON objects or of no record kind carry nothing to transform; they
    are kept with the reason in the ledger's ``undecoded`` table.  The
    run ID is the batch ID plus one, so a replayed batch rewrites the same run
    and reads only runs committed before it.  With ``sinks_root``, each run's
    statements are also fanned out (stored copy, JSON lines, message rows)
    below ``sinks_root/run_id=N``, overwritten on a replay.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    messages = reader.parquet(message_dir)

    def each(batch: DataFrame, batch_id: int) -> None:
        run_id = batch_id + 1
        messages = written_once(batch.dropDuplicates(["seq"]).select("seq", "payload"), "stream_batches")
        undecoded(messages).write.mode("overwrite").parquet(f"{ledger.table('undecoded')}/run_id={run_id}")
        decoded = decode_records(messages).where(F.col("kind").isNotNull())
        written = tr.commit_run(spark, data_dir, tr.message_changes(decoded), ledger, run_id, pub)
        if sinks_root is not None:
            fan_out(written, f"{sinks_root}/run_id={run_id}")

    query = (messages.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
