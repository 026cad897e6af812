"""Mix sources to target weights: hash-threshold histograms choose whole documents without sorting.

Each source gets a share of a word budget by weight, at most a given multiple of
its own size.  A source whose target is r times its size takes every document
floor(r) times and once more those whose hash lies below a threshold.  The
threshold comes from a histogram of words by source and hash bucket; only the
bucket in which the budget runs out is refined, level by level.

Null texts have size 0, null sources form one source of their own, and an empty
table gives an empty result.  Identical rows share one hash, so they are taken
or left together.  A source may hold any share of the rows: documents meet the few
figures of their source without being shuffled, as long as those fit a broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WEIGHTS = (3, 1, 2)
BUDGET = 1.5
MOST_COPIES = 2.0
#: Up to so many sources, their figures (some 50 bytes each) are sent to every task.
BROADCAST_SOURCES = 200_000
HASH_BITS = 48
LEVEL_BITS = 12


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def place(*columns: str) -> Column:
    """A document's fixed place in 0 .. 2^48, from the hash of ``columns``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), *columns), 64 - HASH_BITS)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET,
                   most: float = MOST_COPIES) -> DataFrame:
    """Target words per source from ``sizes`` (source, source_size).

    Sources in code point order (null last) get the weights in turn.  Shares
    above ``most`` times a source's size stop there and the excess goes to the
    others by weight: in order of size per weight, a source is full while the
    common level of the rest lies above it.
    """
    every = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    ranked = (sizes
              .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn).cast("double"))
              .withColumn("cap", F.col("source_size") * F.lit(most))
              .withColumn("room", F.col("cap") / F.col("weight"))
              .withColumn("total", F.sum("source_size").over(every) * F.lit(budget))
              .withColumn("full", F.sum("cap").over(by_room.rowsBetween(Window.unboundedPreceding, -1)))
              .withColumn("open", F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("level", (F.col("total") - F.coalesce("full", F.lit(0.0))) / F.col("open")))
    level = F.min(F.when(F.col("level") < F.col("room"), F.struct("room", "level"))).over(every)["level"]
    target = F.least(F.col("cap"), F.coalesce(level * F.col("weight"), F.col("cap")))
    return ranked.select("source", "source_size", target.alias("target"))


def _small(per_source: DataFrame, sources: int) -> DataFrame:
    return F.broadcast(per_source) if sources <= BROADCAST_SOURCES else per_source


def thresholds(sized: DataFrame, targets: DataFrame, sources: int) -> DataFrame:
    """Per source: full copies of every document and the hash below which one more is taken.

    ``sized`` has source, size and place, and ``targets`` as many rows as ``sources``.  Each level sums the words of the
    buckets inside the last boundary bucket and moves the boundary on; the last
    one takes its bucket in if that comes nearer to the target.
    """
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    state = targets.select(
        "source", F.floor(ratio).alias("copies"), F.lit(0).cast("long").alias("below"),
        (F.col("target") - F.floor(ratio) * F.col("source_size")).alias("missing"))
    for shift in range(HASH_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        inside = F.shiftright("place", shift + LEVEL_BITS) == F.shiftright("below", shift + LEVEL_BITS)
        old = _small(state.withColumnRenamed("source", "of"), sources)
        sums = (sized.join(old, F.col("source").eqNullSafe(F.col("of")) & inside & (F.col("missing") > 0))
                .groupBy("source", F.shiftright("place", shift).alias("bucket"))
                .agg(F.sum("size").alias("words"), F.first("missing").alias("missing")))
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        edge = (sums.withColumn("upto", upto).where(F.col("upto") > F.col("missing"))
                .groupBy("source").agg(F.min(F.struct("bucket", "upto", "words", "missing")).alias("edge")))
        left = F.col("edge.missing") - (F.col("edge.upto") - F.col("edge.words"))
        nearer = F.lit(shift == 0) & (2 * left >= F.col("edge.words"))
        edge = edge.select(F.col("source").alias("at"), left.alias("left"),
                           F.shiftleft(F.col("edge.bucket") + nearer.cast("long"), shift).alias("next"))
        state = (state.join(edge, F.col("source").eqNullSafe(F.col("at")), "left")
                 .select("source", "copies", F.coalesce("next", "below").alias("below"),
                         F.coalesce("left", F.lit(0.0)).alias("missing"))
                 .checkpoint())
    return state.select("source", "copies", "below")


def mix_sources(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET,
                most: float = MOST_COPIES) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` (how often the mix takes it) to each row.

    ``sized`` has source, size and place, and any further columns.
    """
    narrow = sized.select("source", "size", "place").checkpoint()
    targets = source_targets(narrow.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, budget, most).checkpoint()
    sources = targets.count()
    plan = (thresholds(narrow, targets, sources).withColumnRenamed("source", "of")
            .join(targets.withColumnRenamed("source", "_source"), F.col("of").eqNullSafe(F.col("_source"))))
    copies = (F.col("_copies") + (F.col("place") < F.col("_below")).cast("long"))
    plan = plan.select(F.col("of").alias("_of"), F.col("copies").alias("_copies"), F.col("below").alias("_below"),
                       "source_size", "target")
    return (sized.join(_small(plan, sources), F.col("source").eqNullSafe(F.col("_of")))
            .withColumn("copies", copies).drop("_of", "_copies", "_below"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes from each document of the corpus."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                        place("doc_id", "text").alias("place")).checkpoint()
    return mix_sources(sized).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
