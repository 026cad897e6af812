"""From raw documents to a training mix, stage by stage.

Every stage takes the documents that the one before it kept and writes its own:

1. language: documents whose language cannot be told are dropped; if no document
   names its language, only those without a letter are;
2. near duplicates: one document of each group of near copies stays;
3. repeats: long strings that occur more than once are cut out of the texts, and
   documents of which nothing remains are dropped;
4. decontamination: documents that hold a benchmark passage are dropped;
5. mixing: each document appears as often as its source's target weight asks for,
   numbered by ``copy``.

A document is told from others by its doc_id and text together, so null and
repeated IDs do no harm.  An empty table gives an empty result at every stage.
Documents need the columns doc_id, text, lang and source.  Any further ones stay as
they are, whatever their names, but for two: n_chars follows the text, and the last
stage writes its own ``copy``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leiledger.llm import decontamination, language, mixing, repeats, simhash
from leiledger.session import new_output_dir

KEY = "_key"
OTHERS = "_others"


def _packed(docs: DataFrame, *needed: str) -> DataFrame:
    """The text, the columns that a stage needs, a key, and all columns but the text in one struct that no name can clash with."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    return docs.select("text", *needed, F.xxhash64("doc_id", "text").alias(KEY), others.alias(OTHERS))


def _unpacked(packed: DataFrame, columns: list[str], *more: Column, **changed: Column) -> DataFrame:
    """The documents' own ``columns`` again, some of them ``changed``."""
    return packed.select(*[changed.get(c, F.col("text") if c == "text" else F.col(OTHERS)[c]).alias(c) for c in columns], *more)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language the model can tell, or all that hold a letter if there is nothing to learn from."""
    model = language.learn(docs.where(F.col("lang").isNotNull()).select("doc_id", "text", "lang"))
    if not model.langs:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(_packed(docs), model, ("text", OTHERS))
    return _unpacked(found.where(F.col("lang_pred") != language.UNDETERMINED), docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    packed = _packed(docs)
    groups = simhash.simhash_components(packed.select(F.col(KEY).alias("doc_id"), "text"))
    stay = groups.select(F.col("component_id").alias(KEY)).distinct()
    return _unpacked(packed.join(stay, KEY, "left_semi").dropDuplicates([KEY]), docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the long strings that occur more than once."""
    left = repeats.remove_repeats(_packed(docs, "doc_id").drop(KEY))
    # A cut inside a character leaves bytes that are no text.
    text = F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "\ufffd", "")
    cut = F.size("removed") > 0
    left = left.withColumn("text", F.when(cut, text).otherwise(F.col("text"))).where(~cut | (F.trim("text") != ""))
    size = {"n_chars": F.when(cut, F.length("text").cast("long")).otherwise(F.col(OTHERS)["n_chars"])} \
        if "n_chars" in docs.columns else {}
    return _unpacked(left, docs.columns, **size)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    packed = _packed(docs)
    leaks = decontamination.contaminated_passages(
        packed.select(F.col(KEY).alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    clean = packed.join(leaks.select(F.col("doc_id").alias(KEY)).distinct(), KEY, "left_anti")
    return _unpacked(clean, docs.columns)


def training_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix itself: each document as often as its source's target asks for."""
    sized = _packed(docs, "doc_id", "source").withColumn("size", mixing.word_count(F.col("text"))) \
        .withColumn("place", mixing.place("doc_id", "text"))
    copies = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")
    return _unpacked(mixing.mix_sources(sized).where("copies > 0"), [c for c in docs.columns if c != "copy"], copies)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("repeats", without_repeats),
    ("decontamination", without_benchmarks),
    ("mixing", training_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of the documents in ``sf_dir``; each stage's documents are written to the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = new_output_dir(spark, f"corpus/{name.replace(' ', '_')}")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
