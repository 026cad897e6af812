"""How document filters interact: what each one removes in every order they could be applied in.

A document fails some set of the filters, so each part of the corpus (its
language) comes down to at most 32 cells, one per set.  A walk over all subsets
of filters in Gray-code order switches one filter on or off at a time and keeps,
per cell, how many active filters it fails; the documents left change only where
that number leaves or reaches zero.  The 32 totals then answer every step of every
order by subtraction.

Null texts read as empty and null languages as the empty string.  A document
without a doc_id never counts as a later copy.  Rows that share a doc_id are not
copies of each other.  Several labels of one document count as good or toxic if
one of them says so.  An empty table gives an empty result; texts of any length
are read whole.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
SYMBOLS = "[#$%&*|]"
#: One letter per filter, in the order of the bits of a failure mask: too few words, repeated words,
#: capitals, symbols, copy of an earlier document.
FILTERS = "ABCDE"
MEASURES = ("documents", "good", "toxic")


def _mask(*failures: Column) -> Column:
    bits = [F.when(failed, F.lit(1 << i)).otherwise(F.lit(0)) for i, failed in enumerate(failures)]
    return sum(bits[1:], bits[0])


def text_failures(docs: DataFrame) -> DataFrame:
    """(doc_id, part, key, mask): which of the filters on the text alone each document fails, and its text's digest."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = docs.select("doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), text.alias("text"),
                        F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("words"))
    counted = words.select("doc_id", "part", "text", F.size("words").alias("n"),
                           F.size(F.array_distinct("words")).alias("different"))
    return counted.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("key"), _mask(
        F.col("n") < LEAST_WORDS,
        100 * F.col("different").cast("long") < LEAST_DISTINCT_PERCENT * F.col("n").cast("long"),
        100 * F.regexp_count("text", F.lit("[A-Z]")).cast("long") > MOST_CAPITALS_PERCENT * F.length("text").cast("long"),
        F.col("text").rlike(SYMBOLS)).alias("mask"))


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, documents, good, toxic): documents per part and set of failed filters.

    The earliest copy of a text is found by an aggregate that combines before its
    shuffle.  Everything else meets on doc_id, so a text with very many copies
    loads no task.
    """
    failures = text_failures(docs).checkpoint()
    earliest = (failures.groupBy("key").agg(F.min("doc_id").alias("doc_id")).where("doc_id is not null")
                .withColumn("original", F.lit(True)))
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    copied = F.col("doc_id").isNotNull() & F.col("original").isNull()
    return (failures.join(earliest, ["doc_id", "key"], "left").join(marks, "doc_id", "left")
            .withColumn("mask", F.col("mask") + F.when(copied, 1 << FILTERS.index("E")).otherwise(0))
            .groupBy("part", "mask")
            .agg(F.count(F.lit(1)).alias("documents"), *[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in MEASURES[1:]]))


def subset_survivors(cells: np.ndarray) -> np.ndarray:
    """What is left under every subset of filters, from ``cells`` (one row per failure mask, one column per measure)."""
    masks = np.arange(len(cells))
    failing = np.zeros(len(cells), np.int64)
    left = cells.sum(axis=0)
    states = np.zeros_like(cells)
    states[0] = left
    active = 0
    for i in range(1, len(cells)):
        subset = i ^ (i >> 1)
        toggled = subset ^ active
        hit = (masks & toggled) > 0
        if subset & toggled:
            left = left - cells[hit & (failing == 0)].sum(axis=0)
            failing[hit] += 1
        else:
            failing[hit] -= 1
            left = left + cells[hit & (failing == 0)].sum(axis=0)
        states[subset] = left
        active = subset
    return states


def order_steps(states: np.ndarray) -> pd.DataFrame:
    """Every step of every order of the filters, from the totals of :func:`subset_survivors`."""
    n, every, documents = len(FILTERS), len(states) - 1, states[:, 0]
    orders_before = [math.factorial(k) * math.factorial(n - 1 - k) for k in range(n)]
    shapley = [sum(orders_before[s.bit_count()] * int(documents[s] - documents[s | 1 << f])
                   for s in range(len(states)) if not s >> f & 1) for f in range(n)]
    rows = []
    for order in permutations(range(n)):
        before = 0
        for step, f in enumerate(order, 1):
            after = before | 1 << f
            removed, good, toxic = (states[before] - states[after]).tolist()
            failed = int(documents[0] - documents[1 << f])
            rows.append(("".join(FILTERS[i] for i in order), step, int(documents[after]), removed, failed - removed,
                         int(documents[every ^ 1 << f] - documents[every]), good, toxic, shapley[f]))
            before = after
    return pd.DataFrame(rows, columns=["filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                                       "good_lost", "toxic_lost", "shapley"])


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, with what the step removes and what it would remove anyway.

    ``docs`` has doc_id, text and lang; ``labels`` has doc_id, quality and toxic.
    ``redundant`` counts documents that fail the step's filter but went earlier,
    ``unique_fails`` those that fail no other filter, and ``shapley`` sums what the
    filter removes over all orders.
    """
    parts = failure_cells(docs, labels).groupBy("part").agg(
        F.collect_list(F.struct("mask", *MEASURES)).alias("cells"))  # at most one per mask

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, found in zip(batch["part"], batch["cells"]):
                cells = np.zeros((1 << len(FILTERS), len(MEASURES)), np.int64)
                for cell in found:
                    cells[cell["mask"]] = [cell[m] for m in MEASURES]
                steps = order_steps(subset_survivors(cells))
                steps.insert(0, "part", part)
                yield steps

    return parts.mapInPandas(run, "part string, filter_order string, step int, kept long, removed long, redundant long, "
                                  "unique_fails long, good_lost long, toxic_lost long, shapley long")


def corpus_filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents of the corpus."""
    return filter_interactions(spark.read.parquet(f"{data_dir}/documents.parquet"),
                               spark.read.parquet(f"{data_dir}/labels.parquet"))
