"""Remove long byte strings that occur more than once in the corpus.

A byte goes if some string of ``LENGTH`` bytes that covers it starts anywhere else
too, in the same document or another one.  The result is exact, but the corpus is
never sorted position by position:

1. Every string of that length has an anchor, the place of the smallest hash among
   the short strings inside it.  Neighbouring strings mostly share their anchor, so
   a text falls into runs of strings, one per anchor, found in the same way in every
   copy.  Strings can only be equal if the short strings at their anchors are.
2. Runs are sorted by the short string at the anchor and the run's whole content.
   Next to an equal run, all its strings repeat.  Alone with its short string, none
   does.  What remains are runs at the edges of copies.
3. Of each different run left in step 2, every string is hashed and counted by
   itself.

Nulls read as empty texts; texts shorter than ``LENGTH`` keep every byte.  Equal
rows are copies of each other like any two documents.  A text of any length is
read whole by one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from .bitmap import hash_bitmap, may_hold
from .textbytes import mixed, running_hash, span_hashes, text_pieces

LENGTH = 200
#: Short strings per string; a power of two.
CHOICES = 128
SHORT = LENGTH - CHOICES + 1
#: Enough for the longest text that a column can hold.
_PLACE_BITS = 31


class Runs(NamedTuple):
    """Runs of neighbouring strings with one anchor; places are bytes of the piece."""
    doc: np.ndarray
    first: np.ndarray
    last: np.ndarray
    short: np.ndarray
    content: np.ndarray


def anchored_runs(sums: np.ndarray, bounds: np.ndarray) -> Runs:
    """The runs of all texts of a piece, from its running hash."""
    size = len(sums) - 1
    if size < LENGTH:
        return Runs(*(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64)))
    at = np.arange(size - SHORT + 1)
    short = span_hashes(sums, at, at + SHORT)
    places = np.uint64((1 << _PLACE_BITS) - 1)
    least = (short & ~places) | at.astype(np.uint64)
    reach = 1
    while reach < CHOICES:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    anchor = (least & places).astype(np.int64)
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    start = np.flatnonzero(doc[:size - LENGTH + 1] == doc[LENGTH - 1:])
    anchor, doc = anchor[start], doc[start]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(anchor) > 0) | (np.diff(doc) > 0)])[:len(start)])
    first, last = start[new], start[np.append(new[1:], len(start))[:len(new)] - 1]
    content = span_hashes(sums, first, last + LENGTH) + (anchor[new] - first).astype(np.uint64)
    return Runs(doc[new], first, last, short[anchor[new]], mixed(content))


def _run_hash(keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    return mixed(keys.astype(np.int64).view(np.uint64) + first.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def text_runs(texts: DataFrame) -> DataFrame:
    """(key, first, last, short, content, hash) for every run of ``texts`` (key, text)."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_pieces(batches):
            runs = anchored_runs(running_hash(data), bounds)
            keys, start = rows.column(0).to_numpy()[runs.doc], bounds[runs.doc]
            first = runs.first - start
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), pa.array(first.astype(np.int32)), pa.array((runs.last - start).astype(np.int32)),
                 pa.array(runs.short.view(np.int64)), pa.array(runs.content.view(np.int64))],
                ["key", "first", "last", "short", "content"])
    return texts.mapInArrow(run, "key long, first int, last int, short long, content long")


def single_strings(texts: DataFrame, wanted: np.ndarray) -> DataFrame:
    """(string, key, first): the hash of every string of the runs that ``wanted`` may hold."""
    shared = texts.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_pieces(batches):
            sums = running_hash(data)
            runs, keys = anchored_runs(sums, bounds), rows.column(0).to_numpy()
            at = may_hold(shared.value, _run_hash(keys[runs.doc], runs.first - bounds[runs.doc]))
            count = runs.last[at] - runs.first[at] + 1
            ends = np.cumsum(count)
            start = np.repeat(runs.first[at] - ends + count, count) + np.arange(ends[-1] if len(ends) else 0)
            doc = np.repeat(runs.doc[at], count)
            yield pa.RecordBatch.from_arrays(
                [pa.array(span_hashes(sums, start, start + LENGTH).view(np.int64)), pa.array(keys[doc]),
                 pa.array((start - bounds[doc]).astype(np.int32))], ["string", "key", "first"])
    return texts.mapInArrow(run, "string long, key long, first int")


def _with_run_hash(runs: DataFrame) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = _run_hash(batch.column(0).to_numpy(), batch.column(1).to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(made.view(np.int64))], ["hash"])
    return runs.select("key", "first").mapInArrow(run, "hash long")


def repeated_ranges(texts: DataFrame) -> DataFrame:
    """(key, ranges): first and last start of repeated strings, per text of ``texts`` (key, text)."""
    same_short = Window.partitionBy("short")
    order = same_short.orderBy("content")
    runs = (text_runs(texts)
            .withColumn("before", F.lag("content").over(order)).withColumn("after", F.lead("content").over(order))
            .withColumn("others", F.min("content").over(same_short) != F.max("content").over(same_short)))
    like_before = F.coalesce(F.col("content") == F.col("before"), F.lit(False))
    like_after = F.coalesce(F.col("content") == F.col("after"), F.lit(False))
    judged = (runs.select("key", "first", "last", (like_before | like_after).alias("whole"),
                          (F.col("others") & ~like_before).alias("edge"))
              .where("whole or edge").checkpoint())
    wanted = hash_bitmap(_with_run_hash(judged.where("edge")), "hash")
    strings = single_strings(texts, wanted).withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("string")))
    found = (judged.where("whole").select("key", "first", "last")
             .unionByName(strings.where("n > 1").select("key", "first", F.col("first").alias("last"))))
    return found.groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with ``removed`` (start and stop of each removed run of bytes) and ``kept`` (the other bytes).

    Needs columns doc_id and text; all columns stay.
    """
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    ranges = repeated_ranges(keyed.select(F.col("_key").alias("key"), F.col("text").cast("string")))
    joined = keyed.join(ranges, F.col("_key") == F.col("key"), "left").drop("_key", "key")
    names = [*docs.columns, "removed", "kept"]
    spans = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_pieces(batches):
            ranges = rows.column(rows.num_columns - 1)
            removed, kept = [], []
            for i, found in enumerate(ranges):
                text = data[bounds[i]:bounds[i + 1]]
                if found.is_valid:
                    first, last = (found.values.field(k).to_numpy() for k in (0, 1))
                    edges = (np.bincount(first, minlength=len(text) + 1)
                             - np.bincount(last + LENGTH, minlength=len(text) + 1))
                    gone = np.cumsum(edges[:-1]) > 0
                    cuts = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2)
                    removed.append([{"start": a, "stop": b} for a, b in cuts.tolist()])
                    text = text[~gone]
                else:
                    removed.append([])
                kept.append(text.tobytes())
            yield pa.RecordBatch.from_arrays(
                [*rows.columns[:-1], pa.array(removed, spans), pa.array(kept, pa.binary())], names)

    removed = ArrayType(StructType().add("start", "integer").add("stop", "integer"))
    return joined.mapInArrow(run, StructType(list(docs.schema)).add("removed", removed).add("kept", "binary"))


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once every repeated string of 200 bytes is gone."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])
    return remove_repeats(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), size.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
