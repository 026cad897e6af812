"""Benchmark passages in training documents, found by spaced-seed hashing.

A seed hashes a few words of a short window and ignores the rest, by fixed masks,
so a copied passage still shares seeds after single words were replaced.  Seeds of
documents and benchmark items are joined, and around each hit the texts are laid
over each other: a document is contaminated where at least a given share of a run
of words agrees.  Runs are ``MIN_WORDS`` long, or the whole item if that is shorter.

A bitmap of fixed size drops most document seeds before the join; it only ever
drops seeds that no item has.  Short items have masks of their own, which documents
are only searched with if there are such items.  Whichever words were replaced, a run
that agrees well enough shares a seed.  Items of fewer than ``least_words`` words are
not looked for, as such phrases stand in clean texts too; those of up to four are only
found as exact copies.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .bitmap import hash_bitmap, may_hold
from .textbytes import ALNUM, LOWER, mixed, running_hash, span_hashes, text_pieces, word_spans

MIN_WORDS = 20
#: Words that a seed reads (1) and ignores (0), with the length of the longest items that it is for (None: all).
MASKS = {"1111011": None, "11101100101": None, "1101001110011": None, "110101010011": None, "1111100011": None,
         "11010001011": 19, "101001111": 19, "110111": 14, "11100011": 14, "11111": 14,
         "1111": 7, "11101": 7, "11011": 7, "10111": 7, "111": 3, "11": 2, "1": 1}
AGREEMENT = 0.8
LEAST_WORDS = 4


def _seeds(hashes: np.ndarray, first: np.ndarray, mask: str, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Word positions whose window lies within one text, and the seed hash of each."""
    n = len(hashes) - len(mask) + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    inside = np.ones(n, bool)
    for back in range(1, len(mask)):
        cut = first[1:-1] - back
        inside[cut[(cut >= 0) & (cut < n)]] = False
    total = np.full(n, number, np.uint64)
    for i, read in enumerate(mask):
        if read == "1":
            total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + n]
    at = np.flatnonzero(inside)
    return at, mixed(total[at])


def _word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, stops, first = word_spans(data, bounds, ALNUM)
    return span_hashes(running_hash(LOWER[data]), starts, stops), first


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))


def item_seeds(items: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """(item, item_id, words, mask, seed, item_word): every seed of every benchmark item, with the item's word hashes.

    ``item`` tells items apart by ID and text, as IDs can be null or repeated.
    """
    longest = np.array([np.inf if most is None else most for most in MASKS.values()])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_pieces(batches, limit=1 << 16):
            hashes, first = _word_hashes(data, bounds)
            found = [_seeds(hashes, first, mask, k) for k, mask in enumerate(MASKS)]
            at, seeds = (np.concatenate(x) for x in zip(*found))
            mask = np.repeat(np.arange(len(MASKS)), [len(x) for x, _ in found])
            row = np.searchsorted(first, at, "right") - 1
            size = np.diff(first)[row]
            meant = (size >= least_words) & (size <= longest[mask])
            at, seeds, mask, row = at[meant], seeds[meant], mask[meant], row[meant]
            words = _lists(hashes.view(np.int64), first)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).take(pa.array(row)), rows.column(1).take(pa.array(row)), words.take(pa.array(row)),
                 pa.array(mask), pa.array(seeds.view(np.int64)), pa.array(at - first[row])],
                ["item", "item_id", "words", "mask", "seed", "item_word"])
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    # The ID's text keeps a null ID apart from every number.
    key = F.xxhash64(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").alias("item")
    return items.select(key, "item_id", "text").mapInArrow(
        run, "item long, item_id long, words array<long>, mask long, seed long, item_word long")


def candidate_regions(docs: DataFrame, bitmap: np.ndarray, masks: set[int]) -> DataFrame:
    """(doc_id, start, words, hits): parts of documents around seeds, by the ``masks`` given, that an item may have."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = shared.value
        for rows, data, bounds in text_pieces(batches):
            hashes, first = _word_hashes(data, bounds)
            ats, seeds = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            for k, mask in enumerate(MASKS):
                if k not in masks:
                    continue
                at, seed = _seeds(hashes, first, mask, k)
                hit = may_hold(bitmap, seed)
                ats.append(at[hit])
                seeds.append(seed[hit])
            at, seed = np.concatenate(ats), np.concatenate(seeds)
            if not len(at):
                continue
            order = np.argsort(at, kind="stable")
            at, seed = at[order], seed[order]
            doc = np.searchsorted(first, at, "right") - 1
            new = np.concatenate([[True], (np.diff(at) > 2 * MIN_WORDS) | (np.diff(doc) > 0)])
            groups = np.append(np.flatnonzero(new), len(at))
            doc = doc[groups[:-1]]
            begin = np.maximum(at[groups[:-1]] - MIN_WORDS, first[doc])
            end = np.minimum(at[groups[1:] - 1] + 2 * MIN_WORDS, first[doc + 1])
            sizes = np.concatenate([[0], np.cumsum(end - begin)])
            picked = np.repeat(begin - sizes[:-1], end - begin) + np.arange(sizes[-1])
            hits = pa.StructArray.from_arrays(
                [pa.array(seed.view(np.int64)), pa.array(at - first[doc].repeat(np.diff(groups)))], ["seed", "word"])
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).take(pa.array(doc)), pa.array(begin - first[doc]),
                 _lists(hashes[picked].view(np.int64), sizes),
                 pa.ListArray.from_arrays(pa.array(groups.astype(np.int32)), hits)], ["doc_id", "start", "words", "hits"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, start long, words array<long>, hits array<struct<seed: long, word: long>>")


def overlap(words: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int]:
    """First document word, words and agreeing words of the runs that agree, with ``item`` laid at ``shift``."""
    low, high = max(0, shift), min(len(words), shift + len(item))
    size = min(MIN_WORDS, len(item))
    if high - low < size:
        return 0, 0, 0
    same = np.concatenate([[0], np.cumsum(words[low:high] == item[low - shift:high - shift])])
    good = np.flatnonzero(same[size:] - same[:-size] >= AGREEMENT * size)
    if not len(good):
        return 0, 0, 0
    edges = np.zeros(high - low + 1, np.int64)
    np.add.at(edges, good, 1)
    np.add.at(edges, good + size, -1)
    covered = np.cumsum(edges[:-1]) > 0
    return low + int(good[0]), int(covered.sum()), int(np.diff(same)[covered].sum())


def contaminated_passages(docs: DataFrame, items: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """(doc_id, item_id, first_word, n_words, n_same): passages that documents share with benchmark items."""
    seeds = item_seeds(items, least_words).checkpoint()
    masks = {r["mask"] for r in seeds.select("mask").distinct().collect()}
    regions = (candidate_regions(docs, hash_bitmap(seeds, "seed"), masks)
               .withColumn("region", F.monotonically_increasing_id()).checkpoint())
    hits = regions.select("region", F.inline("hits"))
    aligned = (hits.join(seeds.select("seed", "item", "item_word"), "seed")
               .select("region", "item", (F.col("word") - F.col("item_word")).alias("shift")).distinct())
    texts = seeds.groupBy("item").agg(F.first("item_id").alias("item_id"), F.first("words").alias("item_words"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, item, shift, start, words, item_words = batch.columns
            found = [(overlap(w.values.to_numpy(), i.values.to_numpy(), s - b), b) for w, i, s, b in
                     zip(words, item_words, shift.to_pylist(), start.to_pylist())]
            keep = pa.array([n > 0 for (_, n, _), _ in found], pa.bool_())
            made = [pa.array([f + b for (f, _, _), b in found], pa.int64()),
                    pa.array([n for (_, n, _), _ in found], pa.int64()), pa.array([s for (_, _, s), _ in found], pa.int64())]
            yield pa.RecordBatch.from_arrays([doc, item, *made], ["doc_id", "item_id", "first_word", "n_words",
                                                                  "n_same"]).filter(keep)

    return (aligned.join(regions.drop("hits"), "region").join(texts, "item")
            .select("doc_id", "item_id", "shift", "start", "words", "item_words")
            .mapInArrow(run, "doc_id long, item_id long, first_word long, n_words long, n_same long").distinct())


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of a benchmark item that stands in a document of the corpus."""
    return contaminated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"),
                                 spark.read.parquet(f"{data_dir}/benchmark.parquet"))
