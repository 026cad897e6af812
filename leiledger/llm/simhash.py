"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits; documents link when theirs differ in few bits.  The
fingerprint is cut into segments, so that one segment of any linked pair differs
in only a few bits: each segment's small Hamming ball is enumerated, looked up in
a table keyed by segment, and the whole distance of every match is checked.
Equal fingerprints are searched once, so a large group of copies costs one row.

Null and empty texts have fingerprint 0 and link like any others.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
SEGMENTS = 2
SEED = 42
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Majority bits of the XXH64 of the text's word shingles (ASCII lower-cased, repeats included)."""
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    starts = np.zeros(len(parts) + 1, np.int64)
    np.cumsum([len(p) + 1 for p in parts], out=starts[1:])
    n = max(1, len(parts) - words + 1)
    stops = (starts[min(words, len(parts)):] - 1).tolist()
    starts = starts[:n].tolist()
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, n, HASHES_AT_ONCE):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in
                           zip(starts[at:at + HASHES_AT_ONCE], stops[at:at + HASHES_AT_ONCE])], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def with_fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits): each document's fingerprint as a signed long."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((fingerprint(t.as_py(), words) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, bits long")


def hamming_links(prints: DataFrame, most: int = MAX_BITS, segments: int = SEGMENTS) -> DataFrame:
    """Pairs (a < b) of distinct ``bits`` that differ in at most ``most`` bits."""
    width = 64 // segments
    radius = most // segments
    ball = [sum(1 << i for i in flips) for r in range(radius + 1) for flips in combinations(range(width), r)]
    part = [F.shiftrightunsigned("bits", width * s).bitwiseAND(F.lit((1 << width) - 1)) for s in range(segments)]
    keyed = prints.select("bits", F.posexplode(F.array(*part)).alias("segment", "part"))
    table = keyed.withColumnRenamed("bits", "a")
    probes = keyed.select(F.col("bits").alias("b"), "segment",
                          F.explode(F.transform(F.array(*[F.lit(m).cast("long") for m in ball]),
                                                lambda m: m.bitwiseXOR(F.col("part")))).alias("part"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= most
    return (table.join(probes, ["segment", "part"]).where((F.col("a") < F.col("b")) & near)
            .select("a", "b").distinct())


def simhash_components(docs: DataFrame, words: int = SHINGLE_WORDS, most: int = MAX_BITS) -> DataFrame:
    """(doc_id, bits, component_id): the smallest doc_id reachable over links, itself included."""
    prints = with_fingerprints(docs, words).checkpoint()
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("least")).checkpoint()
    roots = connected_components(hamming_links(distinct.select("bits"), most)).withColumnRenamed("node", "bits")
    rooted = distinct.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    names = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    of_bits = rooted.join(names, "root").select("bits", "component_id")
    return prints.join(of_bits, "bits").select("doc_id", "bits", "component_id")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and the group of near duplicates it belongs to."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return simhash_components(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
