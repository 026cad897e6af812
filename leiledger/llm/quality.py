"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages, and only the bag has a label: one bad passage may
be what makes it bad.  Every passage is encoded, gated attention gives it a weight
within its document, and the weighted mean of the encodings is scored.  Encoder,
attention and classifier are trained together on a bounded sample of labelled
documents, of which a rare label gets as many as a common one; all documents are
then scored whole.

A passage is encoded from its words and word pairs, by how much more often documents
of one label use them, and from its make-up, such as the share of digits.  For the
documents that the model is trained on, the use of words is counted in the other half
of the sample, so that no document vouches for its own words.

A null or empty text is one empty passage, and a text of any length is scored whole by
one task.  Without labels, or with labels of one kind only, every document gets the
smoothed share of label 1.  Other columns play no part, whatever their names.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .labelled import class_sample, held_out
from .textbytes import LOWER, SOLID, mixed, running_hash, span_hashes, text_pieces, word_spans

#: Labelled documents that the model is trained on, about.
SAMPLE_DOCS = 3000
PASSAGE_WORDS = 64
THRESHOLD = 0.3
HIDDEN = 16
STEPS = 200
RATE = 0.02

#: Kinds of bytes whose share of a passage is a feature.
BYTE_KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"|", b"!", b"#$%&*+<=>@\\^_`{}~", b".,", b"\n",
              bytes(range(128, 256)))
FEATURES = len(BYTE_KINDS) + 9
#: Words and word pairs are told apart by so many bits of their hash.
BUCKET_BITS = 18


def _buckets(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each word, and of each word with the one before it (a text's first word: alone)."""
    before = np.zeros(len(hashes), np.uint64)
    before[1:] = hashes[:-1]
    before[first[:-1][np.diff(first) > 0]] = 0
    pairs = mixed(before * np.uint64(0x9E3779B97F4A7C15) + hashes)
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), (pairs >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def word_odds(sample: DataFrame) -> np.ndarray:
    """How much more documents of label 1 use each bucket: one row for each half of ``sample``, counted in the other, and one for all.

    ``sample`` has text, label and half; at most four counts a bucket reach the driver.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_pieces(batches):
            starts, stops, first = word_spans(LOWER[data], bounds, SOLID)
            words, pairs = _buckets(span_hashes(running_hash(LOWER[data]), starts, stops), first)
            doc = np.repeat(np.arange(len(rows)), np.diff(first))
            used = np.unique(np.concatenate([doc, doc]) << BUCKET_BITS | np.concatenate([words, pairs]))
            kind = rows.column(1).to_numpy() + 2 * rows.column(2).to_numpy()
            found, count = np.unique(kind[used >> BUCKET_BITS].astype(np.int64) << BUCKET_BITS | used & (1 << BUCKET_BITS) - 1,
                                     return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(count.astype(np.int64))], ["spot", "n"])

    found = sample.select("text", "label", "half").mapInArrow(run, "spot long, n long").groupBy("spot").agg(F.sum("n").alias("n")).toPandas()
    used = np.zeros(4 << BUCKET_BITS)
    used[found["spot"].to_numpy(np.int64)] = found["n"]
    sizes = np.zeros(4)
    for r in sample.groupBy("half", "label").count().collect():
        sizes[r["label"] + 2 * r["half"]] = r["count"]
    used, sizes = used.reshape(2, 2, -1), sizes.reshape(2, 2, 1)
    used, sizes = (np.stack([x[1], x[0], x.sum(axis=0)]) for x in (used, sizes))
    share = (used + 1) / (sizes + 2)
    # A bucket that few documents use says little.
    trust = used.sum(axis=1) / (used.sum(axis=1) + 5)
    return trust * np.log(share[:, 1] / share[:, 0])


def passages(data: np.ndarray, bounds: np.ndarray, odds: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Features of each passage, and each text's first passage; ``odds`` has the odds of each bucket."""
    starts, stops, first = word_spans(data, bounds, SOLID)
    count = np.maximum(1, -(-np.diff(first) // PASSAGE_WORDS))
    begin = np.concatenate([[0], np.cumsum(count)])
    doc = np.repeat(np.arange(len(count)), count)
    low = first[doc] + (np.arange(begin[-1]) - begin[doc]) * PASSAGE_WORDS
    high = np.minimum(low + PASSAGE_WORDS, first[doc + 1])
    words = high - low
    edge = np.append(starts, len(data))
    left, right = np.where(low == first[doc], bounds[doc], edge[low]), np.where(high == first[doc + 1], bounds[doc + 1], edge[high])
    size = np.maximum(1, right - left)
    made = np.zeros((len(low), FEATURES))

    def total(flags: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int32)])
        return sums[b] - sums[a]

    for k, kind in enumerate(BYTE_KINDS):
        table = np.zeros(256, bool)
        table[list(kind)] = True
        made[:, k] = total(table[data], left, right) / size
    hashes = span_hashes(running_hash(data), starts, stops)
    again = np.zeros(len(hashes), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    passage = np.repeat(np.arange(len(low)), words)
    order = np.lexsort((hashes, passage))
    new = np.ones(len(hashes), bool)
    new[1:] = (np.diff(hashes[order]) != 0) | (np.diff(passage) != 0)
    some = np.maximum(1, words)
    if odds is not None and len(hashes):
        lower = span_hashes(running_hash(LOWER[data]), starts, stops)
        single, pair = (odds[bucket] for bucket in _buckets(lower, first))
        full, at = np.flatnonzero(words), len(BYTE_KINDS)
        made[:, at] = np.bincount(passage, single, len(low)) / some
        made[:, at + 1] = np.bincount(passage, pair, len(low)) / some
        made[full, at + 2] = np.maximum.reduceat(single + pair, low[full])
        made[full, at + 3] = np.minimum.reduceat(single + pair, low[full])
    made[:, -5] = total(again, low, high) / some
    made[:, -4] = np.bincount(passage[new], minlength=len(low)) / some
    made[:, -3] = total(SOLID[data], left, right) / some / 10
    made[:, -2] = np.log1p(words) / 4
    made[:, -1] = words == 0
    return made, begin


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class AttentionModel:
    """Passage encoder, gated attention and classifier."""

    def __init__(self, weights: dict[str, np.ndarray], mean: np.ndarray, scale: np.ndarray):
        self.weights, self.mean, self.scale = weights, mean, scale

    def forward(self, rows: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, tuple]:
        w, at = self.weights, begin[:-1]
        x = (rows - self.mean) / self.scale
        h = np.tanh(x @ w["encode"] + w["shift"])
        t, g = np.tanh(h @ w["value"]), _sigmoid(h @ w["gate"])
        e = (t * g) @ w["attend"]
        sizes = np.diff(begin)
        a = np.exp(e - np.repeat(np.maximum.reduceat(e, at), sizes))
        a /= np.repeat(np.add.reduceat(a, at), sizes)
        z = np.add.reduceat(a[:, None] * h, at)
        return _sigmoid(z @ w["score"] + w["bias"]), (x, h, t, g, a, z, sizes)

    def gradients(self, rows: np.ndarray, begin: np.ndarray, labels: np.ndarray,
                  stands_for: np.ndarray | float = 1.0) -> dict[str, np.ndarray]:
        """Of the mean logistic loss, in which a document counts as many times as it stands for."""
        w = self.weights
        p, (x, h, t, g, a, z, sizes) = self.forward(rows, begin)
        d = (p - labels) * stands_for / np.sum(stands_for + 0 * labels)
        dz = np.repeat(d[:, None] * w["score"], sizes, axis=0)
        da = (dz * h).sum(axis=1)
        de = a * (da - np.repeat(np.add.reduceat(a * da, begin[:-1]), sizes))
        dt, dg = de[:, None] * w["attend"] * g * (1 - t * t), de[:, None] * w["attend"] * t * g * (1 - g)
        dh = (a[:, None] * dz + dt @ w["value"].T + dg @ w["gate"].T) * (1 - h * h)
        return {"encode": x.T @ dh, "shift": dh.sum(axis=0), "value": h.T @ dt, "gate": h.T @ dg,
                "attend": (t * g).T @ de, "score": z.T @ d, "bias": d.sum(keepdims=True)}


def train(rows: np.ndarray, begin: np.ndarray, labels: np.ndarray, steps: int = STEPS,
          stands_for: np.ndarray | float = 1.0) -> AttentionModel:
    """Fit all weights together by Adam, always from the same start."""
    rng = np.random.default_rng(0)
    draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape)
    share = ((labels * stands_for).sum() + 1) / (np.sum(stands_for + 0 * labels) + 2)
    weights = {"encode": draw(FEATURES, HIDDEN), "shift": np.zeros(HIDDEN), "value": draw(HIDDEN, HIDDEN),
               "gate": draw(HIDDEN, HIDDEN), "attend": draw(HIDDEN), "score": np.zeros(HIDDEN),
               "bias": np.array([np.log(share / (1 - share))])}
    if not len(labels):
        return AttentionModel(weights, np.zeros(FEATURES), np.ones(FEATURES))
    model = AttentionModel(weights, rows.mean(axis=0), rows.std(axis=0) + 1e-3)
    if labels.min() == labels.max():
        return model
    first, second = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    for step in range(1, steps + 1):
        for k, d in model.gradients(rows, begin, labels, stands_for).items():
            first[k] = 0.9 * first[k] + 0.1 * d
            second[k] = 0.999 * second[k] + 0.001 * d * d
            weights[k] -= RATE * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    return model


class QualityModel(NamedTuple):
    attention: AttentionModel
    odds: np.ndarray


def learn(sample: DataFrame, stands_for: dict[int, float] | None = None) -> QualityModel:
    """Train on ``sample`` (doc_id, text, label), whose passage features fit the driver by its bound.

    ``stands_for`` has how many documents one of each label stands for.
    """
    sample = sample.select("doc_id", "text", "label", F.xxhash64("doc_id").bitwiseAND(F.lit(1)).cast("int").alias("half")).checkpoint()
    odds = word_odds(sample)
    shared = sample.sparkSession.sparkContext.broadcast(odds)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, half in itertools.product(batches, (0, 1)):
            for rows, data, bounds in text_pieces([batch.filter(pc.equal(batch.column("half"), half))]):
                made, begin = passages(data, bounds, shared.value[half])
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(2), pa.ListArray.from_arrays(
                        pa.array((begin * FEATURES).astype(np.int32)), pa.array(made.ravel()))], ["doc_id", "label", "rows"])
    bags = sample.mapInArrow(run, "doc_id long, label int, rows array<double>").toPandas().sort_values("doc_id", kind="stable")
    rows = np.concatenate([np.zeros(0), *bags["rows"]]).reshape(-1, FEATURES)
    begin = np.concatenate([[0], np.cumsum([len(r) // FEATURES for r in bags["rows"]], dtype=np.int64)])
    labels = bags["label"].to_numpy(np.float64)
    weight = np.array([stands_for[int(y)] for y in labels]) if stands_for else 1.0
    return QualityModel(train(rows, begin, labels, stands_for=weight), odds[2])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score): how likely each document has label 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # small weight matrices and the odds of 2^18 buckets

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for rows, data, bounds in text_pieces(batches):
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(model.attention.forward(*passages(data, bounds, model.odds))[0])], ["doc_id", "score"])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled part of the corpus."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    test = held_out(F.col("doc_id"), 5, 0)
    model = learn(*class_sample(docs, labels.where(~test), "quality", SAMPLE_DOCS))
    return score_quality(docs, model).select(
        "doc_id", test.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
