"""License notices in documents: an exact set-similarity join of text blocks with notice templates.

A block matches a template when it holds at least a given share of the template's
distinct words (containment).  Template words are put in one global order, rarest
in the corpus first.  A block can only match if it holds one of the template's
few rarest words (prefix filter), enough template words (length filter) and, from
the first shared word on, enough words left on both sides (positional filter);
what remains is counted exactly.  Blocks are all runs of twice as many words as
the longest template has, wherever lines break, so that a wrapped notice lies whole
in one block.  Of the overlapping blocks that hold one notice, the last of the
fullest is given.  Short fixed phrases are found wherever their words stand next to
each other.

Null and empty texts have no words and no matches; an empty corpus gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .textbytes import ALNUM, LOWER, running_hash, span_hashes, text_hash, text_pieces, word_spans

#: Phrases that name a license by themselves.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Words of common license notices, by label.
NOTICES = (
    ("apache", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
            "provided that the following conditions are met"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
            "general public license as published by the free software foundation"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
)
CONTAINMENT = 0.9

FOUND = "array<struct<label string, word long, containment double>>"
_FOUND = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64()), ("containment", pa.float64())]))


class _Lookup:
    """Numbers of the words of a small vocabulary, by hash."""

    def __init__(self, words: list[str]):
        hashes = np.array([text_hash(w) for w in words], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.number = hashes[order], order
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[hashes >> np.uint64(48)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``hashes`` that hold a word of the vocabulary, and its number."""
        at = np.flatnonzero(self.maybe[hashes >> np.uint64(48)])
        slot = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        same = self.hashes[slot] == hashes[at]
        return at[same], self.number[slot[same]]


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts, stops, first = word_spans(data, bounds, ALNUM)
    return starts, first, span_hashes(running_hash(LOWER[data]), starts, stops)


def template_word_counts(docs: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """How often the corpus holds each word of the templates (one row per word reaches the caller)."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup, counts = _Lookup(vocabulary), np.zeros(len(vocabulary), np.int64)
        for _, data, bounds in text_pieces(batches):
            counts += np.bincount(lookup.find(_words(data, bounds)[2])[1], minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(vocabulary), pa.array(counts)], ["word", "n"])
    rows = (docs.select(F.col("text").cast("string")).mapInArrow(run, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).collect())
    return {r["word"]: r["n"] for r in rows}


def license_matches(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES,
                    phrases: dict[str, str] = PHRASES, containment: float = CONTAINMENT) -> DataFrame:
    """(doc_id, n_words, phrases, blocks): license phrases and the blocks that hold a notice.

    Both lists give the label, the first word (from 0) and the share of the
    template's words found.
    """
    vocabulary = sorted({w for _, t in notices for w in t.split()})
    counts = template_word_counts(docs, vocabulary)
    vocabulary.sort(key=lambda w: (counts.get(w, 0), w))
    rank = {w: i for i, w in enumerate(vocabulary)}
    templates = []
    for label, text in notices:
        words = sorted({rank[w] for w in text.split()})
        need = int(np.ceil(containment * len(words) - 1e-9))
        templates.append((label, words, need, len(words) - need + 1))
    size = 2 * max(len(t.split()) for _, t in notices)
    by_prefix: dict[int, list[int]] = {}
    for t, (_, words, _, prefix) in enumerate(templates):
        for w in words[:prefix]:
            by_prefix.setdefault(w, []).append(t)

    def matches(block: list[int]) -> Iterator[tuple[str, float]]:
        """Labels of the templates that the block's template words (rarest first) hold well enough."""
        held, tried = set(block), set()
        for j, w in enumerate(block):
            for t in by_prefix.get(w, ()):
                label, words, need, _ = templates[t]
                if t in tried or len(block) < need:
                    continue
                tried.add(t)
                if 1 + min(len(words) - words.index(w) - 1, len(block) - j - 1) >= need:
                    shared = sum(x in held for x in words)
                    if shared >= need:
                        yield label, shared / len(words)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = _Lookup(vocabulary)
        rare = np.zeros(len(vocabulary), bool)
        rare[list(by_prefix)] = True
        fixed = [([np.uint64(text_hash(w)) for w in p.split()], label) for p, label in phrases.items()]
        for rows, data, bounds in text_pieces(batches):
            starts, first, hashes = _words(data, bounds)
            doc_of = lambda w: int(np.searchsorted(first, w, "right")) - 1
            named: list[list[dict]] = [[] for _ in range(rows.num_rows)]
            held: list[list[dict]] = [[] for _ in range(rows.num_rows)]
            for words, label in fixed:
                at = np.flatnonzero(hashes[:len(hashes) - len(words) + 1] == words[0])
                for i, w in enumerate(words[1:], 1):
                    at = at[hashes[at + i] == w]
                for w in at.tolist():
                    if (d := doc_of(w)) == doc_of(w + len(words) - 1):
                        named[d].append({"label": label, "word": w - int(first[d]), "containment": 1.0})
            at, number = lookup.find(hashes)
            numbers, begins = number.tolist(), set()
            for i in np.flatnonzero(rare[number]).tolist():
                w = int(at[i])
                d = doc_of(w)
                a, b = np.searchsorted(at, [max(int(first[d]), w - size + 1), min(int(first[d + 1]), w + size)])
                if any(matches(sorted(set(numbers[a:b])))):
                    begins.update(range(a, i + 1))
            for i in sorted(begins):
                begin = int(at[i])
                d = doc_of(begin)
                b = np.searchsorted(at, min(int(first[d + 1]), begin + size))
                for label, share in matches(sorted(set(numbers[i:b]))):
                    block = {"label": label, "word": begin - int(first[d]), "containment": share}
                    last = next((k for k in reversed(range(len(held[d]))) if held[d][k]["label"] == label), None)
                    if last is None or held[d][last]["word"] + size <= block["word"]:
                        held[d].append(block)
                    elif held[d][last]["containment"] <= share:
                        held[d][last] = block
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(np.diff(first)), pa.array(named, _FOUND), pa.array(held, _FOUND)],
                ["doc_id", "n_words", "phrases", "blocks"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, f"doc_id long, n_words long, phrases {FOUND}, blocks {FOUND}")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licenses each document names, by phrase or by notice, and where."""
    found = license_matches(spark.read.parquet(f"{data_dir}/documents.parquet"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    both = F.concat("phrases", "blocks")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"), F.array_max("phrases.word").alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"), joined(both["label"]).alias("labels"),
        F.coalesce(F.array_max(both["containment"]), F.lit(0.0)).alias("score"))
