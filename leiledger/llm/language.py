"""Language identification by unigram piece models that sum over all segmentations.

Every language has a probability for each piece of one fixed public vocabulary.
The likelihood of a word is the sum over every way to cut it into pieces, taken
by the forward algorithm; a text's is the product over its words.  The likeliest
language wins, and its score is its posterior probability.

Piece probabilities come from a bounded sample of labelled texts, which takes rare
languages whole.  Texts that are null or hold no letter are undetermined (``und``), as
is everything when no labelled text exists.  Texts are read whole, also those without
any white space, which are one word each.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .labelled import class_shares, held_out, in_class_share
from .textbytes import SOLID, running_hash, span_hashes, text_pieces, word_spans

#: Labelled documents that the piece probabilities are learned from, about.
SAMPLE_DOCS = 6000
SMOOTHING = 0.1
UNDETERMINED = "und"
REMEMBERED_WORDS = 1_000_000
_RESCALE = 8
#: Longer words are worked out one by one, in blocks of so many bytes.
LONG_WORD = 256
BLOCK_BYTES = 1 << 16


def vocabulary_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def vocabulary_pieces(tokenizer: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """Bytes of each piece, by ID; a word starts with a space."""
    return [bytes([int(p[3:5], 16)]) if tokenizer.is_byte(i) else b"" if tokenizer.is_control(i)
            or tokenizer.is_unknown(i) else p.replace("▁", " ").encode()
            for i in range(tokenizer.get_piece_size()) for p in [tokenizer.id_to_piece(i)]]


def piece_counts(docs: DataFrame, model: bytes) -> dict[str, dict[int, int]]:
    """How often each language uses each piece: vocabulary times languages rows at most."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
        words: dict[str, Counter] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words.setdefault(lang, Counter()).update((text or "").split())
        for lang, seen in words.items():
            counts: Counter = Counter()
            for pieces, n in zip(tokenizer.encode(list(seen), num_threads=1), seen.values()):
                for p in pieces:
                    counts[p] += n
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(counts), pa.string()), pa.array(list(counts), pa.int64()),
                 pa.array(list(counts.values()), pa.int64())], ["lang", "piece", "n"])
    rows = (docs.select("text", "lang").mapInArrow(run, "lang string, piece long, n long")
            .groupBy("lang", "piece").agg(F.sum("n").alias("n")).collect())
    counts: dict[str, dict[int, int]] = {}
    for r in rows:
        counts.setdefault(r["lang"], {})[r["piece"]] = r["n"]
    return counts


class PieceModel:
    """Piece probabilities of several languages."""

    def __init__(self, pieces: list[bytes], counts: dict[str, dict[int, int]], smoothing: float = SMOOTHING):
        self.langs = sorted(counts)
        table = np.full((len(pieces), len(self.langs)), smoothing)
        for j, lang in enumerate(self.langs):
            ids = np.fromiter(counts[lang], np.int64)
            table[ids, j] += np.fromiter(counts[lang].values(), np.float64)
        table /= table.sum(axis=0)
        # A character's byte piece and its plain piece are the same bytes: their chances add up.
        merged: dict[bytes, np.ndarray] = {}
        for piece, chance in zip(pieces, table):
            if piece:
                merged[piece] = merged[piece] + chance if piece in merged else chance
        hashes = np.array([_bytes_hash(p) for p in merged], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.chance = hashes[order], np.array(list(merged.values()))[order]
        self.longest = max(map(len, merged))
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[hashes >> np.uint64(44)] = True

    def word_likelihoods(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Natural logarithm of each word's likelihood by language.

        ``data`` holds the words, each with its leading space.  All words advance
        one byte at a time, longest first, so that those still open lie in front.
        """
        lengths = np.diff(bounds)
        if lengths.max(initial=0) > LONG_WORD:
            long = lengths > LONG_WORD
            out = np.empty((len(lengths), len(self.langs)))
            out[long] = [self.long_word_likelihood(data[a:b]) for a, b in zip(bounds[:-1][long], bounds[1:][long])]
            short = np.repeat(~long, lengths)
            out[~long] = self.word_likelihoods(data[short], np.concatenate([[0], np.cumsum(lengths[~long])]))
            return out
        order = np.argsort(-lengths, kind="stable")
        begin, lengths = bounds[:-1][order], lengths[order]
        sums = running_hash(data)
        logs = np.zeros((len(order), len(self.langs)))
        ring = np.zeros((self.longest + 1, len(order), len(self.langs)))
        ring[0] = 1.0
        done = np.zeros((len(order), len(self.langs)))
        for at in range(1, int(lengths[0]) + 1 if len(lengths) else 0):
            n = int(np.searchsorted(-lengths, -at, "right"))
            here = ring[at % len(ring)]
            here[:n] = 0.0
            for size in range(1, min(at, self.longest) + 1):
                spots = begin[:n] + (at - size)
                slot, hit = self._slots(span_hashes(sums, spots, spots + size))
                here[hit] += ring[(at - size) % len(ring)][hit] * self.chance[slot]
            ended = int(np.searchsorted(-lengths, -at, "left"))
            done[ended:n] = np.log(np.maximum(here[ended:n], 1e-300)) + logs[ended:n]
            if at % _RESCALE == 0:
                scale = np.maximum(here[:n], 1e-280)
                ring[:, :n] /= scale
                logs[:n] += np.log(scale)
        out = np.empty_like(done)
        out[order] = done
        return out


    def long_word_likelihood(self, data: np.ndarray) -> np.ndarray:
        """The same for one word, whose pieces are looked up a block at a time before the pass over its bytes."""
        ring = np.zeros((self.longest + 1, len(self.langs)))
        ring[0] = 1.0
        logs = np.zeros(len(self.langs))
        for block in range(0, len(data), BLOCK_BYTES):
            left = max(0, block - self.longest)
            sums = running_hash(data[left:block + BLOCK_BYTES])
            found = []
            for size in range(1, min(len(sums) - 1, self.longest) + 1):
                start = np.arange(max(0, block - left - size + 1), len(sums) - size)
                slot, hit = self._slots(span_hashes(sums, start, start + size))
                found.append(np.stack([start[hit] + (left + size), np.full(len(hit), size), slot]))
            end, size, slot = np.concatenate(found, axis=1)
            order = np.argsort(end, kind="stable")
            chance, source = self.chance[slot[order]], (end - size)[order] % len(ring)
            stop = min(len(data), block + BLOCK_BYTES)
            cuts = np.searchsorted(end[order], np.arange(block + 1, stop + 2)).tolist()
            for at, a, b in zip(range(block + 1, stop + 1), cuts, cuts[1:]):
                here = ring[at % len(ring)] = (ring[source[a:b]] * chance[a:b]).sum(axis=0)
                if at % _RESCALE == 0:
                    scale = np.maximum(here, 1e-280)
                    ring /= scale
                    logs += np.log(scale)
        return np.log(np.maximum(ring[len(data) % len(ring)], 1e-300)) + logs

    def _slots(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in the vocabulary of those ``hashes`` that are pieces, and which ones those are."""
        hit = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
        slot = np.minimum(np.searchsorted(self.hashes, hashes[hit]), len(self.hashes) - 1)
        same = self.hashes[slot] == hashes[hit]
        return slot[same], hit[same]


class WordScores:
    """Word likelihoods of a task's texts; each different word is worked out once while it is remembered."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.hashes, self.logs = np.zeros(0, np.uint64), np.zeros((0, len(model.langs)))

    def scores(self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        hashes, one, which = np.unique(span_hashes(running_hash(data), starts, stops),
                                       return_index=True, return_inverse=True)
        slot = np.searchsorted(self.hashes, hashes)
        known = slot < len(self.hashes)
        known[known] = self.hashes[slot[known]] == hashes[known]
        new = np.flatnonzero(~known)
        new = new[np.argsort(starts[one[new]] - stops[one[new]], kind="stable")]
        logs = np.empty((len(hashes), len(self.model.langs)))
        logs[known] = self.logs[slot[known]]
        logs[new] = self.model.word_likelihoods(*_spaced(data, starts[one[new]], stops[one[new]]))
        if len(self.hashes) > REMEMBERED_WORDS:
            self.hashes, self.logs = hashes, logs
        elif len(new):
            both = np.concatenate([self.hashes, hashes[new]])
            order = np.argsort(both, kind="stable")
            self.hashes, self.logs = both[order], np.concatenate([self.logs, logs[new]])[order]
        return logs[which]


def _bytes_hash(piece: bytes) -> int:
    data = np.frombuffer(piece, np.uint8)
    return int(span_hashes(running_hash(data), np.array([0]), np.array([len(data)]))[0])


def _spaced(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words' bytes one after another, each after a space."""
    lengths = stops - starts + 1
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    source = np.repeat(starts - 1 - bounds[:-1], lengths) + np.arange(bounds[-1])
    source[bounds[:-1]] = 0
    out = data[source] if len(data) else np.zeros(0, np.uint8)
    out[bounds[:-1]] = 32
    return out, bounds


def identify(docs: DataFrame, model: PieceModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every document, with lang_pred and score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one row per piece of the vocabulary

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.langs, UNDETERMINED], object)
        words = WordScores(model)
        for rows, data, bounds in text_pieces(batches, "_text"):
            best, score = np.full(rows.num_rows, len(model.langs)), np.zeros(rows.num_rows)
            if model.langs:
                starts, stops, first = word_spans(data, bounds, SOLID)
                sums = np.zeros((len(starts) + 1, len(model.langs)))
                np.cumsum(words.scores(data, starts, stops), axis=0, out=sums[1:])
                total = sums[first[1:]] - sums[first[:-1]]
                letter = _letters(rows, data, bounds)
                best = np.where(letter, total.argmax(axis=1), best)
                score = np.where(letter, 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1), score)
            yield pa.RecordBatch.from_arrays(
                [*rows.columns[1:], pa.array(names[best], pa.string()), pa.array(score)],
                [*keep, "lang_pred", "score"])

    shape = StructType([docs.schema[c] for c in keep]).add("lang_pred", "string").add("score", "double")
    return docs.select(F.col("text").cast("string").alias("_text"), *keep).mapInArrow(run, shape)


def _letters(rows: pa.RecordBatch, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Which texts hold a letter of any script."""
    lower = data | 32
    seen = np.concatenate([[0], np.cumsum((lower >= 97) & (lower <= 122))])
    out = seen[bounds[1:]] > seen[bounds[:-1]]
    for i in np.flatnonzero(~out).tolist():
        out[i] = any(map(str.isalpha, rows.column(0)[i].as_py() or ""))
    return out


def learn(labelled: DataFrame, vocabulary: str | None = None, most: int = SAMPLE_DOCS) -> PieceModel:
    """Piece probabilities from about ``most`` documents of ``labelled`` (doc_id, text, lang)."""
    with open(vocabulary or vocabulary_path(), "rb") as file:
        proto = file.read()
    pieces = vocabulary_pieces(sentencepiece.SentencePieceProcessor(model_proto=proto))
    sample = labelled.where(in_class_share("lang", class_shares(labelled, "lang", most)))
    return PieceModel(pieces, piece_counts(sample, proto))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled part of the corpus."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    test = held_out(F.col("doc_id"), 4, 2)
    found = identify(docs, learn(docs.where(~test & F.col("lang").isNotNull())))
    return found.select("doc_id", test.alias("held_out"), "lang_pred", "score")
