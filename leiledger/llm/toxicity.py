"""Toxic documents: a misspelling-tolerant lexicon search with context scores.

The lexicon is learned from labelled documents: word beginnings that stand almost
only in toxic ones.  Where toxic and clean documents are sampled at different rates,
their counts are weighted accordingly.  Its trie is intersected with Levenshtein automata, giving one
transition table that reads a word letter by letter and finds a term at the word's
start, or the whole word within one edit of a longer term.  A match counts for as
much as such matches told toxic from clean documents in the sample.  The words
around it then shift that evidence: quotation marks and reporting verbs speak for
a quotation, direct address for abuse.

Null and empty texts have no matches and get the rate of unmatched documents.
Without labels there is no lexicon.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .labelled import class_sample, held_out
from .textbytes import ALNUM, LOWER, mixed, running_hash, span_hashes, text_pieces, word_spans

#: Labelled documents that the lexicon is learned from, about.
SAMPLE_DOCS = 20000
THRESHOLD = 0.5
STEM_LETTERS = range(4, 11)
MIN_DOCS = 8
MIN_SHARE = 0.9
FUZZY_LETTERS = 5
SHINGLE_WORDS = 5

CONTEXT_LETTERS = 80
QUOTE_MARKS = "\"“”„«»"
#: Words that introduce what somebody else said.
REPORTING = re.compile(r"\b(said|says|wrote|called|quoted?|sagte|schrieb|nannte|dit|écrit|appelé|dijo|escribió|llamó)\b", re.I)
#: Words that address the reader.
ADDRESS = re.compile(r"\b(you|your|you're|du|dich|ihr|euch|tu|toi|vous|tú|usted|vosotros)\b", re.I)
QUOTED, REPORTED, ADDRESSED = -2.5, -2.5, 1.0

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def distinct_texts(sample: DataFrame) -> DataFrame:
    """(text, label) with one row for each group of near copies, so that no group's words pass for a pattern.

    Near copies mostly share their smallest shingle hash.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_pieces(batches, "text"):
            starts, stops, first = word_spans(data, bounds, ALNUM)
            hashes = span_hashes(running_hash(LOWER[data]), starts, stops)
            total = hashes.copy()
            for back in range(1, SHINGLE_WORDS):
                total[back:] = total[back:] * np.uint64(31) + hashes[:-back] if len(hashes) > back else total[back:]
            total, sign = mixed(total), np.zeros(rows.num_rows, np.uint64)
            for i in range(rows.num_rows):
                own = total[min(first[i] + SHINGLE_WORDS - 1, max(first[i], first[i + 1] - 1)):first[i + 1]]
                sign[i] = own.min() if len(own) else 0
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(sign.view(np.int64))],
                                             ["text", "label", "sign"])
    return (sample.select("text", "label").mapInArrow(run, "text string, label int, sign long")
            .dropDuplicates(["sign", "label"]).drop("sign"))


def learn_terms(texts: DataFrame, weights: dict[int, float]) -> list[str]:
    """Word beginnings that stand in several toxic documents and hardly in others.

    ``weights`` says how many documents one with each label stands for.
    """
    toxic, clean = (F.col(name) * weights.get(label, 1.0) for name, label in (("toxic", 1), ("clean", 0)))
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = set(_WORD.findall((text or "").lower()))
                counts[label].update({w[:k] for w in words for k in STEM_LETTERS if len(w) >= k})
        for label, seen in enumerate(counts):
            stems = list(seen)
            for at in range(0, len(stems), 100_000):
                part = stems[at:at + 100_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part, pa.string()), pa.array([seen[s] if label else 0 for s in part], pa.int64()),
                     pa.array([0 if label else seen[s] for s in part], pa.int64())], ["stem", "toxic", "clean"])
    stats = (texts.mapInArrow(run, "stem string, toxic long, clean long")
             .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .where((F.col("toxic") >= MIN_DOCS) & (toxic >= MIN_SHARE * (toxic + clean))))
    return shortest_stems({r["stem"]: r["toxic"] for r in stats.collect()})


def shortest_stems(docs: dict[str, int]) -> list[str]:
    """The stems that no other one begins, each made longer while nearly all its documents agree."""
    longer: dict[str, list[str]] = {}
    for stem in docs:
        longer.setdefault(stem[:-1], []).append(stem)
    found = []
    for stem in sorted(docs):
        if not any(stem[:k] in docs for k in range(1, len(stem))):
            while more := [s for s in longer.get(stem, ()) if docs[s] >= MIN_SHARE * docs[stem]]:
                stem = max(more, key=docs.__getitem__)
            found.append(stem)
    return found


class TermAutomaton:
    """Transition table of a lexicon's trie intersected with Levenshtein automata.

    A state is the set of trie nodes reachable so far with their least edits.
    ``hit`` gives 2 * term for an exact beginning, reached at ``whole`` states as
    soon as the term is read, and 2 * term + 1 for a word that ends one edit away.
    """

    def __init__(self, terms: list[str]):
        self.terms = terms
        children: list[dict[str, int]] = [{}]
        limit, final = [1], {}
        for number, term in enumerate(terms):
            node, edits = 0, int(len(term) >= FUZZY_LETTERS)
            for letter in term:
                if letter not in children[node]:
                    children[node][letter] = len(children)
                    children.append({})
                    limit.append(0)
                node = children[node][letter]
                limit[node] = max(limit[node], edits)
            final[node] = number
        letters = sorted({c for t in terms for c in t})
        self.classes = np.zeros(1 + max([0, *map(ord, letters)]), np.int32)
        self.classes[list(map(ord, letters))] = np.arange(1, len(letters) + 1)

        def closed(nodes: dict[int, int]) -> frozenset:
            todo = list(nodes.items())
            while todo:
                node, e = todo.pop()
                for child in children[node].values():
                    if e < limit[child] and nodes.get(child, 9) > e + 1:
                        nodes[child] = e + 1
                        todo.append((child, e + 1))
            return frozenset(nodes.items())

        start = closed({0: 0})
        states, table, self.hit, self.whole = {start: 0}, [], [], []
        todo = [start]
        for state in todo:
            exact = [final[n] for n, e in state if n in final and e == 0]
            near = [final[n] for n, e in state if n in final and e == 1 and len(terms[final[n]]) >= FUZZY_LETTERS]
            self.whole.append(bool(exact) or not state)
            self.hit.append(2 * min(exact) if exact else 2 * min(near) + 1 if near else -1)
            row = []
            for letter in ["", *letters]:
                after: dict[int, int] = {}
                for node, e in () if exact else state:
                    if letter in children[node]:
                        after[children[node][letter]] = min(e, after.get(children[node][letter], 9))
                    if e < limit[node]:
                        after[node] = min(e + 1, after.get(node, 9))
                    for child in children[node].values():
                        if e < limit[child]:
                            after[child] = min(e + 1, after.get(child, 9))
                key = closed(after)
                if key not in states:
                    states[key] = len(states)
                    todo.append(key)
                row.append(states[key])
            table.append(row)
        self.table, self.hit, self.whole = np.array(table, np.int32), np.array(self.hit), np.array(self.whole)

    def find(self, letters: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the words that match, and their hits; all words are read in step."""
        kinds = np.where(letters < len(self.classes), self.classes[np.minimum(letters, len(self.classes) - 1)], 0)
        word, state = np.arange(len(starts)), np.zeros(len(starts), np.int32)
        at, found, hits = starts.copy(), [], []
        while len(word):
            over = (at >= stops[word]) | self.whole[state]
            hit = self.hit[state]
            good = over & (hit >= 0)
            found.append(word[good])
            hits.append(hit[good])
            word, state, at = word[~over], state[~over], at[~over]
            state = self.table[state, kinds[at]]
            at += 1
        found, hits = np.concatenate([np.zeros(0, np.int64), *found]), np.concatenate([np.zeros(0, np.int64), *hits])
        order = np.argsort(found)
        return found[order], hits[order]


def context_evidence(before: str, after: str) -> float:
    """What the text around a match adds to its log-odds of being abuse."""
    before, after = before.rpartition("\n")[2], after.partition("\n")[0]
    opened = sum(map(before.count, QUOTE_MARKS)) % 2 == 1 and any(m in after for m in QUOTE_MARKS)
    return (QUOTED * opened + REPORTED * bool(REPORTING.search(before) or REPORTING.search(after))
            + ADDRESSED * bool(ADDRESS.search(before) or ADDRESS.search(after)))


def find_terms(docs: DataFrame, automaton: TermAutomaton) -> DataFrame:
    """(doc_id, label, matches) with each match's word, hit and context evidence; docs has doc_id, text and label."""
    shared = docs.sparkSession.sparkContext.broadcast(automaton)  # a table for the lexicon, learned from a bounded sample
    kind = pa.list_(pa.struct([("word", pa.int64()), ("hit", pa.int32()), ("context", pa.float64())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_pieces(batches):
            letters = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
            chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[bounds]
            letters = np.where((letters - 65 < 26) | ((letters - 192 < 31) & (letters != 215)), letters + 32, letters)
            starts, stops, first = word_spans(np.minimum(letters, 128).astype(np.uint8), chars, ALNUM)
            words, hits = shared.value.find(letters, starts, stops)
            found: list[list[dict]] = [[] for _ in range(rows.num_rows)]
            owner = np.searchsorted(first, words, "right") - 1
            text, of = "", -1
            for w, hit, d in zip(words.tolist(), hits.tolist(), owner.tolist()):
                if d != of:
                    text, of = rows.column(1)[d].as_py(), d
                a, b = int(starts[w] - chars[d]), int(stops[w] - chars[d])
                found[d].append({"word": w - int(first[d]), "hit": hit, "context": context_evidence(
                    text[max(0, a - CONTEXT_LETTERS):a], text[b:b + CONTEXT_LETTERS])})
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(2), pa.array(found, kind)],
                                             ["doc_id", "label", "matches"])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("label").cast("int")).mapInArrow(
        run, "doc_id long, label int, matches array<struct<word: long, hit: int, context: double>>")


def hit_evidence(sample: DataFrame, automaton: TermAutomaton, weights: dict[int, float]) -> tuple[list[float], float]:
    """Log-odds of toxicity for every hit, and the rate of toxic documents without one."""
    found = find_terms(sample, automaton)
    hits = F.when(F.size("matches") > 0, F.array_distinct("matches.hit")).otherwise(F.array(F.lit(-1)))
    rows = found.select("label", F.explode(hits).alias("hit")).groupBy("hit").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("toxic")).collect()
    seen = {}
    for r in rows:
        toxic, clean = r["toxic"] * weights.get(1, 1.0), (r["n"] - r["toxic"]) * weights.get(0, 1.0)
        seen[r["hit"]] = toxic, toxic + clean
    share = [(toxic + 2 * (0.7 if hit % 2 else 0.9)) / (n + 2)
             for hit in range(2 * len(automaton.terms)) for toxic, n in [seen.get(hit, (0, 0))]]
    toxic, n = seen.get(-1, (0, 0))
    return [float(np.log(s / (1 - s))) for s in share], (toxic + 0.01) / (n + 1)


def score_toxicity(docs: DataFrame, automaton: TermAutomaton, evidence: list[float], rest: float) -> DataFrame:
    """(doc_id, score, matches): the chance that at least one match is abuse."""
    found = find_terms(docs.withColumn("label", F.lit(None).cast("int")), automaton)
    weights = F.array(*map(F.lit, evidence or [0.0]))
    clean = F.aggregate("matches", F.lit(1.0 - rest), lambda all_clean, m: all_clean / (
        1 + F.exp(F.get(weights, m["hit"]) + m["context"])))
    return found.select("doc_id", (1 - clean).alias("score"), "matches")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled part of the corpus."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    test = held_out(F.col("doc_id"), 5, 0)
    sample, weights = class_sample(docs, labels.where(~test), "toxic", SAMPLE_DOCS)
    sample = sample.checkpoint()
    automaton = TermAutomaton(learn_terms(distinct_texts(sample), weights))
    scored = score_toxicity(docs, automaton, *hit_evidence(sample, automaton, weights))
    return scored.select("doc_id", test.alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
