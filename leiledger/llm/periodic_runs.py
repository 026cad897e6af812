"""Find stretches of words that repeat themselves over and over, and collapse them to one period.

A run is a stretch of words with smallest period q, at least ``LEAST_PERIODS`` * q
and ``LEAST_WORDS`` words long, that no neighbouring word extends with the same
period.  Runs are found exactly:

1. Recompression turns the words of each text into a run-length grammar: blocks of
   one symbol get a name, then neighbouring pairs do, and so on until one symbol is
   left.  Whether two neighbours stay apart depends on these two alone, so equal
   stretches get equal names except at their edges.
2. For each period q, a run holds q apart equal words over a stretch long enough to
   contain one whole cell of a grid; grids of all periods together have about
   n log n cells.  Cells whose first, middle and last word are equal to the word q
   later are candidates.
3. The grammar tells in a logarithmic number of steps how far a candidate extends
   to both sides: two places are compared symbol by symbol only until both stand at
   the edge of larger symbols.

Texts are read whole, each by one task, with memory in proportion to their length.
Nulls read as empty texts, which have no run; equal rows get equal results.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .textbytes import mixed, text_pieces

LEAST_WORDS = 24
LEAST_PERIODS = 3
#: Grid cells looked at together.
CELLS = 1 << 20


class Level(NamedTuple):
    """One string of the grammar and how its symbols make up the next, shorter one."""
    symbol: np.ndarray
    #: Whether a symbol is the first one of its parent.
    head: np.ndarray
    #: Symbols that are sure to be equal after this one, itself included, if its like is met.
    jump: np.ndarray
    parent: np.ndarray
    #: First child of each parent.
    child: np.ndarray


def _level(symbol: np.ndarray, head: np.ndarray, blocks: bool) -> Level:
    child = np.flatnonzero(head)
    parent = np.cumsum(head) - 1
    jump = np.append(child, len(symbol))[parent + 1] - np.arange(len(symbol)) if blocks else np.ones(len(symbol), np.int64)
    return Level(symbol, head, jump, parent, child)


def grammar(symbol: np.ndarray) -> list[Level]:
    """The levels of the run-length grammar of ``symbol``; negative symbols are unique and never joined to others."""
    levels, names, turn = [], int(symbol.max(initial=0)) + 1, 0
    while True:
        inner = symbol >= 0
        if not (inner[:-1] & inner[1:]).any():
            return levels
        head = np.concatenate([[True], symbol[1:] != symbol[:-1]])
        if not head.all():
            level = _level(symbol, head, True)
            levels.append(level)
            symbol, length = symbol[level.child], level.jump[level.child]
            long = np.flatnonzero(length > 1)
            _, name = np.unique(symbol[long] * (length.max() + 1) + length[long], return_inverse=True)
            symbol[long] = names + name
            names += int(name.max()) + 1
            inner = symbol >= 0
        turn += 1
        side = mixed(symbol.astype(np.uint64) + np.uint64(turn << 40)) >> np.uint64(63) > 0
        pair = [(inner & (side == s))[:-1] & (inner & (side != s))[1:] for s in (False, True)]
        pair = max(pair, key=np.count_nonzero)
        at = np.flatnonzero(pair)
        if len(at):
            level = _level(symbol, np.concatenate([[True], ~pair]), False)
            levels.append(level)
            _, name = np.unique(symbol[at] * np.int64(names) + symbol[at + 1], return_inverse=True)
            symbol = symbol[level.child]
            symbol[level.parent[at]] = names + name
            names += int(name.max()) + 1


def mirrored(levels: list[Level]) -> list[Level]:
    """The same grammar read from right to left."""
    made = []
    for level in levels:
        last = np.append(level.head[1:], True)
        blocks = bool((level.jump > 1).any())
        made.append(_level(level.symbol[::-1], last[::-1], blocks))
    return made


def common_extension(levels: list[Level], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """How many symbols from ``i`` and ``j`` on are equal, for each pair of different places."""
    a, b = i.copy(), j.copy()
    differ = np.full(len(a), -1)
    live = np.arange(len(a))
    for k, level in enumerate(levels):
        inside = live
        while True:
            inside = inside[~(level.head[a[inside]] & level.head[b[inside]])]
            same = level.symbol[a[inside]] == level.symbol[b[inside]]
            differ[inside[~same]] = k
            inside = inside[same]
            if not len(inside):
                break
            step = np.minimum(level.jump[a[inside]], level.jump[b[inside]])
            a[inside] += step
            b[inside] += step
        live = live[differ[live] < 0]
        a[live], b[live] = level.parent[a[live]], level.parent[b[live]]
    for k in range(len(levels) - 1, -1, -1):
        level = levels[k]
        at = np.flatnonzero(differ > k)
        a[at], b[at] = level.child[a[at]], level.child[b[at]]
        at = at[level.symbol[a[at]] == level.symbol[b[at]]]
        step = np.minimum(level.jump[a[at]], level.jump[b[at]])
        a[at] += step
        b[at] += step
    return a - i


def _candidates(symbol: np.ndarray, first: np.ndarray, n: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Text, place and period of the grid cells that may lie in a run; texts have ``n`` words from ``first`` on."""
    periods = n // LEAST_PERIODS * (n >= LEAST_WORDS)
    text = np.repeat(np.arange(len(n)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    # At least this many words of a run equal the one a period later; any such stretch holds a whole cell of half that.
    size = np.maximum(LEAST_WORDS - period, (LEAST_PERIODS - 1) * period) // 2
    cells = (n[text] - period) // size
    upto = np.cumsum(cells)
    start = 0
    while start < len(text):
        done = upto[start] - cells[start]
        stop = max(start + 1, int(np.searchsorted(upto, done + CELLS, "right")))
        of = np.repeat(np.arange(start, stop), cells[start:stop])
        at = first[text[of]] + (np.arange(len(of)) + done - (upto - cells)[of]) * size[of]
        for half in range(3):
            place = at + (size[of] - 1) * half // 2
            equal = symbol[place] == symbol[place + period[of]]
            of, at = of[equal], at[equal]
        yield text[of], at, period[of]
        start = stop


class Runs(NamedTuple):
    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def find_runs(words: np.ndarray, bounds: np.ndarray) -> Runs:
    """All runs of the texts whose word numbers lie in ``words`` between ``bounds``, by text, start and period."""
    n = np.diff(bounds)
    first = bounds[:-1] + np.arange(1, len(bounds))
    symbol = np.full(len(words) + len(bounds), -1, np.int64)
    symbol[np.arange(len(words)) + np.repeat(np.arange(1, len(bounds)), n)] = words
    edges = np.append(0, first + n)
    symbol[edges] = -1 - np.arange(len(edges))
    found = [np.zeros((4, 0), np.int64)]
    forward = None
    for text, at, period in _candidates(symbol, first, n):
        if not len(at):
            continue
        if forward is None:
            forward = grammar(symbol)
            backward = mirrored(forward)
        after = common_extension(forward, at, at + period)
        last = len(symbol) - 1
        before = common_extension(backward, last - (at - 1), last - (at + period - 1))
        length = before + after + period
        run = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.append(np.stack([text, at - before - first[text], length, period])[:, run])
    text, start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort([period, length, start, text])
    text, start, length, period = (x[order] for x in (text, start, length, period))
    # The same stretch is also found with multiples of its smallest period.
    new = np.ones(len(text), bool)
    new[1:] = (np.diff(text) != 0) | (np.diff(start) != 0) | (np.diff(length) != 0)
    text, start, length, period = (x[new] for x in (text, start, length, period))
    order = np.lexsort([period, start, text])
    return Runs(*(x[order] for x in (text, start, length, period)))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed): the runs of each text and its words without what repeats a run's first period.

    ``runs`` holds start (word number from 0), length and period in words, sorted by
    start and period; ``collapsed`` joins the words that are left by one space.
    """
    kind = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _ in text_pieces(batches):
            split = pc.ascii_split_whitespace(pc.fill_null(rows.column("text"), ""))
            parts = split.flatten()
            solid = pc.not_equal(parts, "")
            upto = np.append(0, np.cumsum(solid.to_numpy(zero_copy_only=False)))
            bounds = upto[np.append(0, np.cumsum(pc.list_value_length(split).to_numpy()))]
            words = parts.filter(solid)
            runs = find_runs(words.dictionary_encode().indices.to_numpy().astype(np.int64), bounds)
            start = bounds[runs.text] + runs.start
            size = len(words) + 1
            gone = np.cumsum(np.bincount(start + runs.period, minlength=size)
                             - np.bincount(start + runs.length, minlength=size))[:-1] > 0
            left = np.append(0, np.cumsum(~gone))[bounds]
            kept = pa.ListArray.from_arrays(pa.array(left.astype(np.int32)), words.filter(pa.array(~gone)))
            of_text = np.searchsorted(runs.text, np.arange(len(rows) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"),
                 pa.ListArray.from_arrays(pa.array(of_text), pa.StructArray.from_arrays(
                     [pa.array(x) for x in (runs.start, runs.length, runs.period)], fields=list(kind))),
                 pc.binary_join(kept, " ")], ["doc_id", "runs", "collapsed"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        run, f"doc_id {doc_id}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
