"""Word boundaries and word hashes of whole Arrow batches, computed on their UTF-8 bytes.

Text operators that look at every word of a corpus read the batch's own buffer
instead of making one Python string per word.  Nulls read as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Digits, ASCII letters and every byte of a non-ASCII character.
ALNUM = np.zeros(256, dtype=bool)
ALNUM[48:58] = ALNUM[65:91] = ALNUM[97:123] = ALNUM[128:] = True

#: Everything but space, tab, line feed, vertical tab, form feed and carriage return.
SOLID = np.ones(256, dtype=bool)
SOLID[32] = False
SOLID[9:14] = False

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def text_pieces(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = PIECE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of whole rows of about ``limit`` bytes of text.

    Yields the rows, the bytes of their texts and each text's bounds in them
    (one more than there are rows).  A longer text makes a piece of its own.
    """
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column))
        if not len(texts):
            continue
        if texts.null_count:
            texts = texts.fill_null("")
        ends = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4).astype(np.int64)
        buffer = texts.buffers()[2]
        data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, "right")) - 1)
            yield batch.slice(at, to - at), data[ends[at]:ends[to]], ends[at:to + 1] - ends[at]
            at = to


def word_spans(data: np.ndarray, bounds: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each maximal run of ``kind`` bytes within a text, and each text's first word number."""
    inside = kind[data]
    starts, stops = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    starts[cuts] = inside[cuts]
    stops[cuts - 1] = inside[cuts - 1]
    begin = np.flatnonzero(starts)
    return begin, np.flatnonzero(stops) + 1, np.searchsorted(begin, bounds)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
        table[0] = 1
        table = _powers[base] = np.multiply.accumulate(table)
    return table[:n]


def running_hash(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which :func:`span_hashes` takes the hash of any span."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash of the bytes of each span, whatever its place."""
    inverse = _power_table(_INVERSE, len(sums))
    return mixed((sums[stops] - sums[starts]) * inverse[starts] + (stops - starts).astype(np.uint64))


def text_hash(word: str) -> int:
    """The hash that :func:`span_hashes` gives ``word``."""
    data = np.frombuffer(word.encode(), np.uint8)
    return int(span_hashes(running_hash(data), np.array([0]), np.array([len(data)]))[0])
