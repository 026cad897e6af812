"""Tokens per section of a document, from one encoding of the whole text.

Encoding sections one by one gives other tokens at their edges than the model will
see.  Here the whole text is encoded once and every token keeps its place in the
text; token spans are then joined to section spans.  A token that crosses a border
belongs to the section that holds most of its bytes, the earlier one of equals.

Sections are lines, each with the line break that ends it.  Null and empty texts
have no sections.  Texts of any length are encoded whole.  Other columns of the
documents play no part, whatever their names.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How the vocabulary splits text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space so long that the pattern's look-ahead would exhaust its stack.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


class Encoder:
    """Encodes texts as the vocabulary's own encoder does, also those with very long white space."""

    def __init__(self, ranks: dict[bytes, int]):
        self._words = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._piece = tiktoken.Encoding("piece", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def encode_ordinary(self, text: str) -> list[int]:
        tokens, at = [], 0
        for space in LONG_SPACE.finditer(text):
            # The pattern makes one piece of white space up to its last character, which goes with what follows.
            end = space.end() - (space.end() < len(text))
            tokens += self._words.encode_ordinary(text[at:space.start()])
            tokens += self._piece.encode_ordinary(text[space.start():end])
            at = end
        return tokens + self._words.encode_ordinary(text[at:])


def load_encoding(path: str) -> tuple[Encoder, np.ndarray]:
    """The encoder of a rank file, and the bytes of each token."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    sizes[list(ranks.values())] = list(map(len, ranks))
    return Encoder(ranks), sizes


def tokens_by_section(ends: np.ndarray, sections: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens that each section owns, and how many of them reach into another one.

    ``ends`` are the tokens' ends and ``sections`` the sections' ends in the same text.
    """
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    first = np.searchsorted(sections, starts, "right")
    last = np.searchsorted(sections, ends, "left")
    owner, crossing = first.copy(), np.flatnonzero(first < last)
    for t in crossing.tolist():
        cuts = np.concatenate([[starts[t]], sections[first[t]:last[t]], [ends[t]]])
        owner[t] += int(np.diff(cuts).argmax())
    n = len(sections)
    return np.bincount(owner, minlength=n), np.bincount(owner[crossing], minlength=n)


def section_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, section, n_bytes, n_tokens, n_crossing) for every line of every document."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, sizes = load_encoding(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part, parts = batch.slice(at, 256), []
                for row, text in enumerate(part.column(1).to_pylist()):
                    if text:
                        data = np.frombuffer(text.encode(), np.uint8)
                        lines = np.union1d(np.flatnonzero(data == 10) + 1, [len(data)])
                        ends = np.cumsum(sizes[encoding.encode_ordinary(text)])
                        owned, crossing = tokens_by_section(ends, lines)
                        parts.append((np.full(len(lines), row), np.arange(len(lines)),
                                      np.diff(lines, prepend=0), owned, crossing))
                if parts:
                    row, *columns = map(np.concatenate, zip(*parts))
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0).take(pa.array(row)), *map(pa.array, columns)],
                        ["doc_id", "section", "n_bytes", "n_tokens", "n_crossing"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, section long, n_bytes long, n_tokens long, n_crossing long")


def document_section_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens each line of each document takes up in the model's input."""
    return section_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"))
