"""Labelled samples and held-out parts for the models that learn from the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document belongs to the part that nothing is learned from; false for a null doc_id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def _within(share: Column | float) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit("sample"), "doc_id"), 11) < (F.lit(share) * (1 << 53)).cast("long")


def class_shares(rows: DataFrame, label: str, most: int) -> dict:
    """The share of each label's rows that makes about ``most`` in all: rare labels whole, common ones equally many."""
    counts = sorted(((r["n"], r[label]) for r in rows.where(F.col(label).isNotNull()).groupBy(label)
                     .agg(F.count(F.lit(1)).alias("n")).collect()))
    shares, left = {}, most
    for i, (n, value) in enumerate(counts):
        taken = min(n, left / (len(counts) - i))
        shares[value] = taken / n
        left -= taken
    return shares


def in_class_share(label: str, shares: dict) -> Column:
    """A filter on doc_id and ``label`` that keeps each label's share."""
    if not shares:
        return F.lit(False)
    return _within(F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col(label)])


def class_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> tuple[DataFrame, dict[int, float]]:
    """(doc_id, text, label) of about ``most`` labelled documents, rare labels whole, and what a row of each label stands for.

    The weights are relative to the label that the largest share was taken of.
    """
    labels = labels.select("doc_id", F.col(label).cast("int").alias("label"))
    shares = class_shares(labels, "label", most)
    chosen = F.broadcast(labels.where(in_class_share("label", shares)))  # about ``most`` rows without texts
    return (docs.select("doc_id", F.col("text").cast("string")).join(chosen, "doc_id"),
            {value: max(shares.values()) / share for value, share in shares.items()})

