"""Approximate nearest neighbours by multiprobe p-stable hashing.

Each of several hash tables projects a vector on a few random Gaussian directions
and cuts every projection into slots of equal width; the slots name the bucket.
Near vectors mostly share a bucket or fall just across a slot's border, so a query
also visits the buckets around its own, likeliest first: crossing a near border
costs little, and sets of crossings are tried in the order of their expected cost.
Every vector found in any table is ranked by its exact distance.  A query for which
the tables hold too few vectors, as one far from all others, is compared with every
vector instead, so each query gets as many neighbours as there are.

The slot width follows the distances in a bounded sample; all vectors are indexed.
Buckets are dealt to groups by hash, and groups that hold too many entries are
split, so a very common vector does not fill one task.  Vectors that are null,
zero or hold null or non-finite components take no part, as do rows without an ID.
Vectors are compared with those of the same length only.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TABLES = 16
DIRECTIONS = 5
PROBES = 90
#: Slot width as a share of the median distance in the sample.
SLOT = 0.7
SAMPLE_ROWS = 500
GROUP_ENTRIES = 16384
#: Queries that are compared with a block of all vectors at a time.
BLOCK_QUERIES = 1024


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) of the rows that take part."""
    vector = F.col("embedding").cast("array<double>")
    finite = lambda x: x.isNotNull() & (F.abs(x) < float("inf"))  # NaN is above infinity
    return (vectors.select(F.col("vec_id").cast("long"), vector.alias("vector"))
            .where(F.col("vec_id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)))


def border_sets(directions: int, most: int) -> list[tuple[int, ...]]:
    """Sets of slot borders to cross, by expected cost.

    Borders are numbered by distance from the query; ``j`` and its mirror image
    are the two borders of one slot, so no set holds both.
    """
    m = directions
    cost = [j * (j + 1) / (4 * (m + 1) * (m + 2)) if j <= m else
            1 - (2 * m + 1 - j) / (m + 1) + (2 * m + 1 - j) * (2 * m + 2 - j) / (4 * (m + 1) * (m + 2))
            for j in range(1, 2 * m + 1)]
    heap, found = [(cost[0], (0,))], []
    while heap and len(found) < most:
        total, borders = heapq.heappop(heap)
        if not any(2 * m - 1 - j in borders for j in borders):
            found.append(borders)
        last = borders[-1]
        if last + 1 < 2 * m:
            heapq.heappush(heap, (total - cost[last] + cost[last + 1], (*borders[:-1], last + 1)))
            heapq.heappush(heap, (total + cost[last + 1], (*borders, last + 1)))
    return found


class SlotHashes:
    """Bucket codes of vectors in every table; a code also names the table and the vector's length."""

    def __init__(self, width: float, tables: int = TABLES, directions: int = DIRECTIONS, probes: int = PROBES):
        self.width, self.tables, self.directions = width, tables, directions
        self.borders = border_sets(directions, probes)

    def _slots(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rng = np.random.default_rng(x.shape[1])
        directions = rng.normal(size=(x.shape[1], self.tables * self.directions))
        place = (x @ directions / self.width + rng.uniform(size=directions.shape[1]))
        place = place.reshape(len(x), self.tables, self.directions)
        factors = rng.integers(-2**63, 2**63 - 1, (self.tables, self.directions), dtype=np.int64) | 1
        return np.floor(place), place - np.floor(place), factors

    def _names(self, length: int) -> np.ndarray:
        """A random number for every table, so that no code of one length or table means another's bucket."""
        return np.random.default_rng((length, 1)).integers(-2**63, 2**63 - 1, self.tables)

    def buckets(self, x: np.ndarray) -> np.ndarray:
        """One code per vector and table."""
        slots, _, factors = self._slots(x)
        return (slots.astype(np.int64) * factors).sum(axis=2) + self._names(x.shape[1])

    def probes(self, x: np.ndarray) -> np.ndarray:
        """The codes that each vector's search visits, own buckets first."""
        slots, inside, factors = self._slots(x)
        own = (slots.astype(np.int64) * factors).sum(axis=2) + self._names(x.shape[1])
        order = np.argsort(np.concatenate([inside, 1 - inside], axis=2), axis=2)
        steps = np.take_along_axis(np.broadcast_to(np.concatenate([-factors, factors], axis=1), order.shape), order, 2)
        around = [own + steps[:, :, list(borders)].sum(axis=2) for borders in self.borders]
        return np.stack([own, *around], axis=2).reshape(len(x), -1)


def slot_width(rows: DataFrame) -> float:
    """``SLOT`` times the median distance between up to ``SAMPLE_ROWS`` vectors of the commonest length."""
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toPandas()["vector"]
    if not len(sample):
        return 1.0
    length = sample.map(len).mode()[0]
    x = np.stack(sample[sample.map(len) == length])
    apart = np.sqrt(np.maximum(0, ((x[:, None] - x[None]) ** 2).sum(axis=2)))
    return float(SLOT * np.median(apart[apart > 0])) if (apart > 0).any() else 1.0


def _by_length(frames: Iterable[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    for frame in frames:
        for _, part in frame.groupby(frame["vector"].map(len)):
            for at in range(0, len(part), 1024):
                yield part.iloc[at:at + 1024], np.stack(part["vector"].iloc[at:at + 1024])


def _closest(query: int, vector: np.ndarray, ids: np.ndarray, vectors: np.ndarray, count: int) -> pd.DataFrame:
    apart = np.sqrt(((vectors - vector) ** 2).sum(axis=1))
    best = np.lexsort((ids, apart))[:count]
    return pd.DataFrame({"query_id": query, "vec_id": ids[best], "score": apart[best]})


def _best(found: DataFrame, count: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
            .withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score"))


def nearest_of_all(rows: DataFrame, queries: DataFrame, count: int) -> DataFrame:
    """What :func:`nearest` gives, by comparing each query with every row of its length, block by block."""
    blocks = max(1, -(-rows.count() // GROUP_ENTRIES))
    shares = max(1, -(-queries.count() // BLOCK_QUERIES))
    dealt = lambda column, parts: F.pmod(F.xxhash64(column, "vector"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    keys = [F.size("vector").alias("length"), "block", "share"]
    table = rows.withColumn("block", dealt("vec_id", blocks)).withColumn("share", every(shares))
    asked = (queries.withColumnRenamed("vec_id", "query_id").withColumn("share", dealt("query_id", shares))
             .withColumn("block", every(blocks)))

    def search(found: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(found) and len(asked):
            ids, vectors = found["vec_id"].to_numpy(), np.stack(found["vector"])
            for query, vector in zip(asked["query_id"], asked["vector"]):
                other = ids != query
                out.append(_closest(query, vector, ids[other], vectors[other], count))
        return pd.concat(out[1:] or out)

    return _best(table.select(*keys, "vec_id", "vector").groupBy("length", "block", "share")
                 .cogroup(asked.select(*keys, "query_id", "vector").groupBy("length", "block", "share"))
                 .applyInPandas(search, "query_id long, vec_id long, score double"), count)


def nearest(rows: DataFrame, queries: DataFrame, count: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): ``count`` near other rows for each query, or all if there are fewer.

    They are ranked by Euclidean distance.  Both tables have vec_id and vector, as :func:`usable` gives them.
    """
    hashes = SlotHashes(slot_width(rows))
    lengths = rows.groupBy(F.size("vector").alias("length")).agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    total = lengths.agg(F.sum("rows")).first()[0] or 0
    groups = max(1, -(-total * hashes.tables // GROUP_ENTRIES))

    def entries(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part, x in _by_length(frames):
            codes = hashes.buckets(x)
            out = part.loc[part.index.repeat(hashes.tables)].assign(code=codes.ravel())
            yield out.assign(group=out["code"] % groups)

    def visits(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part, x in _by_length(frames):
            for vec_id, vector, codes in zip(part["vec_id"], part["vector"], hashes.probes(x)):
                codes = np.unique(codes)
                of = codes % groups
                codes = codes[np.argsort(of, kind="stable")]
                group, first = np.unique(np.sort(of), return_index=True)
                yield pd.DataFrame({"query_id": vec_id, "vector": [vector] * len(group),
                                    "codes": np.split(codes, first[1:]), "group": group})

    table = rows.mapInPandas(entries, "vec_id long, vector array<double>, code long, group long")
    parts = table.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / GROUP_ENTRIES).cast("int").alias("parts")).checkpoint()
    table = table.join(parts, "group").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts").cast("int"))
    asked = (queries.mapInPandas(visits, "query_id long, vector array<double>, codes array<long>, group long")
             .join(parts, "group").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))

    def search(found: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values("code", kind="stable")
        code, ids = found["code"].to_numpy(), found["vec_id"].to_numpy()
        # Shorter vectors are filled up; a query's codes only lead to vectors of its own length.
        width = found["vector"].map(len).max()
        vectors = np.stack([v if len(v) == width else np.pad(v, (0, width - len(v))) for v in found["vector"]])
        out = []
        for query, vector, codes in zip(asked["query_id"], asked["vector"], asked["codes"]):
            low, high = np.searchsorted(code, codes, "left"), np.searchsorted(code, codes, "right")
            at = np.concatenate([np.arange(a, b) for a, b in zip(low, high)])
            at = at[np.unique(ids[at], return_index=True)[1]]
            at = at[ids[at] != query]
            if len(at):
                out.append(_closest(query, vector, ids[at], vectors[at, :len(vector)], count))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = (table.select("group", "part", "vec_id", "vector", "code").groupBy("group", "part")
             .cogroup(asked.select("group", "part", "query_id", "vector", "codes").groupBy("group", "part"))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    found = _best(found, count).checkpoint()
    # A query may count itself among the rows of its length; then all of those few rows are looked at once more.
    short = (queries.withColumn("length", F.size("vector")).join(lengths, "length")
             .join(found.groupBy(F.col("query_id").alias("vec_id")).agg(F.count(F.lit(1)).alias("found")), "vec_id", "left")
             .where(F.coalesce("found", F.lit(0)) < F.least(F.lit(count), "rows")).select("vec_id", "vector").checkpoint())
    if short.isEmpty():
        return found
    return (found.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti")
            .unionByName(nearest_of_all(rows, short, count)))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all embeddings."""
    rows = usable(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return nearest(rows, rows.where(F.col("vec_id") % 100 == 0))
