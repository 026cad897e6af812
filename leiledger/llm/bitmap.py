"""A bitmap of fixed size that tells tasks which hashes cannot matter."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 26


def hash_bitmap(hashes: DataFrame, column: str) -> np.ndarray:
    """One bit per value of the leading bits of ``column`` (long); the driver gets at most 2^20 rows."""
    words = (hashes.select(F.shiftrightunsigned(column, 64 - BITS).alias("spot"))
             .groupBy(F.expr("spot >> 6").alias("at"))
             .agg(F.expr("bit_or(1L << cast(spot & 63 as int))").alias("bits"))).toPandas()
    bitmap = np.zeros(1 << (BITS - 6), np.int64)
    bitmap[words["at"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return bitmap.view(np.uint8)


def may_hold(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Positions of the unsigned hashes whose bit is set."""
    spot = hashes >> np.uint64(64 - BITS)
    return np.flatnonzero((bitmap[spot >> np.uint64(3)] >> (spot & np.uint64(7)).astype(np.uint8)) & 1)
