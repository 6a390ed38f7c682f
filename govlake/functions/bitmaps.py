"""Membership filters of fixed size, built on the executors and read in Python tasks.

A filter never misses a key that it was built from. It may let others through,
more of them the fuller it gets, so what passes still needs an exact step.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Places of a filter: 8 MB, whatever the number of keys.
BITS = 1 << 26


def key_filter(keys: DataFrame, key: Column, bits: int = BITS) -> Broadcast:
    """A filter over the 64-bit hashes ``key`` of all rows of ``keys``, sent to all executors."""
    place = key.bitwiseAND(F.lit(bits - 1)) + 1
    rows = keys.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bitmap"))
    out = np.zeros(max(bits // 8, 4096), np.uint8)
    for row in rows.toLocalIterator():
        out[(row.bucket - 1) * 4096 : row.bucket * 4096] = np.frombuffer(row.bitmap, np.uint8)
    return keys.sparkSession.sparkContext.broadcast((bits, out))


def may_hold(known: Broadcast, keys: np.ndarray) -> np.ndarray:
    """Which of the 64-bit hashes the filter may have been built from."""
    bits, places = known.value
    place = keys.view(np.uint64) & np.uint64(bits - 1)
    return (places[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0
