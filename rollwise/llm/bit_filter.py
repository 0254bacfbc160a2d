"""A set of 64-bit keys as a fixed number of bits, small enough for every task.

The filter may say yes for a key outside the set, never no for one inside.  Its
size does not depend on how many keys it holds, so it can always be sent to the
tasks; what passes is checked exactly later.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 23


class BitFilter:
    def __init__(self, words: np.ndarray):
        self.words = words

    def has(self, keys: np.ndarray) -> np.ndarray:
        slots = keys & np.uint64(SLOTS - 1)
        return (self.words[(slots >> np.uint64(6)).astype(np.int64)] >> (slots & np.uint64(63))) & np.uint64(1) > 0


def bit_filter(keys: DataFrame, key: Column) -> BitFilter:
    """The filter of all values of the bigint ``key``; null is in no filter."""
    slot = key.bitwiseAND(F.lit(SLOTS - 1)).cast("int")
    bit = F.expr("shiftleft(1L, slot & 63)")
    found = (
        keys.select(slot.alias("slot")).where("slot is not null")
        .groupBy(F.shiftright("slot", 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    )
    words = np.zeros(SLOTS >> 6, np.uint64)
    words[np.asarray(found["word"])] = np.asarray(found["bits"]).view(np.uint64)
    return BitFilter(words)
