"""A fixed-size filter of hash values that occur more than once."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The filter has 2 ** 27 bits (16 MB), however many values there are; a fuller
#: one only lets more values through that occur once.
_BITS = 27


def repeated_values(counts: DataFrame) -> Broadcast:
    """The filter for ``counts (hash, n)``, to be summed up by ``hash``."""
    again = counts.groupBy("hash").agg(F.sum("n").alias("n")).where("n > 1")
    slot = F.shiftrightunsigned("hash", 64 - _BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - _BITS}) & 63 as int))")
    filled = again.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    words = np.zeros(1 << (_BITS - 6), np.int64)
    words[filled.column("word").to_numpy()] = filled.column("bits").to_numpy()
    return counts.sparkSession.sparkContext.broadcast(words.view(np.uint8))


def may_repeat(values: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """False only for hashes that occur once."""
    slot = (values >> np.uint64(64 - _BITS)).astype(np.int64)
    return (seen[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)
