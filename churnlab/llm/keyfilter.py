"""A fixed-size Bloom filter that lets tasks skip rows without a partner.

Its size does not depend on the data, so it can always be sent to every
executor.  It never misses a key; when it is too small for the number of keys
it only lets more rows through, and the join that follows settles them.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a filter: 8 MB, enough for some five million keys at 2 % false hits.
BITS = 1 << 26


def build(keys: DataFrame, column: str, bits: int = BITS) -> Broadcast:
    """A broadcast filter over a column of well-mixed 64-bit hashes; ``bits`` is a power of two."""
    key = F.col(column)
    probes = F.array(key.bitwiseAND(F.lit(bits - 1)), F.shiftrightunsigned(key, 32).bitwiseAND(F.lit(bits - 1)))
    words = (
        keys.select(F.explode(probes).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("set"))
        .toArrow()
    )
    table = np.zeros(bits // 64, dtype=np.int64)
    table[words["word"].to_numpy()] = words["set"].to_numpy()
    return keys.sparkSession.sparkContext.broadcast(table.view(np.uint64))


def hits(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the keys may be in the filter."""
    keys = keys.view(np.uint64)
    last = np.uint64(len(table) * 64 - 1)
    found = np.ones(len(keys), dtype=bool)
    for bit in (keys & last, (keys >> np.uint64(32)) & last):
        found &= (table[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1
    return found
