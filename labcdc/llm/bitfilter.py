"""A bit filter of fixed size over a column of hashes.

It tells tasks which hashes cannot be in a table, so that most rows need not be
shuffled to join it.  Its size is a parameter and does not follow the data; a
table too large for it lets more rows through, and the join stays exact.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def build(hashes: DataFrame, column: str, size: int) -> np.ndarray:
    """The filter of ``2 ** size`` bits, put together on the executors; each hash sets two bits."""
    mask = F.lit((1 << size) - 1)
    places = F.array(F.col(column).bitwiseAND(mask), F.shiftrightunsigned(column, size).bitwiseAND(mask))
    words = (hashes.select(F.explode(places).alias("bit")).groupBy(F.shiftright("bit", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("value")))
    table = words.toArrow()  # at most 2 ** (size - 6) rows
    bits = np.zeros(1 << (size - 6), np.uint64)
    bits[table["word"].to_numpy()] = table["value"].to_numpy().view(np.uint64)
    return bits


def passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False where a hash (unsigned) is certainly not in the filter."""
    size = np.uint64(len(bits).bit_length() - 1 + 6)
    mask = (np.uint64(1) << size) - np.uint64(1)
    first, second = hashes & mask, (hashes >> size) & mask
    return ((bits[first >> np.uint64(6)] >> (first & np.uint64(63)))
            & (bits[second >> np.uint64(6)] >> (second & np.uint64(63))) & np.uint64(1)) == 1
