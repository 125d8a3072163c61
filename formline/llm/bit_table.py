"""Bit tables of fixed size that tell which hashes may be in a set, however large the set is."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a table, a power of two: 8 MB.
BITS = 1 << 26


def table_of(hashes: DataFrame, code: Column) -> np.ndarray:
    """The table of all hashes in ``code``. The driver receives at most BITS / 64 rows."""
    place = code.bitwiseAND(BITS - 1)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63).cast("int"))
    filled = hashes.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(BITS // 64, dtype=np.int64)
    table[filled["at"].to_numpy()] = filled["bits"].to_numpy()
    return table.view(np.uint8)


def held(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the table's set; False is certain."""
    places = codes.view(np.int64) & (BITS - 1)
    return (table[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)
