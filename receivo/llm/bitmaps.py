"""Bitmaps of fixed size that tell tasks which 64-bit ids may be in a table of any size."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_BITS = 28                   # at most 2 ** 28 bits, 32 MB
BITS_PER_ID = 16


@dataclass
class Bitmap:
    """One bit for all ids that begin with the same bits."""

    cells: np.ndarray
    bits: int

    def holds(self, ids: np.ndarray) -> np.ndarray:
        """Whether each id may be in the table; false only if it isn't."""
        at = ids >> np.uint64(64 - self.bits)
        return (self.cells[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def id_bitmap(table: DataFrame) -> Bitmap:
    """The ids of `table` (id, evenly spread hashes) as a bitmap; a full one holds every id."""
    bits = int(np.clip(np.ceil(np.log2(BITS_PER_ID * table.count() + 1)), 10, MOST_BITS))
    bit = F.shiftrightunsigned("id", 64 - bits).bitwiseAND(63).cast("int")
    found = table.select(
        F.shiftrightunsigned("id", 70 - bits).alias("cell"),
        F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("bit"),
    ).groupBy("cell").agg(F.bit_or("bit").alias("bits")).toArrow()
    cells = np.zeros(1 << (bits - 6), np.uint64)
    cells[found["cell"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return Bitmap(cells, bits)
