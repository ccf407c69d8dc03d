"""Fixed-size bitmaps of 64-bit hashes, to dismiss most rows before a join.

Spark builds the bitmap, and its size is chosen by the caller, not by the data: a set too
large for it only lets more rows through to the join, which decides.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_PER_ROW = 32768  # of bitmap_construct_agg


def hash_bitmap(df: DataFrame, column: str, bits: int) -> np.ndarray:
    """The bitmap of a column's hashes; ``bits`` is a power of two from 2 ** 16."""
    slot = F.shiftrightunsigned(column, 64 - (bits.bit_length() - 1))
    rows = (
        df.select(F.floor(slot / BITS_PER_ROW).alias("row"), (slot % BITS_PER_ROW).alias("bit"))
        .groupBy("row")
        .agg(F.bitmap_construct_agg("bit").alias("bits"))
    )
    bitmap = np.zeros(bits // 8, np.uint8)
    for row in rows.toLocalIterator():
        part = np.frombuffer(row["bits"], np.uint8)
        bitmap[row["row"] * BITS_PER_ROW // 8 :][: len(part)] = part
    return bitmap


def in_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may be in the set; those outside the bitmap are certainly not."""
    slot = hashes >> np.uint64(64 - ((8 * len(bitmap)).bit_length() - 1))
    return (bitmap[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 > 0
