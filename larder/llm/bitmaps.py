"""Bitmaps of fixed size that tell tasks which of many hashes are in a set.

Two hashes may share a bit, so a bitmap finds every member and a few others.  Its size does not grow with the set.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 25


def empty_bitmap() -> np.ndarray:
    return np.zeros(1 << BITS - 6, np.uint64)


def in_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots = hashes >> np.uint64(64 - BITS)
    return (bitmap[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)


def to_bitmap(df: DataFrame, hashes: Column) -> np.ndarray:
    """The bitmap of a long column of hashes."""
    slot = F.shiftrightunsigned("hash", 64 - BITS)
    filled = df.select(hashes.alias("hash")).groupBy(F.shiftright(slot, 6).alias("place")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - BITS}) & 63 as int))")).alias("bits")).toArrow()
    bitmap = empty_bitmap()
    bitmap[filled.column("place").to_numpy()] = filled.column("bits").to_numpy().view(np.uint64)
    return bitmap


def prefilter(df: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``column`` is in ``wanted``, and a few others, without a shuffle of ``df``.

    For a join of a few wide rows: most rows that match nothing are gone before the shuffle.
    """
    bitmap, columns = to_bitmap(wanted, F.xxhash64(column)), df.columns

    def keep(batches):
        for batch in batches:
            mask = in_bitmap(bitmap, batch.column("__hash").to_numpy().view(np.uint64))
            yield batch.filter(pa.array(mask)).select(columns)
    return df.withColumn("__hash", F.xxhash64(column)).mapInArrow(keep, df.schema)
