"""Surrogate keys: consecutive, ordered, and independent of partitioning or retries.

A global ``row_number()`` runs in a single task, and
``monotonically_increasing_id()`` alone changes with partitioning.  Instead
the new rows are range-partitioned on the ordering columns, sorted within
partitions and stored with their position (so a lost executor cannot
reshuffle them differently).  The rows of each stored partition are then
numbered from that position (``monotonically_increasing_id`` carries the
partition index in its upper bits and the position in its lower 33 bits),
and each partition's offset - the number of rows in the partitions before it
- comes from one small per-partition count.  Only those counts, one number
per partition, reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.session import COMPRESSION, shared_dir

_POSITION_BITS = 33


def _columns(order_by) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def hashed_order(key: str) -> list[Column]:
    """An ordering that spreads keys pseudo-randomly, with the key as tie-break.

    Used where keys must not be derivable from the natural key (dense natural
    ids would otherwise get keys equal to themselves).
    """
    return [F.xxhash64(F.col(key)), F.col(key)]


def assign_surrogate_keys(df: DataFrame, key_name: str, order_by, start_after: int = 0,
                          num_partitions: int | None = None) -> DataFrame:
    """Add ``key_name`` = ``start_after`` + rank of the row in ``order_by`` order (1-based).

    ``order_by`` must be unique per row for the ranks to be reproducible.
    """
    spark = df.sparkSession
    order = _columns(order_by)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(max(n, 1), *order).sortWithinPartitions(*order)
    path = shared_dir(spark, "keyed")
    ranged.withColumn("__rowid", F.monotonically_increasing_id()).write.parquet(path, compression=COMPRESSION)
    schema = ranged.schema.add("__rowid", "long")
    return _numbered(spark.read.schema(schema).parquet(path), ranged.columns, key_name, start_after)


def number_rows(pinned: DataFrame, key_name: str, start_after: int = 0) -> DataFrame:
    """Add consecutive keys after ``start_after`` in the frame's partition order.

    For keys that must be unique but need no particular order (fact rows,
    dead letters).  ``pinned`` must be a narrow transformation (filter,
    projection) of a checkpointed frame or of files, so that a recomputation
    sees the same rows in the same partitions.  No shuffle: one small count
    per partition gives each partition's offset.
    """
    return _numbered(pinned.withColumn("__rowid", F.monotonically_increasing_id()), pinned.columns, key_name, start_after)


def _numbered(tagged: DataFrame, columns: list[str], key_name: str, start_after: int) -> DataFrame:
    partition = F.shiftright(F.col("__rowid"), _POSITION_BITS)
    position = F.col("__rowid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    counts = dict(
        tagged.groupBy(partition.alias("p")).agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, running = [], 0
    for p in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(p, 0)
    if not offsets:
        return tagged.withColumn(key_name, F.lit(None).cast("bigint")).limit(0).select(key_name, *columns)
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]),
                          (partition + 1).cast("int"))
    key = (F.lit(start_after).cast("bigint") + offset + position + 1).alias(key_name)
    return tagged.select(key, *[F.col(c) for c in columns])


# Bits that tell which hashed ids are wanted; their number, and so what is broadcast, does not grow with the ids.
_ID_BITS = 25


def flag_possible(df: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """Add ``possible``: false only where ``column`` is surely not in the column of that name in ``wanted``.

    An id sets one of 2^25 bits, 64 to a broadcast row.  So a join of few ids with a large table shuffles the
    possible rows alone.
    """
    place = F.expr(f"shiftrightunsigned(xxhash64({column}), {64 - _ID_BITS + 6})")
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(xxhash64({column}), {64 - _ID_BITS}) & 63 as int))")
    places = wanted.groupBy(place.alias("__place")).agg(F.bit_or(bit).alias("__bits"))
    found = F.coalesce(F.col("__bits").bitwiseAND(bit) != 0, F.lit(False))
    return df.join(F.broadcast(places), place == F.col("__place"), "left").select(*df.columns, found.alias("possible"))


def possible_rows(df: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``column`` is in ``wanted``, and a few others, without a shuffle of ``df``."""
    return flag_possible(df, column, wanted).where("possible").drop("possible")


def max_key(df: DataFrame, key_name: str, ignore: tuple[int, ...] = (-1,)) -> int:
    """Largest existing key, ignoring placeholder members; 0 for an empty table."""
    row = df.filter(~F.col(key_name).isin(list(ignore))).agg(F.max(key_name)).first()
    return int(row[0]) if row and row[0] is not None else 0
