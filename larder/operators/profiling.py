"""Table profiles and key checks over arbitrary DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, keys: list[str], count_name: str = "row_count") -> DataFrame:
    """Key values occurring in more than one row, with their row count.

    Partial aggregation collapses a hot key to one row per map task before
    the shuffle, so a key holding a large share of rows does not pile up.
    """
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
            .filter(F.col(count_name) > 1))


def duplicated_key_count(df: DataFrame, keys: list[str], where=None) -> DataFrame:
    """One row, ``failed`` = number of non-NULL key values occurring more than once."""
    if where is not None:
        df = df.filter(where)
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    dup = duplicate_keys(df.filter(not_null).select(*keys), keys)
    return dup.agg(F.count(F.lit(1)).cast("bigint").alias("failed"))


def column_statistics(df: DataFrame, table_name: str, approximate: bool = False) -> DataFrame:
    """Row count, NULL count and distinct count for every column of a table.

    Each column is read by itself and counted by value (case and white space
    matter), so no row is ever repeated for other columns.  With
    ``approximate`` one pass over all columns fills fixed-size HyperLogLog++
    sketches instead, as planner statistics do.
    """
    if approximate:
        entries = [F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(c).isNull()).alias("null_count"),
                            F.approx_count_distinct(c, 0.02).alias("distinct_count")) for c in df.columns]
        counted = df.agg(F.count(F.lit(1)).alias("row_count"), F.array(*entries).alias("entries"))
        return counted.select("row_count", F.inline("entries")).select(
            F.lit(table_name).alias("table_name"), "column_name", "row_count", "null_count", "distinct_count")
    counts = None
    for c in df.columns:
        values = df.groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        none = F.lit(0).cast("bigint")
        column = values.agg(F.coalesce(F.sum("n"), none).alias("row_count"),
                            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), none).alias("null_count"),
                            F.count("value").alias("distinct_count"))
        column = column.select(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                               "row_count", "null_count", "distinct_count")
        counts = column if counts is None else counts.unionByName(column)
    return counts


def row_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """One row holding the row count of each named frame, in one job.

    Each frame is counted separately (Parquet footers answer plain counts),
    the counts are stacked and folded into one row by a conditional sum.
    """
    stacked = None
    for name, df in frames.items():
        part = df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("name"), "n")
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked.agg(*[
        F.sum(F.when(F.col("name") == name, F.col("n"))).cast("bigint").alias(name)
        for name in frames])
