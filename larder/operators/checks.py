"""Warehouse publish checks and source rule checks.

Every check returns counts, never rows: each is an aggregate (or an anti-join
followed by a count), and a report stacks the one-row results.  Key checks
count duplicated key values, not rows.  A rule on a NULL value that cannot be
decided passes, except where a NULL key is itself the failure (a fact key
that resolves to nothing).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.dates import date_key
from larder.operators.profiling import duplicated_key_count

PASS = "PASS"
FAIL = "FAIL"


def named(check_name: str, failed: DataFrame) -> DataFrame:
    return failed.select(F.lit(check_name).alias("check_name"),
                         F.col("failed").cast("bigint").alias("failed"))


def with_status(report: DataFrame) -> DataFrame:
    return report.withColumn(
        "status", F.when(F.col("failed") == 0, F.lit(PASS)).otherwise(F.lit(FAIL)))


def stack(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def orphan_count(child: DataFrame, key: str, parent: DataFrame, parent_key: str | None = None
                 ) -> DataFrame:
    """One row: ``failed`` = child rows whose ``key`` matches no parent row (NULL fails).

    Child keys are counted first, so a hot key crosses the shuffle as one row
    per task and the anti-join sees each key once.
    """
    parent_keys = parent.select(F.col(parent_key or key).alias(key)).distinct()
    per_key = child.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return (per_key.join(parent_keys, key, "left_anti")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("failed")))


def count_where(df: DataFrame, condition: Column) -> DataFrame:
    """One row: ``failed`` = rows where ``condition`` is true (NULL passes)."""
    return df.agg(F.count_if(F.coalesce(condition, F.lit(False))).alias("failed"))


def amount_mismatch(fact: DataFrame) -> DataFrame:
    """Facts where ``round(quantity * unit_price, 2) <> round(line_amount, 2)``."""
    expected = F.round(F.col("quantity").cast("decimal(10,0)") * F.col("unit_price"), 2)
    return count_where(fact, expected != F.round(F.col("line_amount"), 2))


def future_dates(fact: DataFrame, as_of: dt.date) -> DataFrame:
    """Facts dated after ``as_of``; facts dated ``as_of`` pass."""
    return count_where(fact, F.col("date_key") > date_key(F.lit(as_of)))


def quality_report(fact: DataFrame, dim_customer: DataFrame, as_of: dt.date) -> DataFrame:
    """Four publish checks, worst first, then by name."""
    report = stack([
        named("fact_sales.no_orphan_customers",
               orphan_count(fact, "customer_key", dim_customer)),
        named("dim_customer.one_current_per_id",
               duplicated_key_count(dim_customer, ["customer_id"], F.col("is_current"))),
        named("fact_sales.amount_consistency", amount_mismatch(fact)),
        named("fact_sales.no_future_dates", future_dates(fact, as_of)),
    ])
    return with_status(report).orderBy(F.col("failed").desc(), F.col("check_name"))


def unique_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Duplicated keys of every warehouse table, one row per check."""
    return with_status(stack([
        named("dim_date.date_key", duplicated_key_count(tables["dim_date"], ["date_key"])),
        named("dim_store.store_id", duplicated_key_count(tables["dim_store"], ["store_id"])),
        named("dim_product.current_product_id",
               duplicated_key_count(tables["dim_product"], ["product_id"], F.col("is_current"))),
        named("dim_customer.one_current_per_id",
               duplicated_key_count(tables["dim_customer"], ["customer_id"], F.col("is_current"))),
        named("dim_promotion.promotion_id",
               duplicated_key_count(tables["dim_promotion"], ["promotion_id"])),
        named("fact_sales.order_line_id",
               duplicated_key_count(tables["fact_sales"], ["order_line_id"])),
    ]))


FACT_REFERENCES = (
    ("date_key", "dim_date"),
    ("customer_key", "dim_customer"),
    ("product_key", "dim_product"),
    ("store_key", "dim_store"),
    ("promotion_key", "dim_promotion"),
)


def fact_foreign_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Fact rows per key column that point at no dimension row."""
    fact = tables["fact_sales"]
    return stack([named(f"fact_sales.{col}", orphan_count(fact, col, tables[dim]))
                  for col, dim in FACT_REFERENCES])
