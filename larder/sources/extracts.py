"""Typed reads of the operational extracts.

Every extract is read under its declared schema instead of an inferred one, so
a drifted file fails at read time and downstream types never depend on the
writer.  Column pruning and filter pushdown reach the Parquet scan because
callers select and filter on the returned frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.sources import schemas


def read_extract(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one extract ``<source_dir>/<name>.parquet`` under its declared schema."""
    schema = schemas.EXTRACTS[name]
    return spark.read.schema(schema).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


class Extracts:
    """Lazy accessors for the extracts of one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def table(self, name: str) -> DataFrame:
        return read_extract(self.spark, self.source_dir, name)

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def customer_snapshots(self) -> DataFrame:
        return self.table("customer_snapshots")

    @property
    def stores(self) -> DataFrame:
        return self.table("stores")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def promotions(self) -> DataFrame:
        return self.table("promotions")

    @property
    def orders(self) -> DataFrame:
        return self.table("purchase_orders")

    @property
    def order_lines(self) -> DataFrame:
        return self.table("order_lines")

    @property
    def staged_sales(self) -> DataFrame:
        return self.table("staged_sales")

    @property
    def run_audit(self) -> DataFrame:
        return self.table("run_audit")
