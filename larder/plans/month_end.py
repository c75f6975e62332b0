"""Month-end jobs: reconcile the fact with the order system, write price history and customer months, forecast stores."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import month_end
from larder.operators.keys import assign_surrogate_keys
from larder.plans import star
from larder.plans.corrections import latest_statuses
from larder.sources import schemas
from larder.sources.extracts import Extracts

FIRST_MONTH, LAST_MONTH = dt.date(2024, 6, 1), dt.date(2025, 11, 1)
FORECAST_START = dt.date(2025, 10, 26)


def warehouse_source_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why the fact's revenue differs from that of the orders completed today, per month and cause."""
    x = Extracts(spark, source_dir)
    fact = star.built_warehouse(spark, source_dir).table("fact_sales")
    return month_end.revenue_differences(fact, x.orders, x.order_lines, latest_statuses(x.table("order_status_changes")),
                                         x.stores, x.products)


def product_price_history(spark: SparkSession, source_dir: str, as_of: dt.date = star.AS_OF) -> DataFrame:
    """The product dimension with one version for each price that was charged."""
    x = Extracts(spark, source_dir)
    versions = month_end.price_versions(x.products, x.orders, x.order_lines, x.table("line_promotions"), as_of)
    keyed = assign_surrogate_keys(versions, "product_key", ["product_id", "valid_from"])
    wh = star.fresh_warehouse(spark, "price-history")
    wh.catalog.replace("dim_product", keyed.select(
        *[F.col(field.name).cast(field.dataType) for field in schemas.DIM_PRODUCT]))
    return wh.table("dim_product").withColumn("unit_price", F.col("unit_price").cast("decimal(12,2)"))


def customer_month_snapshot(spark: SparkSession, source_dir: str, first: dt.date = FIRST_MONTH,
                            last: dt.date = LAST_MONTH) -> DataFrame:
    """Write the monthly customer fact: purchases of the month and to date, with city and segment at its end."""
    x = Extracts(spark, source_dir)
    wh = star.built_warehouse(spark, source_dir)
    rows = month_end.customer_months(wh.table("dim_customer"), x.orders, x.order_lines, first, last)
    return spark.read.schema(rows.schema).parquet(wh.catalog.replace("fact_customer_month", rows))


def store_revenue_forecast(spark: SparkSession, source_dir: str, start: dt.date = FORECAST_START) -> DataFrame:
    """Every store's daily revenue forecast for four weeks, beside what it then took."""
    x = Extracts(spark, source_dir)
    return month_end.forecast_store_revenue(x.stores, x.orders, x.order_lines, start)
