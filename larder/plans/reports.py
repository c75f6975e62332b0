"""Sales reports and operational lookups over the extracts.

Each job takes ``(spark, source_dir)`` and returns a lazy DataFrame; nothing
is collected.  Parameters the reports were tuned for are keyword arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.dates import ts_literal, utc_date
from larder.operators import behaviour, profiling, sales
from larder.sources import schemas
from larder.sources.extracts import Extracts


def revenue_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed revenue, distinct orders and mean line value per store region."""
    x = Extracts(spark, source_dir)
    return sales.revenue_by_region(x.orders, x.order_lines, x.stores)


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed revenue per UTC calendar month."""
    x = Extracts(spark, source_dir)
    return sales.monthly_revenue(x.orders, x.order_lines)


def monthly_region_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed revenue and distinct orders per store region and month."""
    x = Extracts(spark, source_dir)
    return sales.monthly_region_revenue(x.orders, x.order_lines, x.stores)


def month_over_month_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly completed revenue with the previous month's revenue and growth."""
    x = Extracts(spark, source_dir)
    return sales.month_over_month_growth(sales.monthly_revenue(x.orders, x.order_lines))


def daily_running_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily completed revenue, running total and seven-row moving average."""
    x = Extracts(spark, source_dir)
    return sales.running_revenue(sales.daily_revenue(x.orders, x.order_lines), 7)


def top_customers_per_store(spark: SparkSession, source_dir: str, n: int = 3) -> DataFrame:
    """The top ``n`` customers by completed revenue at each store."""
    x = Extracts(spark, source_dir)
    return sales.top_customers_per_store(x.orders, x.order_lines, x.stores, x.customers, n)


def fanout_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The inflated total a double join of order lines would report."""
    x = Extracts(spark, source_dir)
    return sales.fanout_revenue(x.orders, x.order_lines)


def order_total_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed revenue from per-order totals."""
    x = Extracts(spark, source_dir)
    return sales.order_total_revenue(x.orders, x.order_lines)


def customers_without_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers who never placed an order of any status."""
    x = Extracts(spark, source_dir)
    return sales.customers_without_orders(x.customers, x.orders)


def order_store_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order with its store's name and region."""
    x = Extracts(spark, source_dir)
    return sales.order_store_listing(x.orders, x.stores)


def sample_order_rows(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """A quick look at ``n`` orders with their store (which rows is unspecified)."""
    return order_store_listing(spark, source_dir).limit(n)


def approx_distinct_customers_region_month(spark: SparkSession, source_dir: str,
                                           rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers with completed orders per region and month."""
    x = Extracts(spark, source_dir)
    return sales.approx_distinct_customers_region_month(x.orders, x.stores, rsd)


def approx_order_value_quantiles(spark: SparkSession, source_dir: str,
                                 accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th-percentile completed order value per region."""
    x = Extracts(spark, source_dir)
    return sales.approx_order_value_quantiles(x.orders, x.order_lines, x.stores, accuracy)


# Customer and order lookups.

NO_EMAIL = "(no email on file)"


def customer_contact_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer with their email, or a fallback text when there is none."""
    c = Extracts(spark, source_dir).customers
    return c.select("customer_id", "full_name",
                    F.coalesce(F.col("email"), F.lit(NO_EMAIL)).alias("contact"))


def customer_name_search(spark: SparkSession, source_dir: str, text: str = "ama") -> DataFrame:
    """Customers whose name contains ``text``, ignoring case, not accents or spaces."""
    c = Extracts(spark, source_dir).customers
    return (c.filter(F.lower(F.col("full_name")).contains(F.lower(F.lit(text))))
            .select("customer_id", "full_name"))


def customers_in_segments(spark: SparkSession, source_dir: str,
                          segments: tuple[str, ...] = ("Loyalty", "Premium")) -> DataFrame:
    """Customers whose segment equals one of ``segments`` exactly."""
    c = Extracts(spark, source_dir).customers
    return c.filter(F.col("segment").isin(list(segments))).select("customer_id", "full_name", "segment")


def _orders(spark: SparkSession, source_dir: str, orders_dir: str | None) -> DataFrame:
    """Orders from the extract, or from a clustered copy of it (see ``layouts``)."""
    if orders_dir:
        return spark.read.schema(schemas.PURCHASE_ORDERS).parquet(orders_dir)
    return Extracts(spark, source_dir).orders


def customer_order_lookup(spark: SparkSession, source_dir: str, customer_id: int = 1,
                          orders_dir: str | None = None) -> DataFrame:
    """All orders of one customer; the equality filter reaches the Parquet scan.

    On a copy clustered by customer (``orders_dir``) the filter skips every
    row group whose customer range misses the id.
    """
    o = _orders(spark, source_dir, orders_dir)
    return o.filter(F.col("customer_id") == F.lit(customer_id)).select(
        "order_id", "customer_id", "store_id", "order_ts", "status")


def store_month_order_count(spark: SparkSession, source_dir: str, store_id: int = 3,
                            start: dt.datetime | str = "2025-01-01T00:00:00",
                            end: dt.datetime | str = "2025-02-01T00:00:00",
                            orders_dir: str | None = None) -> DataFrame:
    """Orders of one store with ``start <= order_ts < end`` (bounds in UTC).

    On a copy clustered by (store, time) (``orders_dir``) only the row groups
    of that store and month are read.
    """
    o = _orders(spark, source_dir, orders_dir)
    hit = o.filter((F.col("store_id") == F.lit(store_id))
                   & (F.col("order_ts") >= ts_literal(start))
                   & (F.col("order_ts") < ts_literal(end)))
    return hit.agg(F.count(F.lit(1)).cast("bigint").alias("orders"))


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row with the row count of each operational extract."""
    x = Extracts(spark, source_dir)
    return profiling.row_counts({
        "customers": x.customers, "stores": x.stores, "products": x.products,
        "purchase_orders": x.orders, "order_lines": x.order_lines})


def first_order_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """First UTC order date of every customer and every product (NULL if none).

    Both minimums are combinable, so partial aggregation folds a hot customer
    or product into one row per task before the shuffle.
    """
    x = Extracts(spark, source_dir)
    orders = x.orders.select("order_id", "customer_id", utc_date("order_ts").alias("d"))
    by_customer = orders.groupBy("customer_id").agg(F.min("d").alias("first_order_date"))
    by_product = (x.order_lines.select("order_id", "product_id")
                  .join(orders.select("order_id", "d"), "order_id")
                  .groupBy("product_id").agg(F.min("d").alias("first_order_date")))
    customers = (x.customers.select("customer_id").join(by_customer, "customer_id", "left")
                 .select(F.lit("customer").alias("entity"), F.col("customer_id").alias("id"),
                         "first_order_date"))
    products = (x.products.select("product_id").join(by_product, "product_id", "left")
                .select(F.lit("product").alias("entity"), F.col("product_id").alias("id"),
                        "first_order_date"))
    return customers.unionByName(products)


def orphan_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines whose order is missing from the order extract."""
    x = Extracts(spark, source_dir)
    return (x.order_lines.join(x.orders.select("order_id"), "order_id", "left_anti")
            .select("order_line_id", "order_id", "product_id", "quantity", "line_amount"))


def orders_without_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders of any status that have no order lines."""
    x = Extracts(spark, source_dir)
    with_lines = x.order_lines.select("order_id").distinct()
    return (x.orders.join(with_lines, "order_id", "left_anti")
            .select("order_id", "customer_id", "store_id", "order_ts", "status"))


def staged_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged line ids that occur in more than one staged row."""
    s = Extracts(spark, source_dir).staged_sales
    return profiling.duplicate_keys(s.select("order_line_id"), ["order_line_id"], "row_count")


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product pairs bought in the same completed order, with their lift."""
    x = Extracts(spark, source_dir)
    return behaviour.products_bought_together(x.orders, x.order_lines)


def customer_retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers of each first-purchase month who buy again later."""
    return behaviour.retention_cohorts(Extracts(spark, source_dir).orders)
