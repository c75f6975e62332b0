"""Sales fact loading: incremental extract, key resolution at sale time, insert-if-absent.

The batch is the lines of completed orders after the high-water mark.  The
mark is a literal in the filter, so the bound reaches the Parquet scan of
orders (a join to a control table would not be pushed down).

Keys are resolved at order grain and avoid skew on hot customers: the
customer version is looked up once per distinct (customer, sale date) pair -
a customer holding a third of all lines is then one row per day - and joins
back to orders on the pair, which spreads that customer over as many shuffle
keys as it has sale days.  Lines then join their order on ``order_id``.
Store and current-product lookups join small dimensions that Catalyst and AQE
broadcast from their measured size.  Insert-if-absent checks the batch
against all line ids of the fact, whatever their sale date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.dates import date_key, ts_literal, utc_date
from larder.operators.sales import COMPLETED

BATCH_COLUMNS = ["order_line_id", "order_id", "order_ts", "customer_id", "store_id", "product_id",
                 "quantity", "line_amount"]
FACT_COLUMNS = ["sales_key", "date_key", "customer_key", "product_key", "store_key",
                "promotion_key", "order_id", "order_line_id", "quantity", "unit_price",
                "line_amount"]

# Key of the promotion dimension's unknown member.
NO_PROMOTION = -1

# Why a batch line got no fact row, in the order the lookups are reported.
UNKNOWN_STORE = "unknown_store"
NO_CURRENT_PRODUCT = "no_current_product"
NO_CUSTOMER_VERSION = "no_customer_version"


def extract_batch(orders: DataFrame, lines: DataFrame, mark: dt.datetime,
                  lookback: dt.timedelta = dt.timedelta(0),
                  until: dt.datetime | None = None) -> DataFrame:
    """Lines of completed orders with ``mark - lookback < order_ts`` (and ``< until``)."""
    cond = (F.col("status") == F.lit(COMPLETED)) & (F.col("order_ts") > ts_literal(mark - lookback))
    if until is not None:
        cond = cond & (F.col("order_ts") < ts_literal(until))
    picked = orders.filter(cond).select("order_id", "order_ts", "customer_id", "store_id")
    return (picked.join(lines.select("order_line_id", "order_id", "product_id", "quantity",
                                     "line_amount"), "order_id")
            .select(*BATCH_COLUMNS))


def resolve_batch(orders: DataFrame, lines: DataFrame, mark: dt.datetime,
                  dim_store: DataFrame, dim_product: DataFrame, dim_customer: DataFrame,
                  lookback: dt.timedelta = dt.timedelta(0),
                  until: dt.datetime | None = None) -> DataFrame:
    """The batch after ``mark`` with its dimension keys, resolved at order grain.

    Customer version and store are looked up once per order (the customer
    version once per distinct (customer, sale date) pair, so a hot customer
    spreads over its days); lines then join their order on ``order_id`` and
    the small current-product dimension.  Lines are read once.
    """
    cond = (F.col("status") == F.lit(COMPLETED)) & (F.col("order_ts") > ts_literal(mark - lookback))
    if until is not None:
        cond = cond & (F.col("order_ts") < ts_literal(until))
    picked = (orders.filter(cond)
              .select("order_id", "order_ts", "customer_id", "store_id",
                      utc_date("order_ts").alias("sale_date")))
    keyed_orders = with_customer_and_store(picked, dim_store, dim_customer)
    joined = (lines.select("order_line_id", "order_id", "product_id", "quantity", "line_amount")
              .join(keyed_orders, "order_id"))
    return with_product_and_reason(joined, dim_product)


def with_customer_and_store(sales: DataFrame, dim_store: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Add the keys of the store and of the customer version on ``sale_date``, NULL where there is none.

    When ``dim_customer`` tells on which date each version was opened, ``opened_on`` is added too.
    """
    found = ["customer_key", *[c for c in ("opened_on",) if c in dim_customer.columns]]
    versions = dim_customer.select(F.col("customer_id").alias("v_customer_id"), *found,
                                   "valid_from", "valid_to")
    pairs = sales.select("customer_id", "sale_date").distinct()
    pair_keys = (pairs.join(versions,
                            (F.col("customer_id") == F.col("v_customer_id"))
                            & (F.col("sale_date") >= F.col("valid_from"))
                            & (F.col("sale_date") < F.col("valid_to")))
                 .select("customer_id", "sale_date", *found))
    return (sales.join(pair_keys, ["customer_id", "sale_date"], "left")
            .join(dim_store.select("store_id", "store_key"), "store_id", "left"))


def with_product_and_reason(sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Add the current product's key and price, and why a line is unresolved (NULL if it is not)."""
    products = dim_product.filter("is_current").select("product_id", "product_key", "unit_price")
    reason = (F.when(F.col("store_key").isNull(), F.lit(UNKNOWN_STORE))
              .when(F.col("product_key").isNull(), F.lit(NO_CURRENT_PRODUCT))
              .when(F.col("customer_key").isNull(), F.lit(NO_CUSTOMER_VERSION)))
    return sales.join(products, "product_id", "left").withColumn("unresolved_reason", reason)


def resolve_lines(lines: DataFrame, dim_store: DataFrame, dim_product: DataFrame,
                  dim_customer: DataFrame) -> DataFrame:
    """Lines that carry order, customer and store themselves (``BATCH_COLUMNS``), with their dimension keys."""
    sales = lines.select(*BATCH_COLUMNS, utc_date("order_ts").alias("sale_date"))
    return with_product_and_reason(with_customer_and_store(sales, dim_store, dim_customer), dim_product)


def flag_loaded(batch: DataFrame, fact: DataFrame) -> DataFrame:
    """Add ``already_loaded``: whether the fact holds the batch line, under whatever sale date.

    The fact's ids are first cut down to those of the batch.  A stored batch has a known size, so a small one
    is broadcast there and the fact is not shuffled.
    """
    loaded = (fact.select("order_line_id").join(batch.select("order_line_id"), "order_line_id", "left_semi")
              .distinct().withColumn("already_loaded", F.lit(True)))
    return batch.join(loaded, "order_line_id", "left").fillna(False, "already_loaded")


def with_promotions(resolved: DataFrame, line_promotions: DataFrame, dim_promotion: DataFrame) -> DataFrame:
    """Add the key of the promotion a line was sold under, or of the unknown member."""
    keys = (line_promotions.join(dim_promotion.select("promotion_id", "promotion_key"), "promotion_id")
            .groupBy("order_line_id").agg(F.min("promotion_key").alias("promotion_key")))
    return resolved.join(keys, "order_line_id", "left").fillna(NO_PROMOTION, "promotion_key")


def fact_rows(resolved: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Fact rows (without ``sales_key``) of the resolved lines; lines without promotion keys get the unknown member."""
    promotion = F.col("promotion_key") if "promotion_key" in resolved.columns else F.lit(NO_PROMOTION)
    return resolved.filter(F.col("unresolved_reason").isNull()).select(
        date_key("sale_date").alias("date_key"), "customer_key", "product_key", "store_key",
        promotion.cast("bigint").alias("promotion_key"), "order_id", "order_line_id",
        "quantity", "unit_price", "line_amount", *also)


def unresolved_lines(resolved: DataFrame) -> DataFrame:
    return resolved.filter(F.col("unresolved_reason").isNotNull()).select(
        *BATCH_COLUMNS, "unresolved_reason")
