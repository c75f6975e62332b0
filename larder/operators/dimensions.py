"""Dimension loads: insert-only and Type 1 members, the unknown member, first versions.

Every load takes the current dimension and the source extract and returns the
next dimension state (or the rows to add); callers publish it through the
table catalog.  Source rows are reduced to one per natural key first with a
deterministic pick, so a repeated key can never insert twice.  New members get
surrogate keys after the current maximum (see ``keys``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.dates import OPEN_END, utc_date
from larder.operators.keys import assign_surrogate_keys, hashed_order, max_key

# The promotion placeholder facts point at instead of NULL.
UNKNOWN_PROMOTION = {
    "promotion_key": -1,
    "promotion_id": -1,
    "promotion_name": "No Promotion",
    "promotion_type": "None",
    "discount_percent": "0.00",
    "start_date": None,
    "end_date": None,
    "is_active": False,
}


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``: the smallest row by its other columns (deterministic)."""
    others = [c for c in df.columns if c != key]
    picked = df.groupBy(key).agg(F.min(F.struct(*others)).alias("__row"))
    return picked.select(key, *[F.col("__row")[c].alias(c) for c in others])


def without_current_version(dim: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Natural keys of ``source`` that have no current version in ``dim``, each once."""
    return source.select(key).join(dim.filter("is_current").select(key), key, "left_anti").distinct()


# Stores ---------------------------------------------------------------------

def store_dimension(dim: DataFrame, stores: DataFrame, overwrite: bool = False) -> DataFrame:
    """Next ``dim_store`` state from the store extract.

    Insert-only by default: stores already present keep their name and region.
    With ``overwrite`` the load is true Type 1: changed names and regions
    replace the stored ones on the same key.
    """
    source = one_per_key(stores.select("store_id", "store_name", "region"), "store_id")
    existing = dim.select("store_key", "store_id", "store_name", "region")
    if overwrite:
        existing = (dim.select("store_key", "store_id", F.col("store_name").alias("__n"),
                               F.col("region").alias("__r"))
                    .join(source, "store_id", "left")
                    .select("store_key", "store_id",
                            F.coalesce("store_name", "__n").alias("store_name"),
                            F.coalesce("region", "__r").alias("region")))
    keyed = store_additions(dim, stores)
    return existing.unionByName(keyed.select(*existing.columns))


def store_additions(dim: DataFrame, stores: DataFrame) -> DataFrame:
    """Stores not in ``dim`` yet, with new keys."""
    source = one_per_key(stores.select("store_id", "store_name", "region"), "store_id")
    new = source.join(dim.select("store_id"), "store_id", "left_anti")
    keyed = assign_surrogate_keys(new, "store_key", hashed_order("store_id"),
                                  start_after=max_key(dim, "store_key"))
    return keyed.select("store_key", "store_id", "store_name", "region")


# Products -------------------------------------------------------------------

def first_product_order_dates(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Earliest UTC order date per product over orders of any status.

    Lines without a matching order are ignored.  ``min`` combines map-side, so
    a product on a large share of lines is one row per task before the shuffle.
    """
    dated = orders.select("order_id", utc_date("order_ts").alias("d"))
    return (lines.select("order_id", "product_id").join(dated, "order_id")
            .groupBy("product_id").agg(F.min("d").alias("first_order_date")))


def product_dimension_additions(dim: DataFrame, products: DataFrame, first_orders: DataFrame,
                                as_of: dt.date) -> DataFrame:
    """Products without a current version, valid from their first order date or ``as_of``."""
    source = one_per_key(products.select("product_id", "product_name", "category", "unit_price"),
                         "product_id")
    new = (source.join(dim.filter("is_current").select("product_id"), "product_id", "left_anti")
           .join(first_orders, "product_id", "left")
           .select("product_id", "product_name", "category", "unit_price",
                   F.coalesce("first_order_date", F.lit(as_of)).alias("valid_from"),
                   F.lit(OPEN_END).alias("valid_to"), F.lit(True).alias("is_current")))
    return assign_surrogate_keys(new, "product_key", hashed_order("product_id"),
                                 start_after=max_key(dim, "product_key"))


def promotion_dimension(dim: DataFrame, promotions: DataFrame) -> DataFrame:
    """Next Type 1 ``dim_promotion``: attributes overwritten on the same key.

    New promotions get keys after the largest positive key; the unknown
    member (key -1) is added once and never duplicated.
    """
    attrs = ["promotion_name", "promotion_type", "discount_percent", "start_date", "end_date",
             "is_active"]
    source = one_per_key(promotions.select("promotion_id", *attrs), "promotion_id")
    known = dim.filter(F.col("promotion_id") != -1)
    kept = known.select("promotion_key", "promotion_id").join(source, "promotion_id")
    gone = known.join(source.select("promotion_id"), "promotion_id", "left_anti")
    new = source.join(known.select("promotion_id"), "promotion_id", "left_anti")
    keyed = assign_surrogate_keys(new, "promotion_key", hashed_order("promotion_id"),
                                  start_after=max_key(dim, "promotion_key"))
    cols = dim.columns
    unknown = dim.sparkSession.createDataFrame([tuple(UNKNOWN_PROMOTION[c] for c in cols)],
                                               "promotion_key bigint, promotion_id bigint, "
                                               "promotion_name string, promotion_type string, "
                                               "discount_percent string, start_date date, "
                                               "end_date date, is_active boolean")
    unknown = unknown.select(*[F.col(c).cast(dim.schema[c].dataType) for c in cols])
    return (kept.select(*cols).unionByName(gone.select(*cols))
            .unionByName(keyed.select(*cols)).unionByName(unknown))


# Customers ------------------------------------------------------------------

def first_customer_order_dates(orders: DataFrame) -> DataFrame:
    """Earliest UTC order date per customer over orders of any status."""
    return orders.groupBy("customer_id").agg(F.min(utc_date("order_ts")).alias("first_order_date"))


def customer_first_versions(source: DataFrame, first_orders: DataFrame) -> DataFrame:
    """Open first versions, backdated to the earlier of sign-up and first order."""
    return (source.join(first_orders, "customer_id", "left")
            .select("customer_id", "full_name", "email", "city", "segment",
                    F.least("signup_date", "first_order_date").alias("valid_from"),
                    F.lit(OPEN_END).alias("valid_to"), F.lit(True).alias("is_current")))


def customer_initial_additions(dim: DataFrame, customers: DataFrame,
                               first_orders: DataFrame) -> DataFrame:
    """First version of every customer that has no current version yet."""
    source = one_per_key(customers.select("customer_id", "full_name", "email", "city", "segment",
                                          "signup_date"), "customer_id")
    new = source.join(dim.filter("is_current").select("customer_id"), "customer_id", "left_anti")
    versions = customer_first_versions(new, first_orders)
    return assign_surrogate_keys(versions, "customer_key", hashed_order("customer_id"),
                                 start_after=max_key(dim, "customer_key"))


def customer_initial_load(dim: DataFrame, customers: DataFrame, first_orders: DataFrame) -> DataFrame:
    added = customer_initial_additions(dim, customers, first_orders)
    return dim.unionByName(added.select(*dim.columns))
