"""What the month-end jobs compute: differences from the order system, charged prices, customer months, forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.dates import OPEN_END, iso_weekday, utc_date, utc_month
from larder.operators.sales import COMPLETED, completed_orders, order_totals


def _flagged(df: DataFrame, known: DataFrame, key: str, flag: str) -> DataFrame:
    """``df`` with ``flag`` true where ``key`` is among the unique keys of ``known``, else NULL."""
    return df.join(known.select(key, F.lit(True).alias(flag)), key, "left")


def revenue_differences(fact: DataFrame, orders: DataFrame, lines: DataFrame, latest: DataFrame, stores: DataFrame,
                        products: DataFrame) -> DataFrame:
    """Lines and revenue per month and cause, for lines that are in the fact or whose order is completed today.

    ``latest`` has the orders whose status changed, with their status today.  The causes are tried in order: a line
    in the fact is either matched or no longer completed; one that is missing there was completed late, or
    has an unknown store, product or, failing those, no customer version.
    """
    today = (orders.select("order_id", "store_id", "order_ts", F.col("status").alias("loaded_status"))
             .join(latest.select("order_id", F.col("status").alias("changed"), F.lit(True).alias("has_changed")), "order_id", "left")
             .withColumn("completed", F.when(F.col("has_changed"), F.col("changed")).otherwise(F.col("loaded_status"))
                         .eqNullSafe(F.lit(COMPLETED))))
    known = _flagged(today, stores, "store_id", "store")
    sold = _flagged(lines.select("order_line_id", "order_id", "product_id", "line_amount"), fact, "order_line_id", "loaded")
    sold = _flagged(sold, products, "product_id", "product").join(known, "order_id").where("loaded OR completed")
    cause = (F.when(F.col("loaded") & F.col("completed"), "matched").when(F.col("loaded"), "no_longer_completed")
             .when(~F.col("loaded_status").eqNullSafe(F.lit(COMPLETED)), "completed_late")
             .when(F.col("store").isNull(), "unknown_store").when(F.col("product").isNull(), "unknown_product")
             .otherwise("unresolved_customer"))
    revenue = lambda counted: F.coalesce(F.sum(F.when(F.col(counted), F.col("line_amount"))), F.lit(0)).cast("decimal(22,2)")
    return sold.groupBy(utc_month("order_ts").alias("month"), cause.alias("cause")).agg(
        F.count(F.lit(1)).alias("lines"), revenue("loaded").alias("fact_revenue"), revenue("completed").alias("source_revenue"))


def price_versions(products: DataFrame, orders: DataFrame, lines: DataFrame, promoted: DataFrame, as_of: dt.date) -> DataFrame:
    """Each product's price history (without keys), from the prices charged on completed sales before ``as_of``.

    Lines sold under a promotion say nothing about the price.  The price of a day is the one charged most often, the higher of
    tied ones.  The list price holds from ``as_of`` on.  Lines are counted per product, day and
    price first, so a best seller is a few rows a day from there on.
    """
    sold = (lines.where("quantity > 0").join(promoted.select("order_line_id"), "order_line_id", "left_anti")
            .join(completed_orders(orders).select("order_id", utc_date("order_ts").alias("day")), "order_id")
            .where(F.col("day") < F.lit(as_of)))
    price = F.round(F.col("line_amount") / F.col("quantity"), 2).cast("decimal(12,2)")
    counted = sold.groupBy("product_id", "day", price.alias("price")).agg(F.count(F.lit(1)).alias("times"))
    daily = (counted.where("price IS NOT NULL").groupBy("product_id", "day")
             .agg(F.max_by("price", F.struct("times", "price")).alias("price"))
             .join(products.select("product_id"), "product_id", "left_semi"))
    listed = products.select("product_id", F.lit(as_of).alias("day"), F.col("unit_price").cast("decimal(12,2)").alias("price"))
    history = Window.partitionBy("product_id").orderBy("day")
    starts = (daily.unionByName(listed).withColumn("before", F.lag("price").over(history))
              .where("before IS NULL OR before != price").withColumn("next", F.lead("day").over(history)))
    return starts.join(products.select("product_id", "product_name", "category"), "product_id").select(
        "product_id", "product_name", "category", F.col("price").alias("unit_price"), F.col("day").alias("valid_from"),
        F.coalesce("next", F.lit(OPEN_END)).alias("valid_to"), F.col("next").isNull().alias("is_current"))


def customer_months(versions: DataFrame, orders: DataFrame, lines: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row per customer and month from ``first`` to ``last`` with a version in force on the month's last day.

    Orders are folded to one row per customer and month, everything before ``first`` to one, before the
    running totals are taken.  So a window holds a customer's months, however many orders they placed.
    """
    months = F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH")))
    present = (versions.select("customer_id", "city", "segment", "valid_from", "valid_to", months.alias("month"))
               .where("valid_from <= last_day(month) AND last_day(month) < valid_to")
               .select("customer_id", "month", F.struct("city", "segment").alias("version")))
    month = F.greatest(utc_month("order_ts"), F.add_months(F.lit(first), -1))
    bought = (completed_orders(orders).select("order_id", "customer_id", utc_date("order_ts").alias("day"), month.alias("month"))
              .where(F.col("month") <= F.lit(last)).join(order_totals(lines), "order_id", "left")
              .groupBy("customer_id", "month").agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"),
                                                   F.max("day").alias("day")))
    joined = present.join(bought, ["customer_id", "month"], "full")
    so_far = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    amount = lambda c: F.coalesce(c, F.lit(0)).cast("decimal(22,2)")
    return joined.select(
        "month", "customer_id", "version", count(F.col("orders")).alias("orders"), amount(F.col("revenue")).alias("revenue"),
        count(F.sum("orders").over(so_far)).alias("orders_to_date"), amount(F.sum("revenue").over(so_far)).alias("revenue_to_date"),
        F.max("day").over(so_far).alias("last_order_date")).where("version IS NOT NULL").select(
        "month", "customer_id", "version.city", "version.segment", "orders", "revenue", "orders_to_date", "revenue_to_date",
        "last_order_date")


def daily_store_revenue(orders: DataFrame, lines: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Completed revenue per store and UTC day from ``start`` up to but without ``end``."""
    wanted = (completed_orders(orders).select("order_id", "store_id", utc_date("order_ts").alias("sale_date"))
              .where((F.col("sale_date") >= F.lit(start)) & (F.col("sale_date") < F.lit(end))))
    return wanted.join(order_totals(lines), "order_id").groupBy("store_id", "sale_date").agg(F.sum("revenue").alias("revenue"))


def forecast_store_revenue(stores: DataFrame, orders: DataFrame, lines: DataFrame, start: dt.date, days: int = 28,
                           learned_weeks: int = 8) -> DataFrame:
    """Each store's forecast and actual revenue for ``days`` days from ``start``.

    The forecast is the store's mean daily revenue over the weeks before ``start``, times how far all stores together
    lie above or below their mean on that weekday.  Single weekdays of one store are too few and too noisy to learn from.
    """
    known = stores.select("store_id")
    past = daily_store_revenue(orders, lines, start - dt.timedelta(weeks=learned_weeks), start).join(known, "store_id", "left_semi")
    level = past.groupBy("store_id").agg((F.sum("revenue").cast("double") / (7 * learned_weeks)).alias("level"))
    weekday = past.groupBy(iso_weekday("sale_date").alias("weekday")).agg(F.sum("revenue").cast("double").alias("revenue"))
    shape = weekday.crossJoin(F.broadcast(weekday.agg(F.sum("revenue").alias("total")))).select(  # seven rows and one
        "weekday", F.when(F.col("total") > 0, 7 * F.col("revenue") / F.col("total")).alias("factor"))
    end = start + dt.timedelta(days=days)
    ahead = known.select("store_id", F.explode(F.sequence(F.lit(start), F.lit(end - dt.timedelta(days=1)))).alias("sale_date"))
    forecast = F.greatest(F.coalesce(F.col("level") * F.col("factor"), F.lit(0.0)), F.lit(0.0))
    return (ahead.withColumn("weekday", iso_weekday("sale_date")).join(level, "store_id", "left").join(shape, "weekday", "left")
            .join(daily_store_revenue(orders, lines, start, end), ["store_id", "sale_date"], "left")
            .select("store_id", "sale_date", forecast.alias("forecast_revenue"),
                    F.coalesce("revenue", F.lit(0)).cast("decimal(22,2)").alias("actual_revenue")))
