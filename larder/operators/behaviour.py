"""What customers buy together and when they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.dates import utc_month
from larder.operators.sales import COMPLETED


def products_bought_together(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Product pairs of completed orders, with their lift: how much more often than chance they meet.

    Each order becomes one sorted set of its products, from which the pairs are listed.  So lines are not joined with
    themselves, and a best seller costs each order one entry.
    """
    completed = orders.where(F.col("status") == COMPLETED).select("order_id").distinct()
    baskets = (lines.select("order_id", "product_id").join(completed, "order_id", "left_semi")
               .groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("items")))
    pairs = baskets.select(F.explode(F.expr(
        "flatten(transform(items, (a, i) -> transform(slice(items, i + 2, size(items)), b -> struct(a, b))))")).alias("pair"))
    together = pairs.groupBy(F.col("pair.a").alias("product_a"), F.col("pair.b").alias("product_b")).agg(
        F.count(F.lit(1)).alias("baskets_together"))
    single = baskets.select(F.explode("items").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    total = baskets.agg(F.count(F.lit(1)).alias("baskets"))
    return (together.join(single.select(F.col("product").alias("product_a"), F.col("n").alias("baskets_a")), "product_a")
            .join(single.select(F.col("product").alias("product_b"), F.col("n").alias("baskets_b")), "product_b")
            .join(F.broadcast(total))  # one row
            .select("product_a", "product_b", "baskets_together", "baskets_a", "baskets_b",
                    (F.col("baskets_together").cast("double") * F.col("baskets")
                     / (F.col("baskets_a").cast("double") * F.col("baskets_b"))).alias("lift")))


def retention_cohorts(orders: DataFrame) -> DataFrame:
    """Customers of each first-purchase month who buy again in each later month.

    Orders are first folded to one row per customer and month, so the window over a customer holds months, not orders.
    """
    active = orders.where(F.col("status") == COMPLETED).select(
        "customer_id", utc_month("order_ts").alias("month")).distinct()
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    counts = (active.withColumn("cohort_month", cohort)
              .withColumn("months_since", F.months_between("month", "cohort_month").cast("int"))
              .groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("customers")))
    size = F.first("customers").over(Window.partitionBy("cohort_month").orderBy("months_since"))
    return counts.select("cohort_month", "months_since", "customers", (F.col("customers") / size).alias("share"))
