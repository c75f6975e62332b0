"""Sales aggregates over orders and order lines.

Revenue is the exact sum of ``line_amount`` over the lines of orders whose
status is exactly ``completed``.  Lines are first totalled per order (a
partial aggregate keyed by ``order_id``), and only then joined to orders.  The
per-order totals come out hash-partitioned by ``order_id``, so the join
shuffles only the orders side and the line side shrinks before it moves.
Store lookups join a small dimension and are planned as broadcasts by
Catalyst/AQE from the measured size, never by hint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.dates import utc_date, utc_month
from larder.functions.numeric import growth_percent, rounded_ratio

COMPLETED = "completed"


def order_totals(lines: DataFrame) -> DataFrame:
    """One row per ``order_id`` with ``revenue`` (sum of line amounts) and ``lines``."""
    return lines.groupBy("order_id").agg(
        F.sum("line_amount").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
    )


def completed_orders(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col("status") == F.lit(COMPLETED))


def completed_order_totals(orders: DataFrame, lines: DataFrame,
                           order_columns: tuple[str, ...] = ("order_id", "customer_id", "store_id", "order_ts")
                           ) -> DataFrame:
    """Completed orders that have lines, each with its revenue and line count."""
    return completed_orders(orders).select(*order_columns).join(order_totals(lines), "order_id")


def with_region(df: DataFrame, stores: DataFrame) -> DataFrame:
    """Attach the store's region; rows whose store is unknown are dropped."""
    return df.join(stores.select("store_id", "region"), "store_id")


def revenue_by_region(orders: DataFrame, lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Completed revenue, distinct orders and mean line value per region."""
    per_order = with_region(completed_order_totals(orders, lines, ("order_id", "store_id")), stores)
    agg = per_order.groupBy("region").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").alias("revenue"),
        F.sum("lines").alias("n_lines"),
    )
    return agg.select(
        "region",
        F.col("orders").cast("bigint").alias("orders"),
        F.col("revenue").cast("decimal(22,2)").alias("revenue"),
        rounded_ratio("revenue", "n_lines", 2).alias("avg_line_value"),
    ).orderBy(F.col("revenue").desc())


def fanout_revenue(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """The total a double join of order lines produces: each order counted once per line.

    Computed as ``sum(lines x order revenue)`` per order, which equals the sum
    over all same-order line pairs without building the pairs.
    """
    per_order = order_totals(lines).join(orders.select("order_id"), "order_id", "left_semi")
    return per_order.agg(
        F.sum(F.col("lines").cast("decimal(20,0)") * F.col("revenue")).cast("decimal(38,2)")
        .alias("looks_like_revenue"))


def order_total_revenue(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Completed revenue, totalled per order first and then summed."""
    return completed_order_totals(orders, lines, ("order_id",)).agg(
        F.sum("revenue").cast("decimal(22,2)").alias("real_revenue"))


def monthly_revenue(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Completed revenue per UTC calendar month, months in order."""
    per_order = completed_order_totals(orders, lines, ("order_id", "order_ts"))
    return (per_order.groupBy(utc_month("order_ts").alias("month"))
            .agg(F.sum("revenue").cast("decimal(22,2)").alias("revenue"))
            .orderBy("month"))


def monthly_region_revenue(orders: DataFrame, lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Completed revenue and distinct orders per (region, UTC month)."""
    per_order = with_region(
        completed_order_totals(orders, lines, ("order_id", "store_id", "order_ts")), stores)
    return (per_order.groupBy("region", utc_month("order_ts").alias("month"))
            .agg(F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
                 F.count(F.lit(1)).cast("bigint").alias("orders"))
            .orderBy("month", "region"))


def month_over_month_growth(monthly: DataFrame) -> DataFrame:
    """Previous present month's revenue and growth percentage.

    The window has no partition key on purpose: it runs over one row per
    month, after aggregation, so its input is bounded by the calendar span.
    """
    w = Window.orderBy("month")
    prev = F.lag("revenue").over(w)
    return (monthly.select("month", "revenue", prev.alias("prev_month"))
            .select("month", "revenue", "prev_month",
                    growth_percent("revenue", "prev_month", 1).alias("growth_pct"))
            .orderBy("month"))


def daily_revenue(orders: DataFrame, lines: DataFrame) -> DataFrame:
    per_order = completed_order_totals(orders, lines, ("order_id", "order_ts"))
    return per_order.groupBy(utc_date("order_ts").alias("day")).agg(
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"))


def running_revenue(daily: DataFrame, window_rows: int = 7) -> DataFrame:
    """Running total and a moving average over ``window_rows`` rows (not days).

    Like the monthly growth window, this one runs over one row per day.
    """
    running = Window.orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    moving = Window.orderBy("day").rowsBetween(-(window_rows - 1), Window.currentRow)
    return (daily.select(
        "day", "revenue",
        F.sum("revenue").over(running).cast("decimal(38,2)").alias("running_total"),
        rounded_ratio(F.sum("revenue").over(moving),
                      F.count(F.lit(1)).over(moving).cast("decimal(38,0)"), 2)
        .alias(f"moving_average_{window_rows}_rows"))
        .orderBy("day"))


def top_customers_per_store(orders: DataFrame, lines: DataFrame, stores: DataFrame,
                            customers: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` customers with the highest completed revenue at each store.

    Revenue is pre-aggregated per (store, customer), so a hot customer is one
    row per store before ranking; Spark adds a partial per-partition top-n
    (WindowGroupLimit) ahead of the shuffle by store.  Names are attached
    after ranking with inner joins, so a missing name leaves a gap.
    """
    per_order = completed_order_totals(orders, lines, ("order_id", "store_id", "customer_id"))
    pair = per_order.groupBy("store_id", "customer_id").agg(F.sum("revenue").alias("revenue"))
    w = Window.partitionBy("store_id").orderBy(F.col("revenue").desc(), F.col("customer_id").asc())
    ranked = (pair.withColumn("rank_in_store", F.row_number().over(w))
              .filter(F.col("rank_in_store") <= n))
    named = (ranked.join(stores.select("store_id", "store_name"), "store_id")
             .join(customers.select("customer_id", "full_name"), "customer_id"))
    return (named.select(
        "store_id", "store_name", "customer_id", "full_name",
        F.col("revenue").cast("decimal(22,2)").alias("revenue"),
        F.col("rank_in_store").cast("int").alias("rank_in_store"))
        .orderBy("store_name", "rank_in_store", "store_id"))


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers with no order of any status, earliest sign-up first.

    The order side is reduced to distinct customer ids before the anti-join,
    so a customer holding a large share of orders is one row by then.
    """
    ordering = orders.select("customer_id").distinct()
    return (customers.join(ordering, "customer_id", "left_anti")
            .select("customer_id", "full_name", "signup_date")
            .orderBy("signup_date", "customer_id"))


def order_store_listing(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Every order with its store's name and region (orders of unknown stores drop)."""
    return orders.join(stores, "store_id").select("order_id", "order_ts", "store_name", "region")


def order_values_by_region(orders: DataFrame, lines: DataFrame, stores: DataFrame) -> DataFrame:
    return with_region(completed_order_totals(orders, lines, ("order_id", "store_id")), stores)


def approx_order_value_quantiles(orders: DataFrame, lines: DataFrame, stores: DataFrame,
                                 accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of completed order value per region.

    ``percentile_approx`` keeps a bounded summary per group (rank error about
    ``n / accuracy``), so a region with most of the orders costs no more
    memory than a small one.
    """
    values = order_values_by_region(orders, lines, stores)
    q = F.percentile_approx("revenue", [0.5, 0.9], accuracy)
    return (values.groupBy("region")
            .agg(F.count(F.lit(1)).cast("bigint").alias("orders"), q.alias("q"))
            .select("region", "orders",
                    F.col("q")[0].cast("decimal(22,2)").alias("p50"),
                    F.col("q")[1].cast("decimal(22,2)").alias("p90")))


def approx_distinct_customers_region_month(orders: DataFrame, stores: DataFrame,
                                           rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers with completed orders per (region, UTC month).

    HyperLogLog++ state is fixed-size per group; the relative standard error
    is ``rsd``.
    """
    done = with_region(completed_orders(orders).select("store_id", "customer_id", "order_ts"), stores)
    return (done.groupBy("region", utc_month("order_ts").alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customers")))
