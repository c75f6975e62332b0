"""Jobs that load the star schema from the extracts and report on it.

Each job takes ``(spark, source_dir)``.  Jobs that need a loaded warehouse
build one under a fresh folder of the shared checkpoint folder with one
nightly refresh from empty; within a session that warehouse is built once per
source folder and reused by the jobs that only read it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.dates import date_from_key, utc_date
from larder.functions.numeric import growth_percent
from larder.operators import calendar, checks, dimensions, facts, keys, scd2
from larder.plans.publishing import POINTER_TABLE, offer_version
from larder.plans.warehouse import (Warehouse, daily_replay, load_dimensions, nightly_refresh, refresh_summary,
                                    replay_customer_history)
from larder.session import shared_dir
from larder.sources import schemas
from larder.sources.catalog import APPEND
from larder.sources.extracts import Extracts

# Run date of the nightly load the reports describe.
AS_OF = dt.date(2025, 11, 23)

_BUILT: dict[tuple, str] = {}


def _source_version(spark: SparkSession, source_dir: str) -> int:
    """Changes whenever a file under ``source_dir`` is added, removed or rewritten."""
    path = spark._jvm.org.apache.hadoop.fs.Path(source_dir)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True)
    found = []
    while files.hasNext():
        status = files.next()
        found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return hash(tuple(sorted(found)))


def _memo_key(spark: SparkSession, source_dir: str, as_of: dt.date) -> tuple:
    return (spark.sparkContext.applicationId, source_dir, _source_version(spark, source_dir), as_of)


def fresh_warehouse(spark: SparkSession, label: str = "warehouse") -> Warehouse:
    return Warehouse(spark, shared_dir(spark, label))


def built_warehouse(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> Warehouse:
    """The warehouse after one nightly refresh from empty over ``source_dir`` as its files are now."""
    key = _memo_key(spark, source_dir, as_of)
    if key not in _BUILT:
        wh = fresh_warehouse(spark)
        nightly_refresh(wh, Extracts(spark, source_dir), as_of)
        _BUILT[key] = wh.root
    return Warehouse(spark, _BUILT[key])


def built_dimensions(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> Warehouse:
    """A warehouse with its dimensions loaded, for jobs that load a fact of their own; its fact may be empty."""
    key = _memo_key(spark, source_dir, as_of)
    if key in _BUILT:
        return Warehouse(spark, _BUILT[key])
    wh = fresh_warehouse(spark, "dimensions")
    load_dimensions(wh, Extracts(spark, source_dir), as_of)
    return wh


def warehouse_copy(wh: Warehouse, label: str, tables: tuple[str, ...] | None = None) -> Warehouse:
    """A new warehouse that starts from the current tables of ``wh``.

    Its catalog names the same files, so nothing is copied; later writes go to folders of its own.
    """
    copy = fresh_warehouse(wh.spark, label)
    tables = tables or [table for table in wh.catalog.tables() if table != POINTER_TABLE]
    copy.catalog.commit([(table, part, APPEND, path) for table in tables
                         for part, paths in wh.catalog.part_paths(table).items() for path in paths])
    return copy


# Whole load -----------------------------------------------------------------

def warehouse_nightly_refresh(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF,
                              root: str | None = None) -> DataFrame:
    """Run the whole load from empty and report the resulting totals."""
    wh = Warehouse(spark, root) if root else fresh_warehouse(spark)
    nightly_refresh(wh, Extracts(spark, source_dir), as_of)
    _BUILT.setdefault(_memo_key(spark, source_dir, as_of), wh.root)
    return refresh_summary(wh)


def date_dimension_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar: the default span widened to whole years covering every order."""
    start, end = calendar.calendar_span(Extracts(spark, source_dir).orders)
    return calendar.date_dimension(spark, start, end)


# Dimensions -------------------------------------------------------------------

def store_dimension_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The store dimension after one insert-only load from empty."""
    wh = fresh_warehouse(spark)
    wh.load_stores(Extracts(spark, source_dir).stores)
    return wh.table("dim_store")


def store_dimension_overwrite(wh: Warehouse, changed_stores: DataFrame) -> DataFrame:
    """Rewrite ``dim_store`` from a changed extract as true Type 1, keys kept."""
    wh.load_stores(changed_stores, overwrite=True)
    return wh.table("dim_store")


def product_dimension_load(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The product dimension after one load from empty."""
    x = Extracts(spark, source_dir)
    wh = fresh_warehouse(spark)
    wh.load_products(x.products, x.orders, x.order_lines, as_of)
    return wh.table("dim_product")


def promotion_dimension_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The Type 1 promotion dimension with its unknown member."""
    wh = fresh_warehouse(spark)
    wh.load_promotions(Extracts(spark, source_dir).promotions)
    return wh.table("dim_promotion")


def customer_dimension_initial_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """First version of every customer, backdated to the earlier of sign-up and first order."""
    x = Extracts(spark, source_dir)
    wh = fresh_warehouse(spark)
    wh.load_customers_initial(x.customers, x.orders)
    return wh.table("dim_customer")


SCD2_SNAPSHOT = dt.date(2024, 9, 1)


def scd2_change_set(spark: SparkSession, source_dir: str,
                    snapshot_date: dt.date = SCD2_SNAPSHOT) -> DataFrame:
    """Snapshot customers whose city or segment differs from their first version."""
    x = Extracts(spark, source_dir)
    empty = spark.createDataFrame([], schemas.DIM_CUSTOMER)
    initial = dimensions.customer_initial_additions(
        empty, x.customers, dimensions.first_customer_order_dates(x.orders))
    snapshot = scd2.distinct_snapshot_rows(
        x.customer_snapshots.filter(F.col("snapshot_date") == F.lit(snapshot_date)))
    return scd2.change_set(initial, snapshot)


def customer_scd2_merge(spark: SparkSession, source_dir: str,
                        snapshot_date: dt.date = SCD2_SNAPSHOT) -> DataFrame:
    """The customer dimension after applying one snapshot to the initial load."""
    x = Extracts(spark, source_dir)
    wh = fresh_warehouse(spark)
    wh.load_customers_initial(x.customers, x.orders)
    wh.apply_customer_snapshots(x.customer_snapshots, x.orders, only=snapshot_date)
    return wh.table("dim_customer")


def customer_history_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full customer history: every snapshot applied in date order to the initial load,
    with the dimension written after each snapshot."""
    wh = fresh_warehouse(spark, "customer-history")
    replay_customer_history(wh, Extracts(spark, source_dir))
    return wh.table("dim_customer")


def customer_history_type1_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer history whose versions all carry the customer's latest name and email,
    written after each snapshot."""
    wh = fresh_warehouse(spark, "customer-history-type1")
    replay_customer_history(wh, Extracts(spark, source_dir), type1_names=True)
    return wh.table("dim_customer")


def customer_segment_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers moving between segments per month, from the Type 2 history."""
    return scd2.segment_migrations(built_warehouse(spark, source_dir).table("dim_customer"))


def customer_versions_at(events: DataFrame, dim_customer: DataFrame, ts: str) -> DataFrame:
    """Each event with the customer version covering the UTC date of ``ts``.

    Versions are looked up per distinct (customer, date) pair and joined back
    on the pair, so a customer with a large share of events is spread over
    its dates.  Events without a covering version drop.
    """
    dated = events.withColumn("__d", utc_date(ts))
    versions = dim_customer.select(F.col("customer_id").alias("__cid"), "customer_key", "city",
                                   "segment", "valid_from", "valid_to")
    pairs = dated.select("customer_id", "__d").distinct()
    covered = (pairs.join(versions, (F.col("customer_id") == F.col("__cid"))
                          & (F.col("__d") >= F.col("valid_from")) & (F.col("__d") < F.col("valid_to")))
               .select("customer_id", "__d", "customer_key", "city", "segment"))
    return dated.join(covered, ["customer_id", "__d"]).drop("__d")


def customer_version_at_sale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order with its customer's version on the sale date."""
    x = Extracts(spark, source_dir)
    dim = built_warehouse(spark, source_dir).table("dim_customer")
    orders = x.orders.select("order_id", "customer_id", "order_ts")
    return customer_versions_at(orders, dim, "order_ts").select(
        "order_id", "customer_id", "customer_key", "city", "segment")


def surrogate_key_assignment(spark: SparkSession, source_dir: str, start_after: int = 1000) -> DataFrame:
    """Consecutive keys after ``start_after`` for every customer, in customer-id order."""
    c = Extracts(spark, source_dir).customers.select("customer_id").distinct()
    return (keys.assign_surrogate_keys(c, "customer_key", ["customer_id"], start_after=start_after)
            .select("customer_id", "customer_key"))


# Facts ------------------------------------------------------------------------

LOOKBACK_MARK = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)


def incremental_extract_lookback(spark: SparkSession, source_dir: str,
                                 mark: dt.datetime = LOOKBACK_MARK,
                                 lookback: dt.timedelta = dt.timedelta(days=3)) -> DataFrame:
    """The next fact batch, re-reading ``lookback`` before the mark."""
    x = Extracts(spark, source_dir)
    return facts.extract_batch(x.orders, x.order_lines, mark, lookback)


def fact_sales_incremental_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact after one load from an empty fact and a 1900 mark."""
    return built_warehouse(spark, source_dir).table("fact_sales")


def fact_sales_daily_replay(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The fact after replaying the nightly load day by day with the customer history of each night."""
    wh = fresh_warehouse(spark, "replay")
    daily_replay(wh, Extracts(spark, source_dir), as_of)
    return wh.table("fact_sales")


def unresolved_line_retry(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Lines that a nightly retry loaded, with the night and the customer version that resolved them."""
    wh = fresh_warehouse(spark, "replay")
    loaded = daily_replay(wh, Extracts(spark, source_dir), as_of, retry=True)
    versions = wh.table("dim_customer").select("customer_key", "city", "segment")
    return (loaded.where("load_night > sale_night").join(versions, "customer_key")
            .select("order_line_id", "order_id", "order_ts", "customer_id", "store_id", "product_id", "quantity", "unit_price",
                    "line_amount", "city", "segment", F.col("load_night").alias("retry_date")))


def unresolved_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batch lines the fact load could not resolve to a store, product or customer version."""
    return (built_warehouse(spark, source_dir).table("unresolved_sales_lines")
            .select(*facts.BATCH_COLUMNS))


def load_run_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """The audit row of the fact load."""
    audit = built_warehouse(spark, source_dir).table("run_audit")
    return (audit.filter(F.col("step_name") == "load_fact_sales")
            .select("step_name", "started_at", "finished_at", "rows_read", "rows_loaded",
                    "rows_rejected", "status"))


def fact_sales_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count, revenue and first and last date key of the fact."""
    fact = built_warehouse(spark, source_dir).table("fact_sales")
    return fact.agg(F.count(F.lit(1)).cast("bigint").alias("fact_rows"),
                    F.sum("line_amount").cast("decimal(22,2)").alias("fact_revenue"),
                    F.min("date_key").alias("first_date_key"),
                    F.max("date_key").alias("last_date_key"))


# Checks -----------------------------------------------------------------------

def _tables(wh: Warehouse) -> dict[str, DataFrame]:
    return {t: wh.table(t) for t in ("dim_date", "dim_store", "dim_product", "dim_promotion",
                                     "dim_customer", "fact_sales")}


def amount_consistency_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts whose amount differs from quantity times the stored price."""
    fact = built_warehouse(spark, source_dir).table("fact_sales")
    return checks.amount_mismatch(fact).select(F.col("failed").cast("bigint").alias("failed"))


def future_date_check(spark: SparkSession, source_dir: str,
                      as_of: dt.date = dt.date(2025, 6, 30)) -> DataFrame:
    """Facts dated after ``as_of``."""
    fact = built_warehouse(spark, source_dir).table("fact_sales")
    return checks.future_dates(fact, as_of).select(F.col("failed").cast("bigint").alias("failed"))


def warehouse_quality_report(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Four publish checks; readers get the warehouse only when all pass."""
    return offer_version(built_warehouse(spark, source_dir), as_of).report


def dimension_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duplicated keys of the warehouse tables."""
    return checks.unique_key_report(_tables(built_warehouse(spark, source_dir)))


def fact_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose keys point at no dimension row."""
    return checks.fact_foreign_key_report(_tables(built_warehouse(spark, source_dir)))


# Star reports and dashboard aggregates ------------------------------------------

def star_revenue(fact: DataFrame, dim_date: DataFrame, dim_store: DataFrame,
                 dim_customer: DataFrame) -> DataFrame:
    """Revenue by year, month, region and the customer's segment at the time of sale.

    The fact is first summed per (date, store, customer version), which folds
    a hot customer's lines before the joins on surrogate keys.
    """
    pre = fact.groupBy("date_key", "store_key", "customer_key").agg(
        F.sum("line_amount").alias("revenue"))
    joined = (pre.join(dim_date.select("date_key", "year", "month"), "date_key")
              .join(dim_store.select("store_key", "region"), "store_key")
              .join(dim_customer.select("customer_key", "segment"), "customer_key"))
    return joined.groupBy("year", "month", "region", "segment").agg(
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"))


def star_revenue_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue by year, month, region and segment at the time of sale."""
    wh = built_warehouse(spark, source_dir)
    return star_revenue(wh.table("fact_sales"), wh.table("dim_date"), wh.table("dim_store"),
                        wh.table("dim_customer"))


def daily_store_sales(fact: DataFrame, dim_store: DataFrame, dim_product: DataFrame,
                      by_product: bool = False) -> DataFrame:
    """Daily revenue and quantity per store and category (or product)."""
    pre = fact.groupBy("date_key", "store_key", "product_key").agg(
        F.sum("line_amount").alias("revenue"), F.sum("quantity").alias("quantity"))
    product_cols = ["category", "product_id", "product_name"] if by_product else ["category"]
    joined = (pre.join(dim_store.select("store_key", "store_id", "store_name"), "store_key")
              .join(dim_product.select("product_key", *product_cols), "product_key")
              .withColumn("full_date", date_from_key("date_key")))
    group = ["full_date", "store_id", "store_name", *product_cols]
    return joined.groupBy(*group).agg(
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
        F.sum("quantity").cast("bigint").alias("quantity"))


def promotion_sales(fact: DataFrame, dim_promotion: DataFrame) -> DataFrame:
    """Orders, lines and revenue of every promotion, the unknown member and unsold ones included."""
    day = date_from_key("date_key")
    dates = dim_promotion.select("promotion_key", "start_date", "end_date")
    sold = fact.join(dates, "promotion_key").groupBy("promotion_key").agg(
        F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines"), F.sum("line_amount").alias("revenue"),
        F.count_if((day < F.col("start_date")) | (day > F.col("end_date"))).alias("lines_outside_dates"))
    return (dim_promotion.select("promotion_key", "promotion_id", "promotion_name").join(sold, "promotion_key", "left")
            .fillna(0, ["orders", "lines", "lines_outside_dates"])
            .select("promotion_id", "promotion_name", "orders", "lines",
                    F.coalesce("revenue", F.lit(0)).cast("decimal(22,2)").alias("revenue"), "lines_outside_dates"))


def promotion_sales_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the fact with its promotions and report the sales of each."""
    x = Extracts(spark, source_dir)
    dimension_tables = ("dim_store", "dim_product", "dim_promotion", "dim_customer")
    wh = warehouse_copy(built_dimensions(spark, source_dir), "promotions", dimension_tables)
    wh.load_facts(x.orders, x.order_lines, line_promotions=x.table("line_promotions"))
    return promotion_sales(wh.table("fact_sales"), wh.table("dim_promotion"))


def fiscal_quarter_revenue(fact: DataFrame, dim_date: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Revenue per fiscal quarter and region beside that of the same quarter a fiscal year earlier."""
    daily = fact.groupBy("date_key", "store_key").agg(F.sum("line_amount").alias("revenue"))
    quarters = (daily.join(dim_date.select("date_key", "fiscal_year", "fiscal_quarter"), "date_key")
                .join(dim_store.select("store_key", "region"), "store_key")
                .groupBy("fiscal_year", "fiscal_quarter", "region").agg(F.sum("revenue").cast("decimal(22,2)").alias("revenue")))
    before = quarters.select((F.col("fiscal_year") + 1).alias("fiscal_year"), "fiscal_quarter", "region",
                             F.col("revenue").alias("revenue_year_before"))
    return (quarters.join(before, ["fiscal_year", "fiscal_quarter", "region"], "left")
            .withColumn("growth_pct", growth_percent("revenue", "revenue_year_before")))


def fiscal_quarter_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per fiscal quarter and region against the year before."""
    wh = built_warehouse(spark, source_dir)
    return fiscal_quarter_revenue(wh.table("fact_sales"), date_dimension_build(spark, source_dir), wh.table("dim_store"))


def _refresh(wh: Warehouse, table: str, df: DataFrame) -> DataFrame:
    path = wh.catalog.replace(table, df)
    return wh.spark.read.schema(df.schema).parquet(path)


def daily_store_category_sales_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the dashboard aggregate of daily sales per store and category."""
    wh = built_warehouse(spark, source_dir)
    agg = daily_store_sales(wh.table("fact_sales"), wh.table("dim_store"), wh.table("dim_product"))
    return _refresh(wh, "mv_daily_store_category_sales", agg)


def daily_store_product_sales_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the drill-through aggregate of daily sales per store and product."""
    wh = built_warehouse(spark, source_dir)
    agg = daily_store_sales(wh.table("fact_sales"), wh.table("dim_store"), wh.table("dim_product"),
                            by_product=True)
    return _refresh(wh, "mv_daily_store_product_sales", agg)
