"""Physical layouts, exports, statistics and source checks.

* Partitioned fact copies let filters on the partition column skip whole
  folders.  Rows are spread over write tasks by (partition value, hash
  bucket), so the busiest store or year is written by several tasks instead
  of one.
* The clustered order layouts stand in for indexes: range-partitioned
  and sorted files whose Parquet min/max statistics let selective filters skip
  row groups.
* CSV export, table statistics and the source rule report are written next
  to the data they describe.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import checks, profiling, sales
from larder.plans.star import built_warehouse
from larder.session import COMPRESSION, shared_dir
from larder.sources import schemas
from larder.sources.catalog import TableCatalog
from larder.sources.extracts import Extracts

# Rows per write task of a partitioned copy (and per file): bounds file size
# whatever the partition skew.
ROWS_PER_TASK = 5_000_000


def write_partitioned(df: DataFrame, path: str, column: str,
                      rows_per_file: int = ROWS_PER_TASK, gather: bool = True) -> None:
    """Write ``df`` partitioned by ``column``.

    Rows are rebalanced on the column: Spark gathers small values into common
    tasks and splits a value that holds a large share of the rows over several.
    Without ``gather`` they are written as they lie, for files that hold few values each.
    """
    ((df.hint("rebalance", column) if gather else df)
     .write.mode("errorifexists")
     .option("maxRecordsPerFile", rows_per_file)
     .partitionBy(column).parquet(path, compression=COMPRESSION))


def fact_sales_partitioned_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy of the fact partitioned by sale year (``date_key div 10000``)."""
    wh = built_warehouse(spark, source_dir)
    fact = wh.table("fact_sales").withColumn("sale_year", (F.col("date_key") / 10000).cast("int"))
    path = wh.catalog.new_path("fact_sales_by_year")
    write_partitioned(fact, path, "sale_year", gather=False)  # the fact lies by month
    schema = fact.schema
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def fact_sales_partitioned_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy of the fact partitioned by store key."""
    wh = built_warehouse(spark, source_dir)
    fact = wh.table("fact_sales")
    path = wh.catalog.new_path("fact_sales_by_store")
    write_partitioned(fact, path, "store_key")
    schema = fact.schema
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def clustered_write(df: DataFrame, path: str, columns: list[str],
                    partitions: int | None = None) -> None:
    """Range-partition and sort ``df`` on ``columns`` so min/max statistics prune row groups."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.repartitionByRange(n, *columns).sortWithinPartitions(*columns)
     .write.mode("errorifexists").parquet(path))


# Clustered layouts that stand in for indexes: table, layout name, sort columns.
ORDER_LAYOUTS = (
    ("purchase_orders", "by_customer", ["customer_id", "order_ts"]),
    ("purchase_orders", "by_store_time", ["store_id", "order_ts"]),
    ("order_lines", "by_order", ["order_id", "order_line_id"]),
)


def clustered_order_layout(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Write the clustered copies of orders and lines; report rows and files per layout."""
    x = Extracts(spark, source_dir)
    root = (root or shared_dir(spark, "layouts")).rstrip("/")
    frames = {"purchase_orders": x.orders, "order_lines": x.order_lines}
    reports = []
    for table, layout, columns in ORDER_LAYOUTS:
        path = f"{root}/{table}_{layout}"
        clustered_write(frames[table], path, columns)
        back = spark.read.schema(frames[table].schema).parquet(path)
        per_file = (back.select(F.input_file_name().alias("file")).groupBy("file")
                    .agg(F.count(F.lit(1)).alias("n")))
        reports.append(per_file.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
            F.count(F.lit(1)).cast("bigint").alias("file_count"))
            .select(F.lit(table).alias("table_name"), F.lit(layout).alias("layout"),
                    F.lit(",".join(columns)).alias("sort_columns"), "row_count", "file_count"))
    return checks.stack(reports)


# CSV dialect of exports: a header line, fields quoted when needed, quotes doubled, white space
# at the ends of a text and line breaks inside it kept.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def export_csv(df: DataFrame, target: str, files: int | None = 1) -> DataFrame:
    """Write ``df`` as CSV with a header to ``target`` and return it read back.

    Decimals are written in plain notation; text with commas or quotes is
    quoted.  ``files`` is for small reports meant for people (one file);
    pass None to keep the frame's partitioning for large exports.
    """
    out = df.coalesce(files) if files else df
    out.write.mode("errorifexists").options(**CSV_OPTIONS).csv(target)
    return df.sparkSession.read.schema(df.schema).options(**CSV_OPTIONS).csv(target)


def report_csv_export(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write revenue by region as CSV with a header and read the files back."""
    x = Extracts(spark, source_dir)
    report = sales.revenue_by_region(x.orders, x.order_lines, x.stores)
    return export_csv(report, target or shared_dir(spark, "exports") + "/revenue_by_region")


EXTRACT_TABLES = ("customers", "stores", "products", "purchase_orders", "order_lines")


def table_statistics(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Exact row, NULL and distinct counts per column of the five extracts, stored."""
    x = Extracts(spark, source_dir)
    stats = checks.stack([profiling.column_statistics(x.table(t), t) for t in EXTRACT_TABLES])
    catalog = TableCatalog(spark, root or shared_dir(spark, "statistics"))
    path = catalog.replace("table_statistics", stats)
    return spark.read.schema(stats.schema).parquet(path)


# Source rules: (table, rule, how it is checked).
SEGMENTS = ("Standard", "Loyalty", "Premium")
REGIONS = ("North", "South", "East", "West")
STATUSES = ("completed", "cancelled", "returned")


# Columns that a source row may leave empty.
OPTIONAL = {"customers": ("email",)}


def table_rule_counts(table_name: str, df: DataFrame, key: str, row_rules: dict,
                      references: dict) -> DataFrame:
    """Violations of one table's rules, one row per rule.

    Rules on single rows, ``not_null`` among them, are summed in one scan.  Duplicated keys (``pk_unique``)
    and references read their key column alone, and each distinct key is looked up once.  Except for
    ``not_null``, a rule on a NULL value passes.
    """
    required = [F.col(c).isNull() for c in df.columns if c not in OPTIONAL.get(table_name, ())]
    broken = {"not_null": reduce(Column.__or__, required), **row_rules}
    counts = df.agg(*[F.count_if(F.coalesce(rule, F.lit(False))).alias(name) for name, rule in broken.items()])
    stacked = ", ".join(f"'{name}', {name}" for name in broken)
    parts = [counts.selectExpr(f"stack({len(broken)}, {stacked}) as (rule_name, failed)"),
             profiling.duplicated_key_count(df, [key]).select(F.lit("pk_unique").alias("rule_name"), "failed")]
    parts += [checks.orphan_count(df.filter(F.col(column).isNotNull()), column, parent).select(
        F.lit(name).alias("rule_name"), "failed") for name, (column, parent) in references.items()]
    return checks.stack(parts).select(F.lit(table_name).alias("table_name"), "rule_name",
                                      F.col("failed").cast("bigint").alias("failed"))


def source_rule_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of the source's key, not-null, check and reference rules, one row per rule."""
    c, s, p = tables["customers"], tables["stores"], tables["products"]
    o, ol = tables["purchase_orders"], tables["order_lines"]
    return checks.stack([
        table_rule_counts("customers", c, "customer_id",
                          {"segment_allowed": ~F.col("segment").isin(list(SEGMENTS))}, {}),
        table_rule_counts("stores", s, "store_id",
                          {"region_allowed": ~F.col("region").isin(list(REGIONS))}, {}),
        table_rule_counts("products", p, "product_id",
                          {"unit_price_nonnegative": F.col("unit_price") < 0}, {}),
        table_rule_counts("purchase_orders", o, "order_id",
                          {"status_allowed": ~F.col("status").isin(list(STATUSES))},
                          {"customer_exists": ("customer_id", c), "store_exists": ("store_id", s)}),
        table_rule_counts("order_lines", ol, "order_line_id",
                          {"quantity_positive": F.col("quantity") <= 0,
                           "line_amount_nonnegative": F.col("line_amount") < 0},
                          {"order_exists": ("order_id", o), "product_exists": ("product_id", p)}),
    ])


def source_extract_validation(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Typed copies of the extracts and their rule report, written and returned."""
    x = Extracts(spark, source_dir)
    catalog = TableCatalog(spark, root or shared_dir(spark, "extracts"))
    changes = []
    for t in EXTRACT_TABLES:
        changes.append((t, "", "replace", catalog.stage(t, x.table(t))))
    catalog.commit(changes)
    typed = {t: catalog.read(t, schemas.EXTRACTS[t]) for t in EXTRACT_TABLES}
    report = source_rule_report(typed)
    path = catalog.replace("source_rule_report", report)
    return spark.read.schema(report.schema).parquet(path)


def monthly_region_revenue_refresh(spark: SparkSession, source_dir: str,
                                   root: str | None = None) -> DataFrame:
    """Recompute the stored monthly revenue-by-region aggregate and read it back.

    The new contents are written to a fresh folder and published with one
    commit, so readers see the old or the new aggregate, never a mix.
    """
    x = Extracts(spark, source_dir)
    agg = sales.monthly_region_revenue(x.orders, x.order_lines, x.stores)
    catalog = TableCatalog(spark, root or shared_dir(spark, "dashboards"))
    catalog.replace("mv_monthly_region_revenue", agg)
    return catalog.read("mv_monthly_region_revenue", agg.schema).orderBy("month", "region")


def synthetic_oltp_generation(spark: SparkSession, source_dir: str, root: str | None = None,
                              seed: int = 7) -> DataFrame:
    """Generate synthetic operational tables sized like the extracts; report rows per table.

    The customer, order and product counts are read from the extracts, so the
    generated data grows with them.  The five tables are published together.
    """
    from larder.sources import generate

    x = Extracts(spark, source_dir)
    sizes = profiling.row_counts({"customers": x.customers, "purchase_orders": x.orders,
                                  "products": x.products}).first()
    tables = generate.generate(spark, max(int(sizes["customers"]), 1),
                               max(int(sizes["purchase_orders"]), 1),
                               max(int(sizes["products"]), 1), seed)
    catalog = TableCatalog(spark, root or shared_dir(spark, "synthetic"))
    catalog.commit([(t, "", "replace", catalog.stage(t, df)) for t, df in tables.items()])
    written = {t: catalog.read(t, df.schema) for t, df in tables.items()}
    return profiling.row_counts(written).selectExpr(
        "stack(5, 'stores', stores, 'products', products, 'customers', customers, "
        "'purchase_orders', purchase_orders, 'order_lines', order_lines) as (table_name, row_count)")
