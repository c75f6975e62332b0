"""Declared schemas of the operational extracts and the warehouse tables.

Ids are ``bigint``, money is exact ``decimal``, timestamps are instants
(``timestamp``) and days are ``date``.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
DATE = T.DateType()
TS = T.TimestampType()
BOOL = T.BooleanType()
PRICE = T.DecimalType(10, 2)
AMOUNT = T.DecimalType(12, 2)
PERCENT = T.DecimalType(5, 2)
REVENUE = T.DecimalType(22, 2)


def _schema(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


# Operational extracts.  Nullability follows the source DDL; a reader that
# applies a schema does not enforce it, so rule checks count violations.
CUSTOMERS = _schema(
    ("customer_id", LONG, False), ("full_name", STR, False), ("email", STR, True),
    ("city", STR, False), ("segment", STR, False), ("signup_date", DATE, False))

CUSTOMER_SNAPSHOTS = _schema(
    ("snapshot_date", DATE, False), ("customer_id", LONG, False), ("full_name", STR, False),
    ("email", STR, True), ("city", STR, False), ("segment", STR, False),
    ("signup_date", DATE, False))

STORES = _schema(("store_id", LONG, False), ("store_name", STR, False), ("region", STR, False))

PRODUCTS = _schema(
    ("product_id", LONG, False), ("product_name", STR, False), ("category", STR, False),
    ("unit_price", PRICE, False))

PROMOTIONS = _schema(
    ("promotion_id", LONG, False), ("promotion_name", STR, False), ("promotion_type", STR, False),
    ("discount_percent", PERCENT, True), ("start_date", DATE, True), ("end_date", DATE, True),
    ("is_active", BOOL, False))

PURCHASE_ORDERS = _schema(
    ("order_id", LONG, False), ("customer_id", LONG, False), ("store_id", LONG, False),
    ("order_ts", TS, False), ("status", STR, False))

ORDER_LINES = _schema(
    ("order_line_id", LONG, False), ("order_id", LONG, False), ("product_id", LONG, False),
    ("quantity", INT, False), ("line_amount", AMOUNT, False))

STAGED_SALES = _schema(
    ("order_id", LONG, False), ("order_line_id", LONG, False), ("sale_ts", TS, False),
    ("customer_id", LONG, True), ("product_id", LONG, True), ("store_id", LONG, True),
    ("quantity", INT, True), ("unit_price", PRICE, True), ("line_amount", AMOUNT, True),
    ("received_at", TS, False))

RUN_AUDIT = _schema(
    ("run_id", LONG, False), ("step_name", STR, False), ("started_at", TS, False),
    ("finished_at", TS, True), ("rows_read", LONG, True), ("rows_loaded", LONG, True),
    ("rows_rejected", LONG, True), ("status", STR, False))

ORDER_STATUS_CHANGES = _schema(("order_id", LONG, False), ("status", STR, False), ("changed_at", TS, False))

LINE_PROMOTIONS = _schema(("order_line_id", LONG, False), ("promotion_id", LONG, False))

EXTRACTS = {
    "customers": CUSTOMERS,
    "customer_snapshots": CUSTOMER_SNAPSHOTS,
    "stores": STORES,
    "products": PRODUCTS,
    "promotions": PROMOTIONS,
    "purchase_orders": PURCHASE_ORDERS,
    "order_lines": ORDER_LINES,
    "order_status_changes": ORDER_STATUS_CHANGES,
    "line_promotions": LINE_PROMOTIONS,
    "staged_sales": STAGED_SALES,
    "run_audit": RUN_AUDIT,
}

# Warehouse tables.
DIM_STORE = _schema(
    ("store_key", LONG, False), ("store_id", LONG, False), ("store_name", STR, False),
    ("region", STR, False))

DIM_PRODUCT = _schema(
    ("product_key", LONG, False), ("product_id", LONG, False), ("product_name", STR, False),
    ("category", STR, False), ("unit_price", PRICE, False), ("valid_from", DATE, False),
    ("valid_to", DATE, False), ("is_current", BOOL, False))

DIM_CUSTOMER = _schema(
    ("customer_key", LONG, False), ("customer_id", LONG, False), ("full_name", STR, False),
    ("email", STR, True), ("city", STR, False), ("segment", STR, False),
    ("valid_from", DATE, False), ("valid_to", DATE, False), ("is_current", BOOL, False))

DIM_PROMOTION = _schema(
    ("promotion_key", LONG, False), ("promotion_id", LONG, False), ("promotion_name", STR, False),
    ("promotion_type", STR, False), ("discount_percent", PERCENT, True),
    ("start_date", DATE, True), ("end_date", DATE, True), ("is_active", BOOL, False))

FACT_SALES = _schema(
    ("sales_key", LONG, False), ("date_key", INT, False), ("customer_key", LONG, False),
    ("product_key", LONG, False), ("store_key", LONG, False), ("promotion_key", LONG, False),
    ("order_id", LONG, False), ("order_line_id", LONG, False), ("quantity", INT, False),
    ("unit_price", PRICE, False), ("line_amount", AMOUNT, False))

SALES_BATCH = _schema(
    ("order_line_id", LONG, False), ("order_id", LONG, False), ("order_ts", TS, False),
    ("customer_id", LONG, False), ("store_id", LONG, False), ("product_id", LONG, False),
    ("quantity", INT, False), ("line_amount", AMOUNT, False))

ETL_CONTROL = _schema(("table_name", STR, False), ("high_water_mark", TS, False))

ETL_RUN_LOG = _schema(
    ("run_id", LONG, False), ("table_name", STR, False), ("started_at", TS, False),
    ("finished_at", TS, True), ("rows_loaded", LONG, True), ("status", STR, False))

DEAD_LETTER = _schema(
    ("dead_letter_id", LONG, False), ("rejected_at", TS, False), ("source_table", STR, False),
    ("rule_violated", STR, False), ("raw_row", STR, False))
