"""Validation of staged point-of-sale lines.

Each staged row is labelled with the first rule it breaks, in a fixed order;
NULL fails every rule, a zero price or amount passes, and amounts are not
compared with quantity x price.  Reference lookups use the operational
extracts and look each distinct key up once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.dates import utc_timestamp
from larder.functions.rows import row_to_json

# Validation rules in the order they are checked; a row's violation is the first it fails.
RULES = (
    "quantity_not_positive",
    "unit_price_invalid",
    "line_amount_invalid",
    "unknown_customer",
    "unknown_product",
    "unknown_store",
)

STAGED_COLUMNS = ["order_id", "order_line_id", "sale_ts", "customer_id", "product_id", "store_id",
                  "quantity", "unit_price", "line_amount", "received_at"]


def flag_known(df: DataFrame, parent: DataFrame, key: str, flag: str) -> DataFrame:
    """Add ``flag``, true where ``df.key`` exists in ``parent`` and NULL elsewhere.

    The distinct keys of ``df`` are looked up once; only those without a parent, usually few, are joined back.  So
    a key with a large share of the rows is one row in the lookup.  Parents are joined by a merge, never broadcast:
    they grow with the business, and a stream looks them up once per micro-batch.
    """
    keys = df.select(key).filter(F.col(key).isNotNull()).distinct()
    missing = keys.join(parent.select(key).hint("merge"), key, "left_anti").withColumn("__missing", F.lit(True))
    known = F.when(F.col(key).isNotNull() & F.col("__missing").isNull(), F.lit(True))
    return df.join(missing, key, "left").select(*df.columns, known.alias(flag))


def classify(staged: DataFrame, customers: DataFrame, products: DataFrame,
             stores: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """Every staged row (repeats kept) plus ``violation``, NULL for a clean row, and the columns named in ``more``."""
    looked_up = flag_known(staged, customers, "customer_id", "__c")
    looked_up = flag_known(looked_up, products, "product_id", "__p")
    looked_up = flag_known(looked_up, stores, "store_id", "__s")
    checks: list[tuple[str, Column]] = [
        ("quantity_not_positive", F.col("quantity").isNull() | (F.col("quantity") <= 0)),
        ("unit_price_invalid", F.col("unit_price").isNull() | (F.col("unit_price") < 0)),
        ("line_amount_invalid", F.col("line_amount").isNull() | (F.col("line_amount") < 0)),
        ("unknown_customer", F.col("__c").isNull()),
        ("unknown_product", F.col("__p").isNull()),
        ("unknown_store", F.col("__s").isNull()),
    ]
    violation = F.lit(None).cast("string")
    for name, failed in reversed(checks):
        violation = F.when(failed, F.lit(name)).otherwise(violation)
    return looked_up.select(*STAGED_COLUMNS, violation.alias("violation"), *more)


def clean_rows(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("violation").isNull()).select(*STAGED_COLUMNS)


def dead_letter_rows(classified: DataFrame, rejected_at: dt.datetime,
                     source_table: str = "staged_sales") -> DataFrame:
    """Dead-letter rows (without id): rule broken and a JSON copy of the whole row."""
    return classified.filter(F.col("violation").isNotNull()).select(
        F.lit(utc_timestamp(rejected_at)).cast("timestamp").alias("rejected_at"),
        F.lit(source_table).alias("source_table"),
        F.col("violation").alias("rule_violated"),
        row_to_json(*STAGED_COLUMNS, "violation").alias("raw_row"),
        *STAGED_COLUMNS)


# Tie-break after ``received_at`` when two rows of one line id arrive at the same instant.
LATEST_ORDER = ["received_at", "order_id", "sale_ts", "customer_id", "product_id", "store_id",
                "quantity", "unit_price", "line_amount"]


def latest_line_rows(classified: DataFrame) -> DataFrame:
    """Per ``order_line_id`` the row with the latest ``received_at``.

    Rows tied on it should be exact copies; if they are not, the row that is
    largest column by column (NULL lowest) wins, so the pick is deterministic.
    ``max_by`` combines map-side, so a line id repeated many times is one row
    per task before the shuffle.
    """
    cols = [c for c in classified.columns if c != "order_line_id"]
    order = F.struct(*[F.col(c) for c in LATEST_ORDER])
    latest = classified.groupBy("order_line_id").agg(
        F.max_by(F.struct(*cols), order).alias("__r"))
    return latest.select("order_line_id", *[F.col("__r")[c].alias(c) for c in cols])
