"""What readers see: facts enter only under their declared rules, and versions only after their checks.

``load_guarded`` loads batches of fact rows and refuses a batch whole when one of its rows breaks a rule.
``offer_version`` checks the warehouse as it stands and, if every check passes, moves the one pointer
that readers follow (``published``) to it.  A version is a commit number of the catalog, so all tables switch at once.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import checks, facts
from larder.plans.warehouse import RUN_AUDIT_SCHEMA, Warehouse
from larder.sources.catalog import APPEND

GUARDED_STEP = "load_guarded_facts"
POINTER_TABLE = "published_version"
REPORT_TABLE = "quality_report"

# Rules that every fact row must keep; a rule on a NULL value passes.
FACT_RULES = {
    "quantity_positive": "quantity > 0",
    "unit_price_nonnegative": "unit_price >= 0",
    "line_amount_nonnegative": "line_amount >= 0",
}


def load_guarded(wh: Warehouse, rows: DataFrame) -> DataFrame:
    """Load fact rows month by month; a month with a row that breaks a rule is not loaded at all.

    Besides ``FACT_RULES``, every sale day must be in the calendar.  Each month is a commit of its own with its audit
    row, refused ones too.  Returns one row per month: rows offered, rows that break a rule, rows loaded, status.
    """
    started = dt.datetime.now(dt.timezone.utc)
    broken = F.col("known_day").isNull()
    for rule in FACT_RULES.values():
        broken = broken | ~F.coalesce(F.expr(rule), F.lit(True))
    days = wh.table("dim_date").select("date_key", F.lit(True).alias("known_day"))
    month = F.expr("date_key div 100").cast("int")
    batch = wh.pinned(rows.join(days, "date_key", "left").withColumn("broken", broken), "guarded-facts")
    counts = sorted(batch.groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("n"), F.count_if("broken").alias("bad")).collect())
    good = [row["month"] for row in counts if not row["bad"]]
    changes: dict[int, list] = {}
    if good:
        for change in wh.stage_facts(batch.where(month.isin(good)).select(*facts.FACT_COLUMNS)):
            changes.setdefault(int(change[1]), []).append(change)
    finished, run_id = dt.datetime.now(dt.timezone.utc), wh.max_of("run_audit", "run_id")
    audit, report = {}, []
    for i, (key, n, bad) in enumerate(counts):
        loaded, status = (0, "failed") if bad else (n, "success")
        audit[key] = (run_id + i + 1, GUARDED_STEP, started, finished, n, loaded, n - loaded, status)
        report.append((dt.date(key // 100, key % 100, 1), n, bad, loaded, status))
    paths = wh.stage_each("run_audit", audit, RUN_AUDIT_SCHEMA)
    wh.catalog.commit(*[[*changes.get(key, []), ("run_audit", "", APPEND, paths[key])] for key in audit])
    return wh.spark.createDataFrame(
        report, "month date, rows_offered bigint, rows_breaking bigint, rows_loaded bigint, status string")


@dataclasses.dataclass
class Offer:
    """The outcome of offering a version to readers."""

    failed_checks: int
    published: bool
    report: DataFrame


def offer_version(wh: Warehouse, as_of: dt.date) -> Offer:
    """Check the warehouse and publish it to readers if all checks pass; the report is stored either way."""
    version = wh.catalog.last_commit()
    found = checks.quality_report(wh.table("fact_sales"), wh.table("dim_customer"), as_of)
    path = wh.catalog.append(REPORT_TABLE, found, part=f"version-{version}")
    report = wh.spark.read.schema(found.schema).parquet(path).orderBy(F.col("failed").desc(), "check_name")
    failed = report.where(F.col("status") == checks.FAIL).count()
    if not failed:
        wh.catalog.replace(POINTER_TABLE, wh.spark.createDataFrame([(version,)], "version bigint"))
    return Offer(failed, not failed, report)


def published(spark: SparkSession, root: str) -> Warehouse:
    """The warehouse as readers see it: every table of the version published last, or none before the first."""
    pointer = Warehouse(spark, root).catalog.read(POINTER_TABLE, spark.createDataFrame([], "version bigint").schema).first()
    return Warehouse(spark, root, upto=pointer[0] if pointer else 0)
