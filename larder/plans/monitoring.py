"""Load monitoring over the run audit log: latest runs, freshness and reject-rate alerts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.dates import ts_literal
from larder.sources.extracts import Extracts

# Clock of the monitoring reports over the audit extract.
MONITOR_NOW = dt.datetime(2025, 11, 23, 8, 0, 0, tzinfo=dt.timezone.utc)


def latest_runs(audit: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` runs with the largest run id, newest first (a top-k, not a full sort)."""
    return audit.orderBy(F.col("run_id").desc()).limit(n)


def freshness_alert(audit: DataFrame, now: dt.datetime, hours: int = 26,
                    step: str = "load_fact_sales") -> DataFrame:
    """True when no successful ``step`` finished strictly within the last ``hours``."""
    since = ts_literal(now - dt.timedelta(hours=hours))
    fresh = ((F.col("step_name") == F.lit(step)) & (F.col("status") == F.lit("success"))
             & (F.col("finished_at") > since))
    return audit.agg((F.count_if(F.coalesce(fresh, F.lit(False))) == 0).alias("should_alert"))


def reject_rate_alert(audit: DataFrame, threshold: Decimal = Decimal("0.01")) -> DataFrame:
    """Whether the latest run rejected more than ``threshold`` of what it read.

    Exact decimal comparison; NULL when nothing (or an unknown number) was
    read; no row for an empty log.
    """
    latest = latest_runs(audit, 1)
    read = F.col("rows_read").cast("decimal(38,0)")
    rejected = F.col("rows_rejected").cast("decimal(38,0)")
    alert = F.when(read != 0, rejected > read * F.lit(threshold))
    return latest.select(alert.alias("should_alert"))


def latest_runs_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five most recent load runs."""
    return latest_runs(Extracts(spark, source_dir).run_audit)


def load_freshness_alert(spark: SparkSession, source_dir: str,
                         now: dt.datetime = MONITOR_NOW, hours: int = 26) -> DataFrame:
    """Alert when no successful fact load finished within the last ``hours``."""
    return freshness_alert(Extracts(spark, source_dir).run_audit, now, hours)


def reject_rate_alert_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alert when the latest run rejected more than 1% of its rows."""
    return reject_rate_alert(Extracts(spark, source_dir).run_audit)
