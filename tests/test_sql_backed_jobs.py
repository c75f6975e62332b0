"""Jobs beyond the sales reports, compared with their reference SQL."""

from __future__ import annotations


import pytest
from larder.plans import corrections, layouts, monitoring, star, validation
from larder.plans import sql as reference_sql
from larder.streaming import staged_sales as streams

JOBS = {
    "staged_sales_classification": validation.staged_sales_classification,
    "staged_sales_validation": validation.staged_sales_validation,
    "latest_runs": monitoring.latest_runs_report,
    "load_freshness_alert": monitoring.load_freshness_alert,
    "reject_rate_alert": monitoring.reject_rate_alert_report,
    "source_extract_validation": layouts.source_extract_validation,
    "table_statistics": layouts.table_statistics,
    "monthly_region_revenue_refresh": layouts.monthly_region_revenue_refresh,
    "report_csv_export": layouts.report_csv_export,
    "surrogate_key_assignment": star.surrogate_key_assignment,
    "incremental_extract_lookback": star.incremental_extract_lookback,
    "scd2_change_set": star.scd2_change_set,
    "fact_sales_totals": star.fact_sales_totals,
    "unresolved_sales_lines": star.unresolved_sales_lines,
    "amount_consistency_check": star.amount_consistency_check,
    "future_date_check": star.future_date_check,
    "warehouse_quality_report": star.warehouse_quality_report,
    "daily_store_category_sales_refresh": star.daily_store_category_sales_refresh,
    "daily_store_product_sales_refresh": star.daily_store_product_sales_refresh,
    "warehouse_nightly_refresh": star.warehouse_nightly_refresh,
    "star_revenue_by_segment": star.star_revenue_by_segment,
    "late_status_changes": corrections.late_status_changes,
    "promotion_sales_report": star.promotion_sales_report,
    "fiscal_quarter_comparison": star.fiscal_quarter_comparison,
    "staged_sales_stream_validation": streams.staged_sales_stream_validation,
    "staged_sales_stream_store_hourly_revenue": streams.staged_sales_stream_store_hourly_revenue,
}


def test_every_sql_file_names_a_job():
    import larder.plans.reports as reports
    names = set(reference_sql.available())
    known = set(JOBS) | {n for n in names if hasattr(reports, n)}
    assert names <= known
