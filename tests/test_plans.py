"""Physical plans: pushdown, pruning, partial top-n, and no nested-loop joins."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from pyspark.sql import functions as F

from larder.operators import facts
from larder.plans import layouts, reports, star
from larder.sources.extracts import Extracts


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def test_report_scans_push_filters_and_prune_columns(spark, sf_mid):
    plan = plan_text(reports.revenue_by_region(spark, sf_mid))
    assert "EqualTo(status,completed)" in plan
    assert "struct<order_id:bigint,store_id:bigint,status:string>" in plan
    assert "struct<order_id:bigint,line_amount:decimal(12,2)>" in plan


def test_lookups_push_their_predicates(spark, sf_mid):
    assert "EqualTo(customer_id,1)" in plan_text(reports.customer_order_lookup(spark, sf_mid))
    plan = plan_text(reports.store_month_order_count(spark, sf_mid))
    assert "EqualTo(store_id,3)" in plan
    assert "GreaterThanOrEqual(order_ts" in plan and "LessThan(order_ts" in plan


def test_fact_batch_pushes_the_mark_and_prunes_the_fact(spark, sf_small):
    x = Extracts(spark, sf_small)
    wh = star.built_warehouse(spark, sf_small)
    mark = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    batch = facts.resolve_batch(x.orders, x.order_lines, mark, wh.table("dim_store"),
                                wh.table("dim_product"), wh.table("dim_customer"))
    plan = plan_text(batch)
    assert "GreaterThan(order_ts,2025-06-01" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_partitioned_copy_prunes_partitions(spark, sf_small):
    copy = layouts.fact_sales_partitioned_by_year(spark, sf_small)
    plan = plan_text(copy.filter(F.col("sale_year") == 2025))
    assert "PartitionFilters: [isnotnull(sale_year" in plan and "(sale_year" in plan


def test_top_customers_limit_each_store_before_the_shuffle(spark, sf_mid):
    df = reports.top_customers_per_store(spark, sf_mid)
    df.collect()
    assert "WindowGroupLimit" in plan_text(df)


def test_no_report_plans_a_nested_loop_or_cartesian_join(spark, sf_mid):
    jobs = [reports.revenue_by_region, reports.monthly_region_revenue, reports.top_customers_per_store,
            reports.first_order_dates, reports.customers_without_orders, reports.orders_without_lines,
            reports.table_row_counts, reports.fanout_revenue]
    for job in jobs:
        plan = plan_text(job(spark, sf_mid))
        assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan, job.__name__
