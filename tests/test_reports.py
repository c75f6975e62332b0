"""Sales reports and lookups against their reference SQL on two data sets."""

from __future__ import annotations

import pytest

from compare import duck
from larder.plans import reports

REPORTS = [
    "revenue_by_region", "monthly_revenue", "monthly_region_revenue", "month_over_month_growth",
    "daily_running_revenue",
    "customers_without_orders", "order_store_listing", "customer_contact_list",
    "customer_name_search", "customers_in_segments", "customer_order_lookup",
    "store_month_order_count", "table_row_counts", "first_order_dates", "orphan_order_lines",
    "orders_without_lines", "staged_duplicate_keys", "products_bought_together", "customer_retention_cohorts",
]


def test_sorted_reports_keep_their_order(spark, sf_mid):
    rows = reports.revenue_by_region(spark, sf_mid).collect()
    assert [r.revenue for r in rows] == sorted((r.revenue for r in rows), reverse=True)
    months = [r.month for r in reports.monthly_region_revenue(spark, sf_mid).collect()]
    assert months == sorted(months)


def test_sample_rows_come_from_listing(spark, sf_mid):
    sample = reports.sample_order_rows(spark, sf_mid).collect()
    listing = {r.order_id: r for r in reports.order_store_listing(spark, sf_mid).collect()}
    assert len(sample) == 10 and len({r.order_id for r in sample}) == 10
    assert all(listing[r.order_id] == r for r in sample)


def test_approx_distinct_within_five_percent(spark, sf_mid):
    exact = {(r[0], r[1]): r[2] for r in duck(sf_mid).execute("""
        SELECT s.region, CAST(date_trunc('month', timezone('UTC', o.order_ts)) AS DATE), COUNT(DISTINCT o.customer_id)
        FROM purchase_orders o JOIN stores s ON s.store_id = o.store_id
        WHERE o.status = 'completed' GROUP BY 1, 2""").fetchall()}
    got = {(r.region, r.month): r.customers
           for r in reports.approx_distinct_customers_region_month(spark, sf_mid).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_quantiles_rank_bounds(spark, sf_mid):
    values = {}
    for region, v in duck(sf_mid).execute("""
        SELECT s.region, SUM(ol.line_amount) FROM purchase_orders o
        JOIN order_lines ol ON ol.order_id = o.order_id JOIN stores s ON s.store_id = o.store_id
        WHERE o.status = 'completed' GROUP BY o.order_id, s.region""").fetchall():
        values.setdefault(region, []).append(v)
    rows = reports.approx_order_value_quantiles(spark, sf_mid).collect()
    assert {r.region for r in rows} == set(values)
    for r in rows:
        vs = sorted(values[r.region])
        n = len(vs)
        assert r.orders == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            lo = sum(1 for v in vs if v < got) + 1
            hi = sum(1 for v in vs if v <= got)
            assert lo <= hi, "quantile is not one of the values"
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_lookups_on_clustered_layouts(spark, sf_mid, tmp_path):
    from larder.plans import layouts

    root = str(tmp_path / "layouts")
    layouts.clustered_order_layout(spark, sf_mid, root=root).collect()
    by_customer = f"{root}/purchase_orders_by_customer"
    by_store = f"{root}/purchase_orders_by_store_time"
    assert (sorted(map(tuple, reports.customer_order_lookup(spark, sf_mid, orders_dir=by_customer).collect()))
            == sorted(map(tuple, reports.customer_order_lookup(spark, sf_mid).collect())))
    assert (reports.store_month_order_count(spark, sf_mid, orders_dir=by_store).first()
            == reports.store_month_order_count(spark, sf_mid).first())
