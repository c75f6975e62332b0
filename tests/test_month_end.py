"""Month-end jobs and the dead-letter replay against plain Python over small tables."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from larder.operators import month_end as operators
from larder.plans import month_end, star
from larder.plans.validation import replay_dead_letters, staged_sales_validation, validate_staged_batch
from larder.sources.extracts import Extracts

ZERO = decimal.Decimal(0)


@pytest.fixture(scope="module")
def x(spark, sf_small):
    return Extracts(spark, sf_small)


@pytest.fixture(scope="module")
def orders(x):
    return {r.order_id: r for r in x.orders.collect()}


@pytest.fixture(scope="module")
def lines(x):
    return x.order_lines.collect()


def test_reconciliation_puts_every_line_down_to_its_cause(spark, sf_small, x, orders, lines):
    loaded = {r.order_line_id for r in star.built_warehouse(spark, sf_small).table("fact_sales").collect()}
    latest = {r.order_id: r.status for r in x.table("order_status_changes").orderBy("changed_at").collect()}
    stores, products = ({r[0] for r in t.collect()} for t in (x.stores, x.products))
    expected = defaultdict(lambda: [0, ZERO, ZERO])
    for line in lines:
        order = orders.get(line.order_id)
        if order is None:
            continue
        completed, inside = latest.get(order.order_id, order.status) == "completed", line.order_line_id in loaded
        if not completed and not inside:
            continue
        if inside:
            cause = "matched" if completed else "no_longer_completed"
        elif order.status != "completed":
            cause = "completed_late"
        elif order.store_id not in stores:
            cause = "unknown_store"
        else:
            cause = "unresolved_customer" if line.product_id in products else "unknown_product"
        entry = expected[order.order_ts.date().replace(day=1), cause]
        entry[0] += 1
        entry[1] += line.line_amount * inside
        entry[2] += line.line_amount * completed
    found = month_end.warehouse_source_reconciliation(spark, sf_small).collect()
    assert {(r.month, r.cause): [r.lines, r.fact_revenue, r.source_revenue] for r in found} == expected
    assert len(found) == len(expected) and len({r.cause for r in found}) > 3


def test_price_history_follows_the_most_frequent_price_of_each_day(spark, sf_small, x, orders, lines):
    promoted = {r.order_line_id for r in x.table("line_promotions").collect()}
    charged = defaultdict(Counter)
    for line in lines:
        order = orders.get(line.order_id)
        if (order and order.status == "completed" and order.order_ts.date() < star.AS_OF and line.quantity > 0
                and line.order_line_id not in promoted):
            price = (line.line_amount / line.quantity).quantize(decimal.Decimal("0.01"), decimal.ROUND_HALF_UP)
            charged[line.product_id, order.order_ts.date()][price] += 1
    days = defaultdict(list)
    for (product, day), prices in sorted(charged.items()):
        days[product].append((day, max(prices, key=lambda p: (prices[p], p))))
    expected = set()
    for product in x.products.collect():
        known = [*days[product.product_id], (star.AS_OF, product.unit_price)]
        starts = [known[i] for i in range(len(known)) if not i or known[i][1] != known[i - 1][1]]
        ends = [day for day, _ in starts[1:]] + [dt.date(9999, 12, 31)]
        expected |= {(product.product_id, price, day, end, end.year == 9999) for (day, price), end in zip(starts, ends)}
    found = month_end.product_price_history(spark, sf_small).collect()
    assert {(r.product_id, r.unit_price, r.valid_from, r.valid_to, r.is_current) for r in found} == expected
    assert len({r.product_key for r in found}) == len(found) == len(expected)


def test_customer_months_equal_a_count_over_all_orders(spark, sf_small, orders, lines):
    revenue = defaultdict(lambda: ZERO)
    for line in lines:
        revenue[line.order_id] += line.line_amount
    bought = defaultdict(list)
    for order in orders.values():
        if order.status == "completed":
            bought[order.customer_id].append((order.order_ts.date(), revenue[order.order_id]))
    months = [dt.date(2024 + (5 + i) // 12, (5 + i) % 12 + 1, 1) for i in range(18)]
    expected = set()
    for v in star.built_warehouse(spark, sf_small).table("dim_customer").collect():
        for month in months:
            end = (month + dt.timedelta(days=31)).replace(day=1) - dt.timedelta(days=1)
            if v.valid_from <= end < v.valid_to:
                so_far = [b for b in bought[v.customer_id] if b[0] <= end]
                now = [b for b in so_far if b[0] >= month]
                expected.add((month, v.customer_id, v.city, v.segment, len(now), sum((b[1] for b in now), ZERO), len(so_far),
                              sum((b[1] for b in so_far), ZERO), max((b[0] for b in so_far), default=None)))
    found = month_end.customer_month_snapshot(spark, sf_small).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


@pytest.mark.parametrize("folder", ["sf_small", "sf_mid", "odd"])
def test_forecast_beats_the_week_before_and_ignores_what_follows(spark, request, folder):
    x, start = Extracts(spark, request.getfixturevalue(folder)), month_end.FORECAST_START
    rows = operators.forecast_store_revenue(x.stores, x.orders, x.order_lines, start).collect()
    assert len(rows) == 28 * x.stores.select("store_id").distinct().count()
    week = {(r.store_id, r.sale_date): float(r.revenue) for r in operators.daily_store_revenue(
        x.orders, x.order_lines, start - dt.timedelta(7), start).collect()}
    plain = lambda r: week.get((r.store_id, r.sale_date - dt.timedelta(7 * ((r.sale_date - start).days // 7 + 1))), 0.0)
    error = sum((r.forecast_revenue - float(r.actual_revenue)) ** 2 for r in rows)
    assert error <= sum((plain(r) - float(r.actual_revenue)) ** 2 for r in rows)
    past = x.orders.where(F.col("order_ts") < F.lit(dt.datetime(start.year, start.month, start.day)))
    again = operators.forecast_store_revenue(x.stores, past, x.order_lines, start).collect()
    assert {(r[0], r[1]): pytest.approx(r[2]) for r in again} == {(r[0], r[1]): r[2] for r in rows}
    assert all(r.forecast_revenue >= 0 and (r.actual_revenue == 0) for r in again)


def test_replayed_dead_letters_complete_the_clean_table(spark, sf_small, x):
    wh = star.fresh_warehouse(spark, "dead-letters")
    few = x.customers.where("signup_date < DATE'2024-01-01'")
    validate_staged_batch(wh, x.staged_sales, few, x.products, x.stores, "morning")
    before = wh.table("staged_sales_clean").count()
    released = replay_dead_letters(wh, x.customers, x.products, x.stores)
    clean = Counter(map(tuple, wh.table("staged_sales_clean").collect()))
    assert clean == Counter(map(tuple, staged_sales_validation(spark, sf_small).collect()))
    assert 0 < released.count() == sum(clean.values()) - before
    assert sum(clean.values()) + wh.table("dead_letter").count() == x.staged_sales.count()
    commit = wh.catalog.last_commit()
    assert replay_dead_letters(wh, x.customers, x.products, x.stores).count() == 0 and wh.catalog.last_commit() == commit
