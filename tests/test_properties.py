"""Property tests: classification and fact rules against plain-Python versions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from larder.operators import validation
from larder.sources import schemas

UTC = dt.timezone.utc
KNOWN = {1, 2}

ids = st.one_of(st.none(), st.integers(min_value=0, max_value=3))
money = st.one_of(st.none(), st.decimals(min_value=D("-2.00"), max_value=D("2.00"), places=2))
quantity = st.one_of(st.none(), st.integers(min_value=-1, max_value=2))
staged_row = st.tuples(quantity, money, money, ids, ids, ids)


def expected_violation(q, price, amount, customer, product, store):
    if q is None or q <= 0:
        return "quantity_not_positive"
    if price is None or price < 0:
        return "unit_price_invalid"
    if amount is None or amount < 0:
        return "line_amount_invalid"
    if customer not in KNOWN:
        return "unknown_customer"
    if product not in KNOWN:
        return "unknown_product"
    if store not in KNOWN:
        return "unknown_store"
    return None


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(staged_row, min_size=1, max_size=12))
def test_classification_matches_the_rule_list(spark, rows):
    customers = spark.createDataFrame(
        [(k, f"C{k}", None, "X", "Standard", dt.date(2024, 1, 1)) for k in KNOWN], schemas.CUSTOMERS)
    products = spark.createDataFrame([(k, f"P{k}", "Dairy", D("1.00")) for k in KNOWN], schemas.PRODUCTS)
    stores = spark.createDataFrame([(k, f"S{k}", "North") for k in KNOWN], schemas.STORES)
    ts = dt.datetime(2025, 1, 1, tzinfo=UTC)
    staged = spark.createDataFrame(
        [(i, i, ts, c, p, s, q, price, amount, ts) for i, (q, price, amount, c, p, s) in enumerate(rows)],
        schemas.STAGED_SALES)
    got = {r.order_line_id: r.violation
           for r in validation.classify(staged, customers, products, stores).collect()}
    assert got == {i: expected_violation(*row) for i, row in enumerate(rows)}
    clean = validation.clean_rows(validation.classify(staged, customers, products, stores)).count()
    assert clean == sum(1 for row in rows if expected_violation(*row) is None)
