"""Corrections of loaded facts equal a load from corrected extracts, in any number of batches."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from larder.operators import facts
from larder.plans import corrections, star
from larder.plans.validation import run_staged_validation
from larder.plans.warehouse import daily_replay, nightly_refresh
from larder.sources.extracts import Extracts


def by_line(df) -> dict:
    """order_line_id -> the other values but the key, which depends on the order of loading."""
    rows = df.collect()
    assert len({r.sales_key for r in rows}) == len({r.order_line_id for r in rows}) == len(rows)
    return {r.order_line_id: tuple(r)[1:] for r in rows}


@pytest.fixture(scope="module")
def extracts(spark, sf_small):
    return Extracts(spark, sf_small)


@pytest.fixture(scope="module")
def built(spark, sf_small):
    return star.built_warehouse(spark, sf_small)


def test_status_changes_equal_a_load_with_the_new_statuses(spark, built, extracts):
    changes = extracts.table("order_status_changes")
    latest = {r.order_id: r.status for r in changes.orderBy("changed_at").collect()}
    status = {r.order_id: latest.get(r.order_id, r.status) for r in extracts.orders.collect()}
    resolved = facts.resolve_batch(
        extracts.orders.withColumn("status", F.lit("completed")), extracts.order_lines, corrections.INITIAL_MARK,
        built.table("dim_store"), built.table("dim_product"), built.table("dim_customer"))
    expected = {r.order_line_id: tuple(r) for r in facts.fact_rows(resolved).collect() if status[r.order_id] == "completed"}

    wh = star.warehouse_copy(built, "test-statuses")
    before = {r.order_line_id: r.sales_key for r in wh.table("fact_sales").collect()}
    result = corrections.correct_order_statuses(wh, extracts.orders, extracts.order_lines, changes)
    assert result.inserted and result.removed and not result.replaced
    got = by_line(wh.table("fact_sales"))
    assert got == expected
    assert all(before[r.order_line_id] == r.sales_key for r in wh.table("fact_sales").collect() if r.order_line_id in before)
    commit = wh.catalog.last_commit()
    assert corrections.correct_order_statuses(wh, extracts.orders, extracts.order_lines, changes).changed == 0
    assert wh.catalog.last_commit() == commit

    halves = star.warehouse_copy(built, "test-statuses")
    middle = dt.datetime(2025, 12, 5, tzinfo=dt.timezone.utc)
    for part in (changes.where(F.col("changed_at") < middle), changes.where(F.col("changed_at") >= middle)):
        corrections.correct_order_statuses(halves, extracts.orders, extracts.order_lines, part)
    assert by_line(halves.table("fact_sales")) == expected


def test_staged_lines_in_batches_equal_one_load(spark, built, sf_small):
    clean = run_staged_validation(spark, sf_small).clean
    latest = {}
    for r in clean.collect():
        if r.order_line_id not in latest or r.received_at >= latest[r.order_line_id].received_at:
            latest[r.order_line_id] = r
    tables = ("dim_store", "dim_product", "dim_customer")
    once = star.warehouse_copy(built, "test-staged", tables)
    corrections.load_staged_sales(once, clean)
    expected = by_line(once.table("fact_sales"))
    assert expected and all((row[6], row[7], row[9]) == (line, latest[line].quantity, latest[line].line_amount)
                            for line, row in expected.items())
    waiting = {r.order_line_id for r in once.table("unresolved_sales_lines").collect()}
    assert set(expected) | waiting == set(latest) and not set(expected) & waiting

    split = star.warehouse_copy(built, "test-staged", tables)
    middle = sorted(r.received_at for r in latest.values())[len(latest) // 2].replace(tzinfo=dt.timezone.utc)
    corrections.load_staged_sales(split, clean.where(F.col("received_at") <= middle))
    keys = {r.order_line_id: r.sales_key for r in split.table("fact_sales").collect()}
    corrections.load_staged_sales(split, clean.where(F.col("received_at") > middle))
    assert by_line(split.table("fact_sales")) == expected
    assert all(keys[r.order_line_id] == r.sales_key for r in split.table("fact_sales").collect() if r.order_line_id in keys)


def test_nightly_replay_and_retry(spark, sf_small, extracts):
    plain, retried = (star.fresh_warehouse(spark, "test-replay") for _ in range(2))
    daily_replay(plain, extracts, star.AS_OF)
    loaded = daily_replay(retried, extracts, star.AS_OF, retry=True)
    late = {r.order_line_id for r in loaded.where("load_night > sale_night").collect()}
    assert late
    once, again = by_line(plain.table("fact_sales")), by_line(retried.table("fact_sales"))
    assert {line: row for line, row in again.items() if line not in late} == once and late <= set(again)
    waiting = {r.order_line_id for r in plain.table("unresolved_sales_lines").collect()}
    assert {r.order_line_id for r in retried.table("unresolved_sales_lines").collect()} == waiting - late
    nights = retried.table("run_audit").count()
    assert nights == extracts.orders.select(F.expr("datediff(max(order_ts), min(order_ts)) + 1")).first()[0]
    assert retried.mark() == plain.mark()

    # Retrying after the replay gives what retrying every night gives.
    result = corrections.retry_unresolved(plain)
    assert result.inserted == len(late)
    assert by_line(plain.table("fact_sales")) == again
    assert corrections.retry_unresolved(plain).changed == 0


def test_staged_load_needs_no_other_fact(spark, built, sf_small, monkeypatch):
    def refuse(*_):
        raise AssertionError("the fact of the order system is not needed")
    monkeypatch.setattr(star, "built_warehouse", refuse)
    assert corrections.staged_sales_fact_load(spark, sf_small).count()
