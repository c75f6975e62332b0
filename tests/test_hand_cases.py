"""Small hand-built inputs with known answers, including odd rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.operators import calendar, checks, sales, validation
from larder.operators.keys import assign_surrogate_keys
from larder.plans import monitoring
from larder.sources import schemas

UTC = dt.timezone.utc


def ts(*args):
    return dt.datetime(*args, tzinfo=UTC)


def test_fanout_and_preaggregated_revenue(spark):
    orders = spark.createDataFrame(
        [(1, 1, 1, ts(2025, 1, 1), "completed"), (2, 1, 1, ts(2025, 1, 2), "cancelled")],
        schemas.PURCHASE_ORDERS)
    lines = spark.createDataFrame(
        [(10, 1, 1, 1, D("10.00")), (11, 1, 1, 1, D("20.00")), (12, 2, 1, 1, D("5.00"))],
        schemas.ORDER_LINES)
    assert sales.fanout_revenue(orders, lines).first()[0] == D("65.00")
    assert sales.order_total_revenue(orders, lines).first()[0] == D("30.00")


def test_growth_skips_gaps_and_zero_bases(spark):
    monthly = spark.createDataFrame(
        [(dt.date(2025, 1, 1), D("100.00")), (dt.date(2025, 2, 1), D("150.00")),
         (dt.date(2025, 4, 1), D("0.00")), (dt.date(2025, 5, 1), D("50.00"))],
        "month date, revenue decimal(22,2)")
    rows = sales.month_over_month_growth(monthly).collect()
    assert [r.growth_pct for r in rows] == [None, D("50.0"), D("-100.0"), None]
    assert rows[2].prev_month == D("150.00")


def test_running_total_and_row_moving_average(spark):
    days = [dt.date(2025, 1, d) for d in (1, 2, 4, 7, 8, 10, 15, 20)]
    daily = spark.createDataFrame([(d, D(i + 1)) for i, d in enumerate(days)],
                                  "day date, revenue decimal(22,2)")
    rows = sales.running_revenue(daily).collect()
    assert rows[-1].running_total == D("36.00")
    assert [r.moving_average_7_rows for r in rows] == [
        D(x) for x in ("1.00", "1.50", "2.00", "2.50", "3.00", "3.50", "4.00", "5.00")]


def test_top_customers_break_ties_by_smaller_id(spark):
    orders = spark.createDataFrame(
        [(i, c, 1, ts(2025, 1, 1), "completed") for i, c in enumerate([1, 2, 3, 4], start=1)],
        schemas.PURCHASE_ORDERS)
    lines = spark.createDataFrame(
        [(i, i, 1, 1, D(v)) for i, v in enumerate(["50.00", "80.00", "50.00", "50.00"], start=1)],
        schemas.ORDER_LINES)
    stores = spark.createDataFrame([(1, "Only", "North")], schemas.STORES)
    customers = spark.createDataFrame(
        [(c, f"C{c}", None, "X", "Standard", dt.date(2024, 1, 1)) for c in (1, 2, 3, 4)],
        schemas.CUSTOMERS)
    rows = sales.top_customers_per_store(orders, lines, stores, customers).collect()
    assert [(r.customer_id, r.rank_in_store) for r in rows] == [(2, 1), (1, 2), (3, 3)]


def test_calendar_iso_fiscal_and_holidays(spark):
    cal = {r.full_date: r for r in calendar.date_dimension(
        spark, dt.date(2023, 1, 1), dt.date(2025, 2, 1)).collect()}
    expected = [
        (dt.date(2023, 1, 1), 7, 52, 1, 2022, 4, "New Year's Day"),
        (dt.date(2024, 2, 1), 4, 5, 32, 2024, 1, None),
        (dt.date(2024, 2, 29), 4, 9, 60, 2024, 1, None),
        (dt.date(2024, 7, 4), 4, 27, 186, 2024, 2, "Independence Day"),
        (dt.date(2024, 12, 25), 3, 52, 360, 2024, 4, "Christmas Day"),
        (dt.date(2024, 12, 30), 1, 1, 365, 2024, 4, None),
        (dt.date(2025, 1, 31), 5, 5, 31, 2024, 4, None),
    ]
    for d, dow, week, doy, fy, fq, holiday in expected:
        r = cal[d]
        assert (r.day_of_week, r.week_of_year, r.day_of_year, r.fiscal_year, r.fiscal_quarter,
                r.holiday_name, r.is_holiday) == (dow, week, doy, fy, fq, holiday, holiday is not None)
    assert cal[dt.date(2023, 1, 1)].date_key == 20230101 and cal[dt.date(2023, 1, 1)].is_weekend


def test_classification_first_failing_rule(spark):
    # Made-up staged rows; only id 1 exists in each parent table.
    parents = {
        "customers": spark.createDataFrame([(1, "A", None, "X", "Standard", dt.date(2024, 1, 1))],
                                           schemas.CUSTOMERS),
        "products": spark.createDataFrame([(1, "P", "Dairy", D("1.00"))], schemas.PRODUCTS),
        "stores": spark.createDataFrame([(1, "S", "North")], schemas.STORES),
    }
    cases = [
        (1, D("0.00"), D("0.00"), 1, 1, 1, None),
        (2, D("5.00"), D("7.00"), 1, 1, 1, None),
        (0, D("-1.00"), D("5.00"), 9, 1, 1, "quantity_not_positive"),
        (None, D("5.00"), D("5.00"), 1, 1, 1, "quantity_not_positive"),
        (1, None, D("5.00"), 1, 1, 1, "unit_price_invalid"),
        (1, D("5.00"), D("-0.01"), 1, 1, 1, "line_amount_invalid"),
        (1, D("5.00"), D("5.00"), None, 9, 1, "unknown_customer"),
        (1, D("5.00"), D("5.00"), 1, 9, 9, "unknown_product"),
        (1, D("5.00"), D("5.00"), 1, 1, 9, "unknown_store"),
    ]
    rows = [(100 + i, 200 + i, ts(2025, 1, 1), c, p, s, q, price, amount, ts(2025, 1, 1, 0, 5))
            for i, (q, price, amount, c, p, s, _) in enumerate(cases)]
    staged = spark.createDataFrame(rows + rows[:1], schemas.STAGED_SALES)
    got = validation.classify(staged, parents["customers"], parents["products"], parents["stores"])
    by_line = {}
    for r in got.collect():
        by_line.setdefault(r.order_line_id, []).append(r.violation)
    assert [by_line[200 + i][0] for i in range(len(cases))] == [c[-1] for c in cases]
    assert len(by_line[200]) == 2, "a repeated staged row stays repeated"


def test_dead_letter_json_round_trip(spark):
    staged = spark.createDataFrame(
        [(1, 2, ts(2025, 3, 31, 16, 6, 48, 50387), None, 5, 6, None, D("29.39"), D("58.78"),
          ts(2025, 3, 31, 16, 20, 47, 151259))], schemas.STAGED_SALES)
    classified = staged.withColumn("violation", F.lit("quantity_not_positive"))
    dead = validation.dead_letter_rows(classified, ts(2025, 4, 1)).first()
    parsed = spark.createDataFrame([(dead.raw_row,)], "j string").select(
        F.from_json("j", T.StructType(schemas.STAGED_SALES.fields + [T.StructField("violation", T.StringType())]),
                    {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}).alias("r")).first().r
    original = staged.first()
    assert tuple(parsed)[:10] == tuple(original)
    assert '"customer_id":null' in dead.raw_row and '"unit_price":29.39' in dead.raw_row


def test_quality_report_on_empty_and_duplicated_current(spark):
    fact = spark.createDataFrame([], schemas.FACT_SALES)
    dim = spark.createDataFrame([], schemas.DIM_CUSTOMER)
    rows = checks.quality_report(fact, dim, dt.date(2025, 1, 1)).collect()
    assert sorted(r.check_name for r in rows) == [
        "dim_customer.one_current_per_id", "fact_sales.amount_consistency",
        "fact_sales.no_future_dates", "fact_sales.no_orphan_customers"]
    assert all(r.failed == 0 and r.status == "PASS" for r in rows)
    three = spark.createDataFrame(
        [(k, 7, "N", None, "X", "Standard", dt.date(2024, 1, 1), dt.date(9999, 12, 31), True)
         for k in (1, 2, 3)], schemas.DIM_CUSTOMER)
    report = {r.check_name: r for r in checks.quality_report(fact, three, dt.date(2025, 1, 1)).collect()}
    assert report["dim_customer.one_current_per_id"].failed == 1
    report = checks.quality_report(fact, three, dt.date(2025, 1, 1))
    assert report.where("status = 'FAIL'").count() > 0


def test_freshness_and_reject_alerts(spark):
    now = ts(2025, 11, 23, 8)

    def audit(rows):
        return spark.createDataFrame(rows, schemas.RUN_AUDIT)

    def run(run_id, finished, read=None, rejected=None, step="load_fact_sales", status="success"):
        return (run_id, step, now - dt.timedelta(hours=30), finished, read, None, rejected, status)

    fresh = monitoring.freshness_alert
    assert fresh(audit([run(1, now - dt.timedelta(hours=25))]), now).first()[0] is False
    assert fresh(audit([run(1, now - dt.timedelta(hours=26))]), now).first()[0] is True
    assert fresh(audit([run(1, None)]), now).first()[0] is True
    assert fresh(audit([]), now).first()[0] is True
    reject = monitoring.reject_rate_alert
    assert reject(audit([run(1, now, 1000, 10)])).first()[0] is False
    assert reject(audit([run(1, now, 1000, 11)])).first()[0] is True
    assert reject(audit([run(1, now, 0, 0)])).first()[0] is None
    assert reject(audit([run(1, now, 1000, 11), run(2, now, 1000, 0, "validate", "failed")])
                  ).first()[0] is False
    assert reject(audit([])).collect() == []


def test_surrogate_keys_ignore_partitioning(spark):
    ids = spark.range(1, 2001).select((F.col("id") * 7 % 2003).alias("k"))
    a = {r.k: r.key for r in assign_surrogate_keys(ids.repartition(7), "key", ["k"], 10).collect()}
    b = {r.k: r.key for r in assign_surrogate_keys(ids.coalesce(1), "key", ["k"], 10,
                                                   num_partitions=3).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(11, 2011))
    assert [a[k] for k in sorted(a)] == list(range(11, 2011))


def test_csv_export_round_trip_with_awkward_text(spark, tmp_path):
    from larder.plans.layouts import export_csv
    # Made-up rows with commas, quotes and a NULL in text, and exact decimals.
    rows = [("North, upper", 3, D("1234.50"), D("0.01")), ('The "East"', 1, D("0.00"), D("12.35")),
            (None, 0, D("-7.25"), D("100000.00"))]
    df = spark.createDataFrame(rows, "region string, orders bigint, revenue decimal(22,2), "
                                     "avg_line_value decimal(38,2)")
    back = export_csv(df, str(tmp_path / "out"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    text = "".join(p.read_text() for p in (tmp_path / "out").glob("*.csv"))
    assert text.splitlines()[0] == "region,orders,revenue,avg_line_value"
    assert '"North, upper"' in text and '"The ""East"""' in text and "100000.00" in text


def test_lookups_flag_known_keys(spark):
    import os
    from larder.sources.extracts import Extracts
    x = Extracts(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    staged = x.staged_sales.select("order_line_id", "received_at", "customer_id")
    flagged = validation.flag_known(staged, x.customers, "customer_id", "known")
    known = {r[0] for r in x.customers.select("customer_id").collect()}
    assert all(bool(r.known) == (r.customer_id in known) for r in flagged.collect())
    assert flagged.count() == staged.count()
