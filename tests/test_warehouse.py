"""Warehouse loads against brute-force versions and their rerun laws."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from larder.operators import dimensions, scd2
from larder.plans import layouts, star
from larder.plans.warehouse import Warehouse, nightly_refresh, refresh_summary
from larder.sources import schemas
from larder.sources.extracts import Extracts
from larder.streaming import staged_sales as streams

OPEN = dt.date(9999, 12, 31)
UTC = dt.timezone.utc


def brute_force_history(customers, snapshots, first_orders):
    """Apply snapshots one date at a time to plain Python versions."""
    versions = {}
    for c in customers:
        start = min(c["signup_date"], first_orders.get(c["customer_id"], c["signup_date"]))
        versions[c["customer_id"]] = [dict(c, valid_from=start, valid_to=OPEN, is_current=True)]
    by_date = {}
    for s in snapshots:
        by_date.setdefault(s["snapshot_date"], {})[s["customer_id"]] = s
    for day in sorted(by_date):
        for cid, s in by_date[day].items():
            if cid not in versions:
                start = min(s["signup_date"], first_orders.get(cid, s["signup_date"]))
                versions[cid] = [dict(s, valid_from=start, valid_to=OPEN, is_current=True)]
                continue
            cur = versions[cid][-1]
            if (cur["city"], cur["segment"]) != (s["city"], s["segment"]):
                cur.update(valid_to=day, is_current=False, full_name=s["full_name"], email=s["email"])
                versions[cid].append(dict(s, valid_from=day, valid_to=OPEN, is_current=True))
    return {(cid, v["valid_from"]): (v["full_name"], v["email"], v["city"], v["segment"],
                                     v["valid_to"], v["is_current"])
            for cid, vs in versions.items() for v in vs}


def test_history_matches_snapshot_by_snapshot(spark, sf_small):
    x = Extracts(spark, sf_small)
    firsts = {r.customer_id: r.first_order_date
              for r in dimensions.first_customer_order_dates(x.orders).collect()}
    expected = brute_force_history([r.asDict() for r in x.customers.collect()],
                                   [r.asDict() for r in x.customer_snapshots.collect()], firsts)
    empty = spark.createDataFrame([], schemas.DIM_CUSTOMER)
    first_orders = dimensions.first_customer_order_dates(x.orders)
    initial = dimensions.customer_initial_load(empty, x.customers, first_orders)
    at_once = scd2.apply_snapshots(initial, x.customer_snapshots, first_orders).collect()
    got = {(r.customer_id, r.valid_from): (r.full_name, r.email, r.city, r.segment, r.valid_to,
                                           r.is_current) for r in at_once}
    assert got == expected
    assert len({r.customer_key for r in at_once}) == len(at_once)

    # Applying the snapshots one date at a time gives the same rows and keys.
    dim = initial
    dates = sorted({r.snapshot_date for r in x.customer_snapshots.select("snapshot_date").collect()})
    for d in dates:
        dim = scd2.apply_snapshots(
            dim, x.customer_snapshots.filter(F.col("snapshot_date") == F.lit(d)), first_orders)
        dim = spark.createDataFrame(dim.collect(), schemas.DIM_CUSTOMER)
    assert sorted(map(tuple, dim.collect())) == sorted(map(tuple, at_once))
    latest = x.customer_snapshots.filter(F.col("snapshot_date") == F.lit(dates[-1]))
    again = scd2.apply_snapshots(dim, latest, first_orders)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, at_once))


def test_scd2_hand_cases(spark):
    # Made-up customers and one snapshot on 2025-03-01.
    start = dt.date(2024, 1, 1)
    dim = spark.createDataFrame([
        (1, 1, "Ann", "a@x", "Accra", "Standard", start, OPEN, True),
        (2, 2, "Bo", "b@x", "Tema", "Standard", start, OPEN, True),
        (3, 3, "Cy", "c@x", "Tema", "Standard", start, OPEN, True),
        (4, 4, "Di", "d@x", "Ho", "Loyalty", start, OPEN, True),
        (5, 5, "Ed", "e@x", "Ho", "Premium", start, OPEN, True),
    ], schemas.DIM_CUSTOMER)
    s = dt.date(2025, 3, 1)
    snap = spark.createDataFrame([
        (s, 1, "Ann", "a@x", "Accra", "Standard", start),
        (s, 2, "Bo", "b@x", "Kumasi", "Standard", start),
        (s, 3, "Cyril", "c@x", "Tema", "Premium", start),
        (s, 4, "Di", "new@x", "Ho", "Loyalty", start),
        (s, 6, "Fay", None, "Tamale", "Standard", dt.date(2025, 2, 1)),
        (s, 6, "Fay", None, "Tamale", "Standard", dt.date(2025, 2, 1)),
    ], schemas.CUSTOMER_SNAPSHOTS)
    firsts = spark.createDataFrame([(6, dt.date(2025, 1, 10))], "customer_id bigint, first_order_date date")
    rows = {(r.customer_id, r.valid_from): r for r in scd2.apply_snapshots(dim, snap, firsts).collect()}
    assert len(rows) == 8
    assert rows[(1, start)].is_current and rows[(4, start)].email == "d@x"
    assert rows[(5, start)].is_current
    assert rows[(2, start)].valid_to == s and not rows[(2, start)].is_current
    assert rows[(2, s)].city == "Kumasi" and rows[(2, s)].valid_to == OPEN
    assert rows[(3, start)].full_name == "Cyril" and rows[(3, s)].full_name == "Cyril"
    assert rows[(6, dt.date(2025, 1, 10))].is_current
    keys = [r.customer_key for r in rows.values()]
    assert len(set(keys)) == 8 and min(k for k in keys if k > 5) == 6


def test_fact_load_rules_and_rerun(spark):
    mark = dt.datetime(2025, 1, 10, 12, tzinfo=UTC)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="larder-test-"))
    stores = spark.createDataFrame([(1, "S", "North")], schemas.STORES)
    products = spark.createDataFrame([(1, "P", "Dairy", D("2.50"))], schemas.PRODUCTS)
    # Made-up orders around the mark.
    orders = spark.createDataFrame([
        (1, 1, 1, mark, "completed"),
        (2, 1, 1, dt.datetime(2025, 1, 11, tzinfo=UTC), "completed"),
        (3, 1, 1, dt.datetime(2025, 1, 12, tzinfo=UTC), "cancelled"),
        (4, 1, 1, dt.datetime(2025, 1, 13, tzinfo=UTC), "completed"),
        (5, 2, 1, dt.datetime(2025, 1, 14, tzinfo=UTC), "completed"),
    ], schemas.PURCHASE_ORDERS)
    lines = spark.createDataFrame([(10 + i, i, 1, 2, D("5.00")) for i in (1, 2, 3, 4, 5)],
                                  schemas.ORDER_LINES)
    customers = spark.createDataFrame([(1, "A", None, "X", "Standard", dt.date(2024, 1, 1))],
                                      schemas.CUSTOMERS)
    wh.load_stores(stores)
    wh.load_products(products, orders, lines, dt.date(2025, 1, 20))
    wh.load_customers_initial(customers, orders)
    control = spark.createDataFrame([("fact_sales", mark)], schemas.ETL_CONTROL)
    wh.catalog.replace("etl_control", control)
    result = wh.load_facts(orders, lines)
    facts = {r.order_line_id: r for r in wh.table("fact_sales").collect()}
    assert set(facts) == {12, 14}
    assert facts[12].date_key == 20250111 and facts[12].unit_price == D("2.50")
    assert facts[12].promotion_key == -1
    assert [r.order_line_id for r in result.unresolved.collect()] == [15]
    assert wh.mark() == dt.datetime(2025, 1, 14, tzinfo=UTC)
    assert (result.rows_read, result.rows_loaded, result.rows_rejected) == (3, 2, 1)
    rerun = wh.load_facts(orders, lines)
    assert rerun.rows_loaded == 0 and wh.table("fact_sales").count() == 2
    # A look-back window re-reads the order sitting exactly on the old mark.
    late = wh.load_facts(orders, lines, lookback=dt.timedelta(days=10))
    assert late.rows_loaded == 1 and wh.table("fact_sales").count() == 3
    assert wh.table("unresolved_sales_lines").count() == 1
    audit = wh.table("run_audit").orderBy("run_id").collect()
    assert [a.status for a in audit] == ["success", "success", "success"]
    assert audit[0].started_at <= audit[0].finished_at


def test_nightly_refresh_rerun_is_a_no_op(spark, sf_small):
    x = Extracts(spark, sf_small)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="larder-test-"))
    nightly_refresh(wh, x, star.AS_OF)
    first = refresh_summary(wh).first()
    tables = ("dim_date", "dim_store", "dim_product", "dim_promotion", "dim_customer", "fact_sales")
    before = {t: wh.catalog.paths(t) for t in tables}
    nightly_refresh(wh, x, star.AS_OF)
    assert refresh_summary(wh).first() == first
    assert {t: wh.catalog.paths(t) for t in tables} == before
    covered = first.fact_rows + first.unresolved_rows
    batch = x.orders.filter("status = 'completed'").join(x.order_lines, "order_id").count()
    assert covered == batch


def test_daily_replay_is_a_subset_of_the_full_load(spark, sf_small):
    full = {r.order_line_id: tuple(r)[1:] for r in star.fact_sales_incremental_load(spark, sf_small).collect()}
    replay = star.fact_sales_daily_replay(spark, sf_small).collect()
    assert replay and all(full[r.order_line_id] == tuple(r)[1:] for r in replay)
    assert len({r.order_line_id for r in replay}) == len(replay)


def test_partitioned_copy_reads_back_by_year(spark, sf_small):
    copy = layouts.fact_sales_partitioned_by_year(spark, sf_small)
    fact = star.fact_sales_incremental_load(spark, sf_small)
    for year in (2024, 2025):
        got = sorted(map(tuple, copy.filter(F.col("sale_year") == year).drop("sale_year").collect()))
        want = sorted(map(tuple, fact.filter((F.col("date_key") / 10000).cast("int") == year).collect()))
        assert got == want


def test_stream_restart_neither_loses_nor_repeats(spark, sf_small):
    staged = pq.read_table(os.path.join(sf_small, "staged_sales.parquet")).sort_by("received_at")
    landing = tempfile.mkdtemp(prefix="larder-landing-")
    root = tempfile.mkdtemp(prefix="larder-stream-")
    chunks = [staged.slice(i, 500) for i in range(0, staged.num_rows, 500)]
    x = Extracts(spark, sf_small)
    wh = Warehouse(spark, root)
    checkpoint = os.path.join(root, "_checkpoint")
    for stop in (len(chunks) // 2, len(chunks)):
        for i in range(stop):
            path = os.path.join(landing, f"staged_sales-{i:04d}.parquet")
            if not os.path.exists(path):
                pq.write_table(chunks[i], path)
        streams.validate_stream(streams.staged_stream(spark, landing), wh, x.customers, x.products,
                                x.stores, checkpoint)
    clean = sorted(map(tuple, wh.table("staged_sales_clean").collect()))
    from larder.plans.validation import staged_sales_validation
    expected = sorted(map(tuple, staged_sales_validation(spark, sf_small).collect()))
    assert clean == expected
    dead = wh.table("dead_letter").count()
    assert dead + len(clean) == staged.num_rows


def test_small_files_share_a_micro_batch(spark, sf_small, tmp_path):
    staged = pq.read_table(os.path.join(sf_small, "staged_sales.parquet"))
    size = -(-staged.num_rows // 4)
    for i in range(4):
        pq.write_table(staged.slice(i * size, size), str(tmp_path / f"staged_sales-{i}.parquet"))
    x = Extracts(spark, sf_small)
    clean = []
    for options, batches in (({}, 1), ({"max_bytes_per_trigger": 1}, 4)):
        wh = Warehouse(spark, str(tmp_path / f"warehouse-{batches}"))
        stream = streams.staged_stream(spark, str(tmp_path), **options)
        streams.validate_stream(stream, wh, x.customers, x.products, x.stores, f"{wh.root}/_checkpoint")
        assert len(wh.catalog.part_paths("staged_sales_clean")) == batches
        clean.append(sorted(map(tuple, wh.table("staged_sales_clean").collect())))
    assert clean[0] == clean[1]


def test_split_load_equals_one_load(spark, sf_small):
    x = Extracts(spark, sf_small)
    whole = {r.order_line_id: tuple(r)[1:] for r in star.fact_sales_incremental_load(spark, sf_small).collect()}
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="larder-test-"))
    from larder.plans.warehouse import load_dimensions
    load_dimensions(wh, x, star.AS_OF)
    split = dt.datetime(2025, 1, 15, 12, 30, tzinfo=UTC)
    first = wh.load_facts(x.orders, x.order_lines, until=split)
    assert wh.mark() < split
    second = wh.load_facts(x.orders, x.order_lines)
    rows = wh.table("fact_sales").collect()
    assert {r.order_line_id: tuple(r)[1:] for r in rows} == whole
    assert len({r.sales_key for r in rows}) == len(rows)
    assert first.rows_loaded + second.rows_loaded == len(whole)


def test_failed_fact_commit_leaves_nothing_half_visible(spark, sf_small):
    x = Extracts(spark, sf_small)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="larder-test-"))
    from larder.plans.warehouse import load_dimensions
    load_dimensions(wh, x, star.AS_OF)
    real_commit = wh.catalog.commit

    def failing_commit(changes):
        if any(t == "fact_sales" for t, *_ in changes):
            raise RuntimeError("executor lost during publish")
        return real_commit(changes)

    wh.catalog.commit = failing_commit
    try:
        wh.load_facts(x.orders, x.order_lines)
        raise AssertionError("the load should have failed")
    except RuntimeError:
        pass
    wh.catalog.commit = real_commit
    assert wh.table("fact_sales").count() == 0 and wh.mark().year == 1900
    assert [r.status for r in wh.table("run_audit").collect()] == ["failed"]
    wh.load_facts(x.orders, x.order_lines)
    clean = {r.order_line_id: tuple(r)[1:] for r in star.fact_sales_incremental_load(spark, sf_small).collect()}
    assert {r.order_line_id: tuple(r)[1:] for r in wh.table("fact_sales").collect()} == clean


def test_segment_migrations_against_versions(spark, sf_small):
    dim = star.customer_history_replay(spark, sf_small).collect()
    by_customer = {}
    for r in dim:
        by_customer.setdefault(r.customer_id, []).append(r)
    expected = {}
    for versions in by_customer.values():
        versions.sort(key=lambda r: (r.valid_from, r.customer_key))
        for old, new in zip(versions, versions[1:]):
            if old.segment != new.segment:
                key = (new.valid_from.replace(day=1), old.segment, new.segment)
                expected[key] = expected.get(key, 0) + 1
    got = {(r.month, r.from_segment, r.to_segment): r.customers
           for r in star.customer_segment_migration(spark, sf_small).collect()}
    assert got == expected and got


def test_calendar_stored_without_newer_columns_is_backfilled(spark):
    from larder.operators import calendar
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="larder-test-"))
    full = calendar.date_dimension(spark, dt.date(2024, 1, 1), dt.date(2024, 12, 31))
    old = full.drop(*calendar.BACKFILLED_COLUMNS)
    wh.catalog.replace("dim_date", old)
    wh.load_calendar(dt.date(2024, 1, 1), dt.date(2024, 12, 31))
    assert sorted(map(tuple, wh.table("dim_date").collect())) == sorted(map(tuple, full.collect()))
    wh.load_calendar(dt.date(2024, 6, 1), dt.date(2025, 1, 31))
    assert wh.table("dim_date").count() == 366 + 31


def test_history_as_of_equals_applying_snapshots_up_to_then(spark, sf_small):
    x = Extracts(spark, sf_small)
    first_orders = dimensions.first_customer_order_dates(x.orders)
    initial = dimensions.customer_initial_load(spark.createDataFrame([], schemas.DIM_CUSTOMER),
                                               x.customers, first_orders)
    initial = spark.createDataFrame(initial.collect(), schemas.DIM_CUSTOMER)
    history = scd2.history_with_lineage(initial, x.customer_snapshots, first_orders)
    history = spark.createDataFrame(history.collect(), history.schema)
    for night in (dt.date(2024, 8, 15), dt.date(2025, 3, 1)):
        upto = x.customer_snapshots.filter(F.col("snapshot_date") <= F.lit(night))
        expected = scd2.apply_snapshots(initial, upto, first_orders)
        got = scd2.history_as_of(history, night)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_partitioned_write_spreads_a_hot_value(spark, tmp_path):
    from larder.plans.layouts import write_partitioned
    # Made-up rows: store 1 holds most of them.
    rows = [(1, i) for i in range(900)] + [(s, i) for s in (2, 3) for i in range(50)]
    df = spark.createDataFrame(rows, "store_key bigint, v bigint")
    path = str(tmp_path / "copy")
    write_partitioned(df, path, "store_key", rows_per_file=200)
    files = {d.name: len(list(d.glob("*.parquet"))) for d in (tmp_path / "copy").iterdir() if d.is_dir()}
    assert files["store_key=1"] >= 3 and files["store_key=2"] == 1 and files["store_key=3"] == 1
    back = spark.read.parquet(path)
    assert sorted(map(tuple, back.select("store_key", "v").collect())) == sorted(rows)


def test_history_replay_writes_each_snapshot_and_matches_the_load(spark, sf_small):
    x = Extracts(spark, sf_small)
    replayed = sorted(map(tuple, star.customer_history_replay(spark, sf_small).collect()))
    loaded = sorted(map(tuple, star.built_warehouse(spark, sf_small).table("dim_customer").collect()))
    assert replayed == loaded
    type1 = {(r.customer_id, r.valid_from): r for r in star.customer_history_type1_names(spark, sf_small).collect()}
    latest = {r.customer_id: (r.full_name, r.email)
              for r in scd2.latest_source_values(x.customers, x.customer_snapshots).collect()}
    assert len(type1) == len(replayed)
    for (cid, _), r in type1.items():
        assert (r.full_name, r.email) == latest[cid]
    for r in replayed:
        t = type1[(r[1], r[6])]
        assert (t.customer_key, t.city, t.segment, t.valid_to, t.is_current) == (r[0], r[4], r[5], r[7], r[8])


def test_hourly_stream_restart_counts_each_line_once(spark, sf_small):
    staged = pq.read_table(os.path.join(sf_small, "staged_sales.parquet")).sort_by("received_at")
    landing = tempfile.mkdtemp(prefix="larder-landing-")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="larder-stream-"))
    x = Extracts(spark, sf_small)
    checkpoint = os.path.join(wh.root, "_checkpoint")
    chunks = [staged.slice(i, 400) for i in range(0, staged.num_rows, 400)]
    for stop in (len(chunks) // 2, len(chunks)):
        for i in range(stop):
            path = os.path.join(landing, f"staged_sales-{i:04d}.parquet")
            if not os.path.exists(path):
                pq.write_table(chunks[i], path)
        streams.track_latest_lines(streams.staged_stream(spark, landing), wh, x.customers,
                                   x.products, x.stores, checkpoint)
    schema = spark.createDataFrame([], streams.LINE_ROWS_SCHEMA).schema
    got = streams.hourly_store_revenue(wh.catalog.read(streams.LINE_ROWS_TABLE, schema))
    expected = streams.staged_sales_stream_store_hourly_revenue(spark, sf_small)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_hourly_revenue_keeps_small_files_in_one_part(spark, sf_small, tmp_path):
    staged = pq.read_table(os.path.join(sf_small, "staged_sales.parquet"))
    for i in range(2):
        pq.write_table(staged.slice(i * 1000, 1000), str(tmp_path / f"staged_sales-{i}.parquet"))
    x, wh = Extracts(spark, sf_small), Warehouse(spark, str(tmp_path / "warehouse"))
    streams.track_latest_lines(streams.staged_stream(spark, str(tmp_path)), wh, x.customers, x.products, x.stores,
                               f"{wh.root}/_checkpoint")
    assert len(wh.catalog.part_paths(streams.LINE_ROWS_TABLE)) == 1


def test_dashboard_refresh_replaces_its_contents(spark, sf_small, tmp_path):
    from larder.sources.catalog import TableCatalog
    root = str(tmp_path / "dashboards")
    first = layouts.monthly_region_revenue_refresh(spark, sf_small, root=root).collect()
    second = layouts.monthly_region_revenue_refresh(spark, sf_small, root=root).collect()
    assert first == second
    catalog = TableCatalog(spark, root)
    assert len(catalog.paths("mv_monthly_region_revenue")) == 1
    keys = [(r.region, r.month) for r in second]
    assert len(keys) == len(set(keys))


def test_tables_and_kept_batches_are_stored_small(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    frame = spark.range(10).coalesce(1)
    wh.catalog.replace("t", frame)
    for stored in (wh.catalog.read("t", frame.schema), wh.pinned(frame, "batch")):
        for file in stored.inputFiles():
            column = pq.ParquetFile(file.removeprefix("file://")).metadata.row_group(0).column(0)
            assert column.compression == "ZSTD"


def test_jobs_with_a_fact_of_their_own_load_only_dimensions(spark, sf_small, monkeypatch):
    monkeypatch.setattr(star, "_BUILT", {})
    wh = star.built_dimensions(spark, sf_small)
    assert wh.table("dim_customer").count() and not wh.catalog.exists("fact_sales")
    built = star.built_warehouse(spark, sf_small)
    assert star.built_dimensions(spark, sf_small).root == built.root


def test_compaction_keeps_rows_and_swaps_in_one_commit(spark, tmp_path):
    from larder.sources.catalog import TableCatalog
    catalog = TableCatalog(spark, str(tmp_path / "wh"))
    schema = spark.createDataFrame([], "k bigint, v string").schema
    for i in range(4):
        catalog.append("t", spark.createDataFrame([(i, f"v{i}")], schema))
    catalog.append("t", spark.createDataFrame([(9, "batch")], schema), part="b1")
    before = sorted(map(tuple, catalog.read("t", schema).collect()))
    assert len(catalog.paths("t")) == 5
    assert catalog.compact("t", schema) == 1
    assert len(catalog.paths("t")) == 2
    assert sorted(map(tuple, catalog.read("t", schema).collect())) == before
    fresh = TableCatalog(spark, str(tmp_path / "wh"))
    assert sorted(map(tuple, fresh.read("t", schema).collect())) == before
    # The batch part can still be replaced by its id.
    fresh.replace("t", spark.createDataFrame([(9, "again")], schema), part="b1")
    assert sorted(map(tuple, fresh.read("t", schema).collect())) == before[:-1] + [(9, "again")]
