"""Fact-load bookkeeping, exact rounding, exports and folder extracts, on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from larder.functions.numeric import growth_percent, rounded_ratio
from larder.operators.evolve import RuleViolation
from larder.operators.keys import assign_surrogate_keys, possible_rows
from larder.operators.validation import flag_known
from larder.plans import star, warehouse
from larder.plans.corrections import merge_facts
from larder.plans.layouts import export_csv, fact_sales_partitioned_by_year
from larder.plans.warehouse import Warehouse
from larder.sources import schemas
from larder.sources.catalog import TableCatalog
from larder.sources.extracts import Extracts
from larder.streaming.staged_sales import staged_sales_stream_validation

UTC = dt.timezone.utc


def day(n: int) -> dt.datetime:
    return dt.datetime(2025, 1, n, tzinfo=UTC)


def orders_of(spark, dates: dict[int, int]):
    return spark.createDataFrame([(i, 1, 1, day(n), "completed") for i, n in dates.items()], schemas.PURCHASE_ORDERS)


def lines_of(spark, ids):
    return spark.createDataFrame([(10 + i, i, 1, 2, D("5.00")) for i in ids], schemas.ORDER_LINES)


@pytest.fixture
def loaded(spark, tmp_path):
    """A warehouse with dimensions and a mark at 1 January."""
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    orders, lines = orders_of(spark, {1: 5, 2: 9}), lines_of(spark, [1, 2])
    wh.load_stores(spark.createDataFrame([(1, "S", "North")], schemas.STORES))
    wh.load_products(spark.createDataFrame([(1, "P", "Dairy", D("2.50"))], schemas.PRODUCTS), orders, lines,
                     dt.date(2025, 1, 20))
    wh.load_customers_initial(spark.createDataFrame(
        [(1, "A", None, "X", "Standard", dt.date(2024, 1, 1))], schemas.CUSTOMERS), orders)
    wh.catalog.replace("etl_control", spark.createDataFrame([("fact_sales", day(1))], schemas.ETL_CONTROL))
    return wh


def test_a_night_without_new_members_reads_no_orders(spark, loaded):
    def unreadable(df):
        return df.select(*[F.raise_error("was read").cast(f.dataType).alias(f.name) for f in df.schema])

    orders, lines = unreadable(orders_of(spark, {1: 5})), unreadable(lines_of(spark, [1]))
    products = spark.createDataFrame([(1, "P", "Dairy", D("2.50"))], schemas.PRODUCTS)
    customers = spark.createDataFrame([(1, "A", None, "X", "Standard", dt.date(2024, 1, 1))], schemas.CUSTOMERS)
    moved = customers.withColumn("city", F.lit("Y")).withColumn("snapshot_date", F.lit(dt.date(2025, 1, 8)))
    assert loaded.next_products(products, orders, lines, dt.date(2025, 1, 20)) is None
    changes = loaded.next_customers(customers, moved, orders)
    assert sorted((r.city, r.is_current) for r in changes[0][2].collect()) == [("X", False), ("Y", True)]
    with pytest.raises(Exception, match="was read"):
        loaded.next_products(products.withColumn("product_id", F.lit(2).cast("bigint")), orders, lines, dt.date(2025, 1, 20))


def test_a_line_whose_order_was_redated_is_loaded_once(spark, loaded):
    loaded.load_facts(orders_of(spark, {1: 5}), lines_of(spark, [1]))
    loaded.load_facts(orders_of(spark, {1: 12, 2: 9}), lines_of(spark, [1, 2]))
    assert sorted(r.order_line_id for r in loaded.table("fact_sales").collect()) == [11, 12]


def test_the_mark_follows_lines_loaded_before_a_stop(spark, loaded):
    loaded.load_facts(orders_of(spark, {2: 9}), lines_of(spark, [2]))
    # The state after a stop between storing facts and storing the mark.
    loaded.catalog.replace("etl_control", spark.createDataFrame([("fact_sales", day(1))], schemas.ETL_CONTROL))
    restarted = Warehouse(spark, loaded.root)
    restarted.load_facts(orders_of(spark, {1: 5, 2: 9}), lines_of(spark, [1, 2]))
    assert restarted.mark() == day(9)


def test_the_run_log_counts_the_stored_facts(spark, loaded):
    loaded.load_facts(orders_of(spark, {1: 5}), lines_of(spark, [1]))
    loaded.load_facts(orders_of(spark, {1: 5, 2: 9}), lines_of(spark, [1, 2]))
    assert [r.rows_loaded for r in loaded.table("etl_run_log").orderBy("run_id").collect()] == [1, 2]


def test_a_duplicated_store_always_stops_the_load(spark, loaded):
    twice = loaded.table("dim_store").unionByName(loaded.table("dim_store"))
    loaded.catalog.replace("dim_store", twice)
    loaded.load_calendar(dt.date(2025, 1, 1), dt.date(2025, 12, 31))
    with pytest.raises(RuleViolation):
        loaded.load_facts(orders_of(spark, {1: 5}), lines_of(spark, [1]))


def test_a_promotion_date_that_changes_columns_is_noticed(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "promotions"))
    date = dt.date(2025, 3, 1)
    for start, end in ((date, None), (None, date)):
        rows = spark.createDataFrame([(1, "Spring", "Discount", D("5.00"), start, end, True)], schemas.PROMOTIONS)
        wh.publish([wh.next_promotions(rows)])
    row = wh.table("dim_promotion").filter("promotion_id = 1").first()
    assert (row.start_date, row.end_date) == (None, date)


def test_ratios_round_once(spark):
    rows = spark.createDataFrame([(D("100000.00"), 20000001), (D("1.00"), 200), (D("-1.00"), 200), (D("1.00"), 0)],
                                 "n decimal(20,2), d bigint")
    assert [r[0] for r in rows.select(rounded_ratio("n", "d", 2)).collect()] == [D("0.00"), D("0.01"), D("-0.01"), None]
    growth = spark.createDataFrame([(D("20009999999.99"), D("20000000000.00")), (D("90.00"), D("80.00")),
                                    (D("1.00"), D("0.00"))], "c decimal(22,2), p decimal(22,2)")
    assert [r[0] for r in growth.select(growth_percent("c", "p")).collect()] == [D("0.0"), D("12.5"), None]


def test_exported_text_keeps_its_white_space(spark, tmp_path):
    rows = [(" North ", 1), ("two\nlines", 2), ("tab\t", 3)]
    back = export_csv(spark.createDataFrame(rows, "region string, n int"), str(tmp_path / "csv"))
    assert sorted(map(tuple, back.collect())) == sorted(rows)


@pytest.fixture
def split_extracts(spark, sf_small, tmp_path):
    """The small extracts with every table as a folder of part files."""
    for name in schemas.EXTRACTS:
        table = spark.read.parquet(f"{sf_small}/{name}.parquet")
        table.repartition(3).write.parquet(str(tmp_path / "parts" / f"{name}.parquet"))
    return str(tmp_path / "parts")


def test_streams_read_folders_of_part_files(spark, sf_small, split_extracts):
    one, parts = (staged_sales_stream_validation(spark, path) for path in (sf_small, split_extracts))
    assert parts.count() == one.count() > 0


def test_a_changed_extract_changes_the_warehouse(spark, split_extracts):
    before = star.fact_sales_totals(spark, split_extracts).first()
    lines = spark.read.parquet(f"{split_extracts}/order_lines.parquet").filter(F.col("order_line_id") % 2 == 0)
    half = spark.createDataFrame(lines.toPandas(), lines.schema)
    half.write.mode("overwrite").parquet(f"{split_extracts}/order_lines.parquet")
    assert star.fact_sales_totals(spark, split_extracts).first()[0] < before[0]


def shuffled_columns(spark, write, capsys) -> list[str]:
    """Plan rows of the shuffles in the frame that ``write`` stages as facts."""
    staged = []
    keep = TableCatalog.stage

    def explained(catalog, table, df, *more):
        if table == "fact_sales":
            capsys.readouterr()
            df.explain()
            staged.extend(row for row in capsys.readouterr().out.splitlines() if "Exchange" in row)
        return keep(catalog, table, df, *more)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(TableCatalog, "stage", explained)
        write()
    return staged


def test_a_large_load_is_written_without_a_shuffle(spark, loaded, capsys, monkeypatch):
    monkeypatch.setattr(warehouse, "GATHERED_ROWS", 1, raising=False)
    orders, lines = orders_of(spark, {1: 5, 2: 9}), lines_of(spark, [1, 2])
    assert shuffled_columns(spark, lambda: loaded.load_facts(orders, lines), capsys) == []
    assert sorted(r.order_line_id for r in loaded.table("fact_sales").collect()) == [11, 12]


def test_possible_rows_lose_no_wanted_id(spark):
    rows = spark.range(20_000).select(F.col("id").alias("order_line_id"), (F.col("id") % 7).alias("more"))
    wanted = rows.where("order_line_id % 100 = 3").select("order_line_id")
    found = possible_rows(rows, "order_line_id", wanted)
    assert found.columns == rows.columns and found.join(wanted, "order_line_id").count() == 200
    assert found.count() < 400


def test_a_merge_shuffles_only_rows_that_may_match(spark, loaded, capsys):
    orders, lines = orders_of(spark, {i: 5 for i in range(1, 301)}), lines_of(spark, range(1, 301))
    loaded.load_facts(orders, lines)
    # A made-up correction of one line.
    fixed = loaded.table("fact_sales").where("order_line_id = 20").drop("sales_key").withColumn("quantity", F.lit(9))
    shuffles = []
    shuffles += shuffled_columns(spark, lambda: merge_facts(loaded, fixed, "fix"), capsys)
    assert any("__place" in row or "Broadcast" in row for row in shuffles)
    quantities = {r.order_line_id: r.quantity for r in loaded.table("fact_sales").collect()}
    assert len(quantities) == 300 and {i for i, n in quantities.items() if n == 9} == {20}


def test_key_lookups_broadcast_no_parent_table(spark, tmp_path, capsys):
    lines = spark.createDataFrame([(1, 7), (2, 7), (3, 8), (4, None)], "line int, customer_id bigint")
    spark.createDataFrame([(7,), (9,)], "customer_id bigint").write.parquet(str(tmp_path / "customers"))
    flagged = flag_known(lines, spark.read.parquet(str(tmp_path / "customers")), "customer_id", "known")
    flagged.explain()
    lookups = [row for row in capsys.readouterr().out.splitlines() if "LeftAnti" in row]
    assert lookups and not any("Broadcast" in row for row in lookups)
    assert sorted(map(tuple, flagged.select("line", "known").collect())) == [(1, True), (2, True), (3, None), (4, None)]


def test_a_second_load_keeps_only_lines_that_are_new(spark, loaded, monkeypatch):
    loaded.load_facts(orders_of(spark, {1: 5}), lines_of(spark, [1]))
    kept, pinned = [], Warehouse.pinned
    monkeypatch.setattr(Warehouse, "pinned", lambda wh, df, label: kept.append(pinned(wh, df, label)) or kept[-1])
    loaded.load_facts(orders_of(spark, {1: 12, 2: 9}), lines_of(spark, [1, 2]))
    assert [r.order_line_id for r in kept[-1].collect()] == [12] and loaded.mark() == day(12)


def test_partitioned_copies_are_compressed_like_the_fact(spark, sf_small):
    copy = fact_sales_partitioned_by_year(spark, sf_small)
    assert copy.inputFiles() and all("zstd" in path for path in copy.inputFiles())


def test_a_replay_writes_its_nights_without_another_shuffle(spark, sf_small, tmp_path, capsys):
    wh = Warehouse(spark, str(tmp_path / "replay"))
    nights = dt.date(2024, 6, 1), dt.date(2024, 6, 20)
    assert not any("REBALANCE" in row for row in shuffled_columns(
        spark, lambda: warehouse.daily_replay(wh, Extracts(spark, sf_small), star.AS_OF, *nights), capsys))
    assert wh.table("fact_sales").count() > 0


def test_keyed_rows_are_stored_compressed(spark):
    keyed = assign_surrogate_keys(spark.range(50).select((F.col("id") * 3).alias("n")), "key", ["n"], start_after=10)
    assert keyed.inputFiles() and all("zstd" in path for path in keyed.inputFiles())
    assert sorted((r.n, r.key) for r in keyed.collect()) == [(3 * i, 11 + i) for i in range(50)]
