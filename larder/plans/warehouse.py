"""The warehouse and its load steps.

A ``Warehouse`` is a folder of versioned tables (see ``sources.catalog``):
``dim_date``, ``dim_store``, ``dim_product``, ``dim_promotion``,
``dim_customer``, ``fact_sales``, ``unresolved_sales_lines``,
``dead_letter``, ``etl_control`` (high-water marks), ``run_audit``,
``etl_run_log`` and ``table_statistics``.

Each step reads the current tables, computes the next state with the
operators and publishes it.  Steps are rerun-safe: dimension loads insert
only what is absent, snapshots already applied are skipped, and the fact
load skips lines already present, so rerunning after a crash at any point
converges to the state of one clean run.  The fact rows, the unresolved
lines and the advanced mark are published in one catalog commit, so a reader
never sees facts ahead of the mark; the audit row follows.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.dates import utc_timestamp
from larder.functions.rows import row_to_json
from larder.operators import calendar, checks, dimensions, evolve, facts, profiling, scd2
from larder.operators.keys import assign_surrogate_keys, max_key, number_rows
from larder.session import COMPRESSION, shared_dir
from larder.sources import schemas
from larder.sources.catalog import APPEND, REPLACE, TableCatalog
from larder.sources.extracts import Extracts

FACT_TABLE = "fact_sales"


SALE_MONTH = "sale_month"

# Loads up to this size are gathered by month of sale, for one file a month.  In larger ones each task has rows enough
# for a file of its own in every month, and the load is written without a shuffle.
GATHERED_ROWS = 1_000_000


def _micros(ts: dt.datetime) -> int:
    delta = ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


CUSTOMER_SNAPSHOT_MARK = "dim_customer"
INITIAL_MARK = dt.datetime(1900, 1, 1, tzinfo=dt.timezone.utc)

DIM_DATE_SCHEMA = (
    "date_key int, full_date date, year int, quarter int, month int, month_name string, "
    "month_short string, quarter_name string, year_month string, day_of_month int, "
    "day_of_year int, week_of_year int, day_of_week int, day_name string, is_weekend boolean, "
    "fiscal_year int, fiscal_quarter int, is_holiday boolean, holiday_name string")

RUN_AUDIT_SCHEMA = schemas.RUN_AUDIT
UNRESOLVED_SCHEMA = (
    "order_line_id bigint, order_id bigint, order_ts timestamp, customer_id bigint, "
    "store_id bigint, product_id bigint, quantity int, line_amount decimal(12,2), "
    "unresolved_reason string")
REPLAYED_SCHEMA = ("order_line_id bigint, order_id bigint, order_ts timestamp, customer_id bigint, store_id bigint, "
                   "product_id bigint, quantity int, unit_price decimal(10,2), line_amount decimal(12,2), "
                   "customer_key bigint, sale_night date, load_night date")
STATISTICS_SCHEMA = ("table_name string, column_name string, row_count bigint, "
                     "null_count bigint, distinct_count bigint")


@dataclasses.dataclass
class FactLoadResult:
    """What one fact load did."""

    run_id: int
    rows_read: int
    rows_loaded: int
    rows_rejected: int
    high_water_mark: dt.datetime
    added: DataFrame
    unresolved: DataFrame


class Warehouse:
    """Versioned warehouse tables under ``root`` and the steps that load them."""

    def __init__(self, spark: SparkSession, root: str, upto: int | None = None):
        self.spark = spark
        self.root = root
        self.catalog = TableCatalog(spark, root, upto)
        # Control values this writer has read or written, each valid for the
        # table version (its folder list) it was taken from.
        self._known: dict[tuple, tuple] = {}

    def _version(self, table: str) -> tuple:
        return tuple(self.catalog.paths(table))

    def _remember(self, key: tuple, table: str, value) -> None:
        self._known[key] = (self._version(table), value)

    def _recall(self, key: tuple, table: str, compute):
        version = self._version(table)
        hit = self._known.get(key)
        if hit is not None and hit[0] == version:
            return hit[1]
        value = compute()
        self._known[key] = (version, value)
        return value

    def max_of(self, table: str, column: str) -> int:
        """Largest key of ``table`` (placeholders below 0 ignored); 0 when empty."""
        return self._recall(("max", table, column), table,
                            lambda: max_key(self.table(table), column, ignore=(-1,)))

    # Tables ---------------------------------------------------------------

    def table(self, name: str) -> DataFrame:
        schema = {
            "dim_date": DIM_DATE_SCHEMA,
            "dim_store": schemas.DIM_STORE,
            "dim_product": schemas.DIM_PRODUCT,
            "dim_promotion": schemas.DIM_PROMOTION,
            "dim_customer": schemas.DIM_CUSTOMER,
            "fact_sales": schemas.FACT_SALES,
            "unresolved_sales_lines": UNRESOLVED_SCHEMA,
            "dead_letter": schemas.DEAD_LETTER,
            "etl_control": schemas.ETL_CONTROL,
            "run_audit": RUN_AUDIT_SCHEMA,
            "etl_run_log": schemas.ETL_RUN_LOG,
            "table_statistics": STATISTICS_SCHEMA,
            "staged_sales_clean": schemas.STAGED_SALES,
        }[name]
        if isinstance(schema, str):
            schema = self.spark.createDataFrame([], schema).schema
        return self.catalog.read(name, schema)

    def pinned(self, df: DataFrame, label: str) -> DataFrame:
        """``df`` written once as Parquet: later passes read the same rows, and only the columns they need."""
        path = shared_dir(self.spark, label)
        df.write.parquet(path, compression=COMPRESSION)
        return self.spark.read.schema(df.schema).parquet(path)

    def stage_facts(self, rows: DataFrame | None, replaced: set[int] = frozenset(),
                    nights: bool = False, in_place: DataFrame | None = None) -> list[tuple]:
        """Write fact rows, one part of the fact per month of sale, and return the changes that publish them.

        ``rows`` are gathered by month first.  Those of ``in_place``, which lie by month already or are very many, are
        written by the tasks that read them.  Months in ``replaced`` get the rows as their new contents, others gain them.  With ``nights`` the rows
        carry ``load_night`` and each night's rows are a change of their own, led by the night.
        """
        folders = [SALE_MONTH, *(["load_night"] if nights else [])]
        month = F.expr("date_key div 100").cast("int").alias(SALE_MONTH)
        parts = [] if rows is None else [rows.select("*", month).hint("rebalance", *folders)]
        parts += [] if in_place is None else [in_place.select("*", month)]
        monthly = reduce(DataFrame.unionByName, parts)
        path = self.catalog.stage(FACT_TABLE, monthly, folders)
        found = self.spark.read.schema(monthly.schema).parquet(path).select(*folders).distinct().collect()
        changes = []
        for row in sorted(found):
            month = row[SALE_MONTH]
            folder = "/".join([path, *[f"{name}={row[name]}" for name in folders]])
            change = (FACT_TABLE, str(month), REPLACE if month in replaced else APPEND, folder)
            changes.append((row["load_night"], change) if nights else change)
        emptied = set(replaced) - {row[SALE_MONTH] for row in found}
        return changes + [(FACT_TABLE, str(month), REPLACE, "") for month in sorted(emptied)]

    def stage_each(self, table: str, rows: dict, schema: T.StructType) -> dict:
        """Write small control rows, a tuple or a list of tuples per key, and return the folder of each key."""
        entries = [(str(key), *row) for key, some in rows.items() for row in (some if isinstance(some, list) else [some])]
        keyed = T.StructType([T.StructField("batch", T.StringType()), *schema.fields])
        path = self.catalog.stage(table, self.spark.createDataFrame(entries, keyed).coalesce(1), ["batch"])
        return {key: f"{path}/batch={key}" for key in rows}

    def fact_months(self, months: set[int]) -> DataFrame:
        """The fact's rows in the given months; other months' files are not read."""
        parts = self.catalog.part_paths(FACT_TABLE)
        paths = [path for month in sorted(months) for path in parts.get(str(month), [])]
        if not paths:
            return self.spark.createDataFrame([], schemas.FACT_SALES)
        return self.spark.read.schema(schemas.FACT_SALES).parquet(*paths)

    def compact(self, table: str, files: int | None = None) -> int:
        """Rewrite ``table``'s appended segments into one folder per part (see the catalog)."""
        return self.catalog.compact(table, self.table(table).schema, files)

    def mark(self, table: str = FACT_TABLE, default: dt.datetime = INITIAL_MARK) -> dt.datetime:
        """Stored high-water mark of ``table`` (one control row, read as epoch micros)."""
        def read():
            row = (self.table("etl_control").filter(F.col("table_name") == table)
                   .agg(F.unix_micros(F.max("high_water_mark"))).first())
            return None if row is None else row[0]

        micros = self._recall(("mark", table), "etl_control", read)
        if micros is None:
            return default
        return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)

    def _control_with(self, table: str, mark_df: DataFrame) -> DataFrame:
        """Next control table with ``table``'s mark taken from the one-row ``mark_df``."""
        others = self.table("etl_control").filter(F.col("table_name") != table)
        return others.unionByName(mark_df.select(F.lit(table).alias("table_name"),
                                                 F.col("high_water_mark")))

    def _stage_replace(self, table: str, df: DataFrame) -> tuple:
        return (table, "", REPLACE, self.catalog.stage(table, df))

    # Dimensions -----------------------------------------------------------
    #
    # Each ``next_*`` method returns the change a step would publish (or None
    # when there is nothing to do); ``load_*`` publishes it on its own, and
    # ``load_dimensions`` publishes all of them in one commit.

    def next_calendar(self, start: dt.date, end: dt.date):
        """Missing days of ``[start, end]``; a calendar stored with fewer columns is evolved.

        Columns a stored calendar lacks (or holds NULL in) are added and
        backfilled from ``full_date``, then required to be non-NULL.
        """
        existing = self.table("dim_date")
        incomplete_rows = F.lit(False)
        for c in calendar.BACKFILLED_COLUMNS:
            incomplete_rows = incomplete_rows | F.col(c).isNull()
        row = existing.agg(F.min("full_date"), F.max("full_date"), F.count(F.lit(1)),
                           F.count_if(incomplete_rows)).first()
        complete = row[2] and row[2] == (row[1] - row[0]).days + 1 and not row[3]
        if complete and row[0] <= start and row[1] >= end:
            return None
        wanted = calendar.date_dimension(self.spark, start, end)
        if not row[2]:
            return ("dim_date", REPLACE, wanted)
        derived = calendar.calendar_columns(F.col("full_date"))
        evolved = evolve.evolve_and_backfill(existing, {
            c: derived[c] for c in calendar.BACKFILLED_COLUMNS})
        evolve.require_not_null(evolved, list(calendar.BACKFILLED_COLUMNS))
        missing = wanted.join(existing.select("date_key"), "date_key", "left_anti")
        return ("dim_date", REPLACE, evolved.select(*wanted.columns).unionByName(missing))

    def next_stores(self, stores: DataFrame, overwrite: bool = False):
        """New stores (insert-only), or the rewritten dimension with ``overwrite``.

        New members are keyed on a checkpointed frame, so testing it for
        emptiness is a cheap read rather than another join.
        """
        dim = self.table("dim_store")
        if overwrite:
            return ("dim_store", REPLACE, dimensions.store_dimension(dim, stores, overwrite))
        added = dimensions.store_additions(dim, stores)
        return None if added.isEmpty() else ("dim_store", APPEND, added.select(*dim.columns))

    def next_products(self, products: DataFrame, orders: DataFrame, lines: DataFrame,
                      as_of: dt.date):
        """New products; without any, orders and lines are not read, else only the lines of new products."""
        dim = self.table("dim_product")
        new = dimensions.without_current_version(dim, products, "product_id")
        if new.isEmpty():
            return None
        firsts = dimensions.first_product_order_dates(orders, lines.join(new, "product_id", "left_semi"))
        added = dimensions.product_dimension_additions(dim, products, firsts, as_of)
        return ("dim_product", APPEND, added.select(*dim.columns))

    def next_promotions(self, promotions: DataFrame):
        """Type 1: the next promotion dimension when any row differs, NULLs compared as values."""
        dim = self.table("dim_promotion")
        nxt = dimensions.promotion_dimension(dim, promotions)
        old, new = dim, nxt.select(*dim.columns)
        if old.exceptAll(new).isEmpty() and new.exceptAll(old).isEmpty():
            return None
        return ("dim_promotion", REPLACE, nxt)

    def next_customers(self, customers: DataFrame, snapshots: DataFrame | None,
                       orders: DataFrame, through: dt.date | None = None,
                       only: dt.date | None = None, firsts: DataFrame | None = None):
        """First versions of new customers, then snapshots not applied yet.

        Returns the changes (next ``dim_customer`` and, after snapshots, the
        next control table with the last applied snapshot date).  ``firsts``
        (first order date per customer) may be passed in when a caller
        applies many snapshots against the same orders; otherwise orders are
        read only for customers without a current version, if there are any.
        """
        dim = self.table("dim_customer")

        def first_orders(new: DataFrame) -> DataFrame:
            if firsts is not None:
                return firsts
            wanted = orders.limit(0) if new.isEmpty() else orders.join(new, "customer_id", "left_semi")
            return dimensions.first_customer_order_dates(wanted)

        changed = False
        if customers is not None:
            new = dimensions.without_current_version(dim, customers, "customer_id")
            if not new.isEmpty():
                added = dimensions.customer_initial_additions(dim, customers, first_orders(new))
                dim = dim.unionByName(added.select(*dim.columns))
                changed = True
        control = None
        if snapshots is not None:
            applied = self.mark(CUSTOMER_SNAPSHOT_MARK)
            pending = snapshots.filter(F.col("snapshot_date") > F.lit(applied.date()))
            if through is not None:
                pending = pending.filter(F.col("snapshot_date") <= F.lit(through))
            if only is not None:
                pending = pending.filter(F.col("snapshot_date") == F.lit(only))
            last = pending.agg(F.max("snapshot_date")).first()[0]
            if last is not None:
                new = dimensions.without_current_version(dim, pending, "customer_id")
                dim = scd2.apply_snapshots(dim, pending, first_orders(new))
                mark_df = self.spark.createDataFrame([(utc_timestamp(last),)],
                                                     "high_water_mark timestamp")
                control = ("etl_control", REPLACE,
                           self._control_with(CUSTOMER_SNAPSHOT_MARK, mark_df))
                changed = True
        if not changed:
            return []
        return [("dim_customer", REPLACE, dim)] + ([control] if control else [])

    def publish(self, changes: list) -> None:
        """Stage every ``(table, mode, frame)`` change and publish them in one commit."""
        changes = [c for c in changes if c is not None]
        if changes:
            self.catalog.commit([(t, "", mode, self.catalog.stage(t, df)) for t, mode, df in changes])

    def _dimension_versions(self) -> tuple:
        return tuple(self._version(t) for t in ("dim_store", "dim_product", "dim_customer"))

    def load_calendar(self, start: dt.date, end: dt.date) -> None:
        self.publish([self.next_calendar(start, end)])

    def load_stores(self, stores: DataFrame, overwrite: bool = False) -> None:
        """Insert stores not yet present; with ``overwrite``, also rewrite changed ones."""
        self.publish([self.next_stores(stores, overwrite)])

    def load_products(self, products: DataFrame, orders: DataFrame, lines: DataFrame,
                      as_of: dt.date) -> None:
        self.publish([self.next_products(products, orders, lines, as_of)])

    def load_promotions(self, promotions: DataFrame) -> None:
        self.publish([self.next_promotions(promotions)])

    def load_customers_initial(self, customers: DataFrame, orders: DataFrame) -> None:
        """First version of every customer without a current version."""
        self.publish(self.next_customers(customers, None, orders))

    def apply_customer_snapshots(self, snapshots: DataFrame, orders: DataFrame,
                                 through: dt.date | None = None,
                                 only: dt.date | None = None,
                                 firsts: DataFrame | None = None) -> None:
        """Apply snapshots not applied yet (up to ``through``, or just ``only``).

        The last applied snapshot date is kept as a mark, so a rerun applies
        nothing.
        """
        self.publish(self.next_customers(None, snapshots, orders, through, only, firsts))

    # Facts ----------------------------------------------------------------

    def _audit_rows(self, step: str, started: dt.datetime, finished: dt.datetime | None,
                    read: int | None, loaded: int | None, rejected: int | None,
                    status: str) -> list[tuple]:
        run_id = self.max_of("run_audit", "run_id") + 1
        return [(run_id, step, started, finished, read, loaded, rejected, status)]

    def _append_audit(self, step: str, started: dt.datetime, finished: dt.datetime | None,
                      read: int | None, loaded: int | None, rejected: int | None,
                      status: str) -> int:
        rows = self._audit_rows(step, started, finished, read, loaded, rejected, status)
        self.catalog.append("run_audit", self.spark.createDataFrame(rows, RUN_AUDIT_SCHEMA))
        self._remember(("max", "run_audit", "run_id"), "run_audit", rows[0][0])
        return rows[0][0]

    def load_facts(self, orders: DataFrame, lines: DataFrame,
                   lookback: dt.timedelta = dt.timedelta(0),
                   until: dt.datetime | None = None,
                   now: dt.datetime | None = None,
                   step: str = "load_fact_sales",
                   line_promotions: DataFrame | None = None) -> FactLoadResult:
        """Load completed lines after the mark into ``fact_sales``.

        Lines already in the fact are skipped; lines that no store, current
        product or customer version resolves are kept in
        ``unresolved_sales_lines`` and the dead-letter table.  The mark moves
        to the latest ``order_ts`` of the batch, whether its lines were
        resolved, unresolved or loaded before.  ``line_promotions`` names the
        promotion of each promoted line; without it all lines have none.  A failure leaves an audit row
        with status ``failed``.
        """
        started = dt.datetime.now(dt.timezone.utc)
        try:
            result, changes = self._load_facts(orders, lines, lookback, until, now or started, line_promotions)
            finished = dt.datetime.now(dt.timezone.utc)
            audit_rows = self._audit_rows(step, started, finished, result.rows_read,
                                          result.rows_loaded, result.rows_rejected, "success")
            result.run_id = audit_rows[-1][0]
            changes.append(("run_audit", "", APPEND, self.catalog.stage(
                "run_audit", self.spark.createDataFrame(audit_rows, RUN_AUDIT_SCHEMA))))
            changes.append(("etl_run_log", "", APPEND, self.catalog.stage(
                "etl_run_log", self._run_log_row(result.rows_loaded, started, finished))))
            sales_start = self.max_of(FACT_TABLE, "sales_key")
            dead_start = self.max_of("dead_letter", "dead_letter_id")
            self.catalog.commit(changes)
        except Exception:
            self._append_audit(step, started, dt.datetime.now(dt.timezone.utc), None, None, None,
                               "failed")
            raise
        self._remember(("max", FACT_TABLE, "sales_key"), FACT_TABLE, sales_start + result.rows_loaded)
        self._remember(("max", "run_audit", "run_id"), "run_audit", result.run_id)
        self._remember(("mark", FACT_TABLE), "etl_control", _micros(result.high_water_mark))
        if not any(t == "dead_letter" for t, *_ in changes):
            self._remember(("max", "dead_letter", "dead_letter_id"), "dead_letter", dead_start)
        self._remember(("run_log",), "etl_run_log", self._pending_log)
        return result

    def require_unique_dimension_keys(self) -> None:
        """Fail before a fact load when a lookup key would fan out the fact join.

        A dimension version that already passed is not checked again.
        """
        version = self._dimension_versions()
        if self._known.get(("unique_dims",)) == (version, True):
            return
        report = checks.stack([
            checks.named("dim_store.store_id",
                         profiling.duplicated_key_count(self.table("dim_store"), ["store_id"])),
            checks.named("dim_product.current_product_id",
                         profiling.duplicated_key_count(self.table("dim_product"), ["product_id"],
                                                        F.col("is_current"))),
            checks.named("dim_customer.one_current_per_id",
                         profiling.duplicated_key_count(self.table("dim_customer"), ["customer_id"],
                                                        F.col("is_current"))),
        ])
        failed = {r.check_name: r.failed for r in report.collect() if r.failed}
        if failed:
            raise evolve.RuleViolation(f"duplicated dimension keys: {failed}")
        self._known[("unique_dims",)] = (version, True)

    def _load_facts(self, orders, lines, lookback, until, now, line_promotions):
        self.require_unique_dimension_keys()
        mark = self.mark(FACT_TABLE)
        resolved = facts.resolve_batch(orders, lines, mark, self.table("dim_store"),
                                       self.table("dim_product"), self.table("dim_customer"),
                                       lookback, until)
        if line_promotions is not None:
            resolved = facts.with_promotions(resolved, line_promotions, self.table("dim_promotion"))
        # Pinned so facts, unresolved lines, mark and counts see one batch.
        pinned = self.pinned(resolved, "fact-batch")
        latest = pinned.agg(F.unix_micros(F.max("order_ts"))).first()[0]
        if self.catalog.exists(FACT_TABLE):
            flagged = facts.flag_loaded(pinned, self.table(FACT_TABLE))
            pinned = self.pinned(flagged.where("NOT already_loaded").drop("already_loaded"), "fact-batch")
        rows_new, rows_ok = pinned.agg(F.count(F.lit(1)), F.count_if(F.col("unresolved_reason").isNull())).first()
        new_mark = mark if latest is None else max(
            mark, dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=latest))

        unresolved = facts.unresolved_lines(pinned)
        mark_df = self.spark.createDataFrame([(new_mark,)], "high_water_mark timestamp")

        changes = []
        if rows_ok:
            added = number_rows(facts.fact_rows(pinned), "sales_key",
                                start_after=self.max_of(FACT_TABLE, "sales_key"))
            added = added.select(*facts.FACT_COLUMNS)
            changes += self.stage_facts(added) if rows_ok <= GATHERED_ROWS else self.stage_facts(None, in_place=added)
        if rows_new - rows_ok:
            known_unresolved = self.table("unresolved_sales_lines").select("order_line_id")
            new_unresolved = unresolved.join(known_unresolved, "order_line_id", "left_anti")
            changes.append(("unresolved_sales_lines", "", APPEND,
                            self.catalog.stage("unresolved_sales_lines", new_unresolved)))
            changes.append(("dead_letter", "", APPEND,
                            self.catalog.stage("dead_letter", self._dead_letters(new_unresolved, now))))
        changes.append(self._stage_replace("etl_control", self._control_with(FACT_TABLE, mark_df)))
        return FactLoadResult(0, rows_new, rows_ok, rows_new - rows_ok, new_mark,
                              self._staged(changes, FACT_TABLE, schemas.FACT_SALES),
                              unresolved), changes

    def _staged(self, changes, table, schema) -> DataFrame:
        paths = [path for t, _, _, path in changes if t == table]
        if paths:
            return self.spark.read.schema(schema).parquet(*paths)
        return self.spark.createDataFrame([], schema)

    def _dead_letters(self, unresolved: DataFrame, now: dt.datetime) -> DataFrame:
        """Dead letters for unresolved lines; ids follow the pinned rows' order."""
        start = self.max_of("dead_letter", "dead_letter_id")
        rows = unresolved.select(
            F.lit(utc_timestamp(now)).cast("timestamp").alias("rejected_at"),
            F.lit("order_lines").alias("source_table"),
            F.col("unresolved_reason").alias("rule_violated"),
            row_to_json(*facts.BATCH_COLUMNS, "unresolved_reason").alias("raw_row"))
        keyed = number_rows(rows.checkpoint(eager=True), "dead_letter_id", start_after=start)
        return keyed.select(*schemas.DEAD_LETTER.fieldNames())

    def _run_log_row(self, loaded: int, started: dt.datetime, finished: dt.datetime) -> DataFrame:
        """Run log row with the fact's resulting row count (previous total + rows loaded)."""
        def last_entry():
            log = self.table("etl_run_log")
            last = (log.filter(F.col("table_name") == FACT_TABLE).orderBy(F.col("run_id").desc())
                    .select("run_id", "rows_loaded").limit(1).collect())
            if last:
                return int(last[0]["run_id"]), int(last[0]["rows_loaded"] or 0)
            return max_key(log, "run_id", ignore=()), None

        prev_id, prev_total = self._recall(("run_log",), "etl_run_log", last_entry)
        if prev_total is None:
            total = self.table("fact_sales").count() + loaded
        else:
            total = prev_total + loaded
        log_id = prev_id + 1
        self._pending_log = (log_id, total)
        return self.spark.createDataFrame(
            [(log_id, FACT_TABLE, started, finished, total, "success")], schemas.ETL_RUN_LOG)

    # Statistics -------------------------------------------------------------

    def compute_statistics(self, columns: dict[str, tuple[str, ...]] | None = None) -> None:
        """Store row, NULL and approximate distinct counts of the join-key columns.

        These are the figures a planner needs to size joins; the distinct
        counts come from fixed-size sketches.
        """
        columns = columns or {"fact_sales": ("date_key", "customer_key", "product_key",
                                             "store_key", "promotion_key", "order_id")}
        stats = None
        for t, cols in columns.items():
            s = profiling.column_statistics(self.table(t).select(*cols), t, approximate=True)
            stats = s if stats is None else stats.unionByName(s)
        self.catalog.replace("table_statistics", stats)


def load_dimensions(wh: Warehouse, x: Extracts, as_of: dt.date,
                    calendar_range: tuple[dt.date, dt.date] | None = None,
                    audit_step: str | None = None) -> None:
    """Calendar, store, product, promotion and customer dimensions (with history).

    All changes are staged first and published in one commit, together with
    the step's audit row when ``audit_step`` is given.
    """
    started = dt.datetime.now(dt.timezone.utc)
    start, end = calendar_range or calendar.calendar_span(x.orders)
    changes = [
        wh.next_calendar(start, end),
        wh.next_stores(x.stores),
        wh.next_products(x.products, x.orders, x.order_lines, as_of),
        wh.next_promotions(x.promotions),
        *wh.next_customers(x.customers, x.customer_snapshots, x.orders),
    ]
    if audit_step:
        rows = wh._audit_rows(audit_step, started, dt.datetime.now(dt.timezone.utc),
                              None, None, None, "success")
        changes.append(("run_audit", APPEND, wh.spark.createDataFrame(rows, RUN_AUDIT_SCHEMA)))
    wh.publish(changes)
    if audit_step:
        wh._remember(("max", "run_audit", "run_id"), "run_audit", rows[0][0])


def nightly_refresh(wh: Warehouse, x: Extracts, as_of: dt.date,
                    now: dt.datetime | None = None) -> FactLoadResult:
    """The whole load: dimensions, facts, mark, audit, run log and statistics.

    Rerunning on the same extracts writes no new dimension or fact rows.
    """
    started = dt.datetime.now(dt.timezone.utc)
    try:
        load_dimensions(wh, x, as_of, audit_step="load_dimensions")
    except Exception:
        wh._append_audit("load_dimensions", started, dt.datetime.now(dt.timezone.utc),
                         None, None, None, "failed")
        raise
    result = wh.load_facts(x.orders, x.order_lines, now=now)
    wh.compute_statistics()
    return result


def replay_customer_history(wh: Warehouse, x: Extracts, type1_names: bool = False) -> None:
    """Build customer history snapshot by snapshot, writing ``dim_customer`` after each.

    First versions come from the customer extract; the history over all
    pending snapshots is computed in one pass, and the dimension as it stood
    after each snapshot date is published in date order (so every
    intermediate state stays readable in the catalog).  With ``type1_names``
    every version carries the customer's latest name and email as of that
    snapshot.
    """
    wh.load_customers_initial(x.customers, x.orders)
    applied = wh.mark(CUSTOMER_SNAPSHOT_MARK).date()
    pending = x.customer_snapshots.filter(F.col("snapshot_date") > F.lit(applied))
    dates = sorted(r[0] for r in pending.select("snapshot_date").distinct().collect())
    if not dates:
        return
    firsts = dimensions.first_customer_order_dates(x.orders)
    history = scd2.history_with_lineage(wh.table("dim_customer"), pending,
                                        firsts).checkpoint(eager=True)
    for day in dates:
        state = scd2.history_as_of(history, day)
        if type1_names:
            upto = x.customer_snapshots.filter(F.col("snapshot_date") <= F.lit(day))
            state = scd2.with_type1_names(state, scd2.latest_source_values(x.customers, upto))
        mark_df = wh.spark.createDataFrame([(utc_timestamp(day),)], "high_water_mark timestamp")
        wh.publish([("dim_customer", REPLACE, state),
                    ("etl_control", REPLACE, wh._control_with(CUSTOMER_SNAPSHOT_MARK, mark_df))])


def daily_replay(wh: Warehouse, x: Extracts, as_of: dt.date,
                 first_night: dt.date | None = None, last_night: dt.date | None = None,
                 retry: bool = False) -> DataFrame:
    """Replay the nightly load for every UTC day of the order span, in order.

    Night D applies the snapshots dated on or before D not applied yet, then
    loads completed lines with ``mark < order_ts < D + 1 day``.  Every night is a commit of its own with its facts,
    mark and audit row.  With ``retry``, each night also loads the lines left unresolved on earlier nights
    whose customer has arrived since; otherwise they stay unresolved.  The span defaults to the first and last UTC order date.

    The work is done once for all nights: a version says on which date it was opened, so a line's first night with a
    version for it is known.  Returns the loaded lines with their night (``load_night``).
    """
    start, end = calendar.calendar_span(x.orders)
    wh.publish([
        wh.next_calendar(start, end),
        wh.next_stores(x.stores),
        wh.next_products(x.products, x.orders, x.order_lines, as_of),
        wh.next_promotions(x.promotions),
        *wh.next_customers(x.customers, None, x.orders),
    ])
    nothing = wh.spark.createDataFrame([], REPLAYED_SCHEMA)
    if first_night is None or last_night is None:
        row = x.orders.agg(F.unix_micros(F.min("order_ts")), F.unix_micros(F.max("order_ts"))).first()
        if row[0] is None:
            return nothing
        epoch = dt.date(1970, 1, 1)
        first_night = first_night or epoch + dt.timedelta(days=row[0] // 86_400_000_000)
        last_night = last_night or epoch + dt.timedelta(days=row[1] // 86_400_000_000)
    applied, mark = wh.mark(CUSTOMER_SNAPSHOT_MARK).date(), wh.mark(FACT_TABLE)
    pending = x.customer_snapshots.filter((F.col("snapshot_date") > F.lit(applied))
                                          & (F.col("snapshot_date") <= F.lit(last_night)))
    firsts = dimensions.first_customer_order_dates(x.orders)
    history = scd2.history_with_lineage(wh.table("dim_customer"), pending, firsts).checkpoint(eager=True)
    wh.require_unique_dimension_keys()

    stop = last_night + dt.timedelta(days=1)
    resolved = facts.resolve_batch(x.orders, x.order_lines, mark, wh.table("dim_store"), wh.table("dim_product"), history,
                                   until=dt.datetime(stop.year, stop.month, stop.day, tzinfo=dt.timezone.utc))
    own_night = F.greatest("sale_date", F.lit(first_night))
    ready = F.greatest(own_night, "opened_on")
    too_late = ready > (F.lit(last_night) if retry else own_night)
    batch = wh.pinned(resolved.withColumn("sale_night", own_night).withColumn(
        "unresolved_reason", F.when(F.col("unresolved_reason").isNull() & too_late, facts.NO_CUSTOMER_VERSION)
        .otherwise(F.col("unresolved_reason"))).withColumn("load_night", F.when(F.col("unresolved_reason").isNull(), ready)), "replay")
    if wh.catalog.exists(FACT_TABLE):
        batch = wh.pinned(facts.flag_loaded(batch, wh.table(FACT_TABLE)).where("NOT already_loaded"), "replay")

    loaded = batch.filter(F.col("unresolved_reason").isNull())
    rows = facts.fact_rows(loaded, also=("load_night",))
    keyed = assign_surrogate_keys(rows, "sales_key", ["load_night", "order_line_id"], start_after=wh.max_of(FACT_TABLE, "sales_key"))
    by_night: dict[dt.date, list] = {}
    # Keys follow the nights, so the rows lie by night already.
    for night, change in wh.stage_facts(None, nights=True, in_place=keyed):
        by_night.setdefault(night, []).append(change)
    read = {r[0]: r for r in batch.groupBy("sale_night").agg(F.count(F.lit(1)), F.unix_micros(F.max("order_ts"))).collect()}
    done = {r[0]: r for r in loaded.groupBy("load_night").agg(
        F.count(F.lit(1)), F.count_if(F.col("load_night") > F.col("sale_night"))).collect()}

    nights = [first_night + dt.timedelta(days=k) for k in range((last_night - first_night).days + 1)]
    snapshot_dates = sorted(r[0] for r in pending.select("snapshot_date").distinct().collect())
    now, run_id = dt.datetime.now(dt.timezone.utc), wh.max_of("run_audit", "run_id")
    audit, control = {}, {}
    for i, night in enumerate(nights):
        _, n, latest = read.get(night, (night, 0, None))
        _, ok, retried = done.get(night, (night, 0, 0))
        if latest is not None:
            mark = max(mark, dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=latest))
        applied = max([d for d in snapshot_dates if d <= night], default=applied)
        control[night] = [(FACT_TABLE, mark), (CUSTOMER_SNAPSHOT_MARK, utc_timestamp(applied))]
        audit[night] = (run_id + i + 1, "load_fact_sales", now, now, n + retried, ok, n + retried - ok, "success")
    marks, audits = wh.stage_each("etl_control", control, schemas.ETL_CONTROL), wh.stage_each("run_audit", audit, RUN_AUDIT_SCHEMA)
    commits, known = [], set()
    for night in nights:
        changes = by_night.get(night, [])
        newly = {d for d in snapshot_dates if d <= night} - known
        if newly:
            known |= newly
            changes.append(("dim_customer", "", REPLACE, wh.catalog.stage("dim_customer", scd2.history_as_of(history, night))))
        changes.append(("etl_control", "", REPLACE, marks[night]))
        changes.append(("run_audit", "", APPEND, audits[night]))
        commits.append(changes)
    left = facts.unresolved_lines(batch)
    if not left.isEmpty():
        commits[-1] += [(table, "", APPEND, wh.catalog.stage(table, rows)) for table, rows in
                        (("unresolved_sales_lines", left), ("dead_letter", wh._dead_letters(left, now)))]
    wh.catalog.commit(*commits)
    return loaded


def refresh_summary(wh: Warehouse) -> DataFrame:
    """One row of totals describing the warehouse after a load.

    Each total is a one-row aggregate; they are stacked and folded into one
    row by conditional aggregates, in one job.
    """
    counted = {
        "dim_date_rows": wh.table("dim_date"),
        "dim_store_rows": wh.table("dim_store"),
        "dim_product_rows": wh.table("dim_product"),
        "dim_promotion_rows": wh.table("dim_promotion"),
        "dim_customer_rows": wh.table("dim_customer"),
        "fact_rows": wh.table("fact_sales"),
        "unresolved_rows": wh.table("unresolved_sales_lines"),
    }
    no_amount = F.lit(None).cast("decimal(22,2)")
    no_ts = F.lit(None).cast("timestamp")
    stacked = None
    for name, df in counted.items():
        part = df.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("name"), "n", no_amount.alias("amount"), no_ts.alias("ts"))
        stacked = part if stacked is None else stacked.unionByName(part)
    revenue = wh.table("fact_sales").agg(
        F.sum("line_amount").cast("decimal(22,2)").alias("amount")).select(
        F.lit("fact_revenue").alias("name"), F.lit(None).cast("bigint").alias("n"), "amount",
        no_ts.alias("ts"))
    mark = wh.table("etl_control").filter(F.col("table_name") == FACT_TABLE).agg(
        F.max("high_water_mark").alias("ts")).select(
        F.lit("high_water_mark").alias("name"), F.lit(None).cast("bigint").alias("n"),
        no_amount.alias("amount"), "ts")
    stacked = stacked.unionByName(revenue).unionByName(mark)
    totals = {name: F.sum(F.when(F.col("name") == name, F.col("n"))).cast("bigint").alias(name)
              for name in counted}
    return stacked.agg(
        totals["dim_date_rows"], totals["dim_store_rows"], totals["dim_product_rows"],
        totals["dim_promotion_rows"], totals["dim_customer_rows"], totals["fact_rows"],
        F.max("amount").alias("fact_revenue"), totals["unresolved_rows"],
        F.max("ts").alias("high_water_mark"))
