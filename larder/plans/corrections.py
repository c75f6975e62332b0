"""Changes to facts that are already loaded.

``merge_facts`` is the one way in: rows are inserted or take the place of the row with their line id, whose
``sales_key`` they keep, and other lines are removed.  Only months that hold such a line are rewritten.  Order status
changes, corrected point-of-sale lines, lines whose customer arrived late and late customer
snapshots all end in such a merge.  Each publishes facts, unresolved lines, dead letters and its audit row in one
commit, and changes nothing when it is run again.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.dates import utc_date
from larder.functions.rows import row_to_json
from larder.operators import dimensions, facts, scd2, validation
from larder.operators.keys import assign_surrogate_keys, flag_possible, max_key, number_rows, possible_rows
from larder.plans import star
from larder.plans.validation import run_staged_validation
from larder.plans.warehouse import FACT_TABLE, INITIAL_MARK, RUN_AUDIT_SCHEMA, Warehouse
from larder.sources import schemas
from larder.sources.catalog import APPEND, REPLACE
from larder.sources.extracts import Extracts

UNRESOLVED_TABLE = "unresolved_sales_lines"
VALUES = [c for c in facts.FACT_COLUMNS if c not in ("sales_key", "order_line_id")]
STATUS_STEP, RETRY_STEP, STAGED_STEP = "correct_order_statuses", "retry_unresolved_lines", "load_staged_sales"
LATE_SNAPSHOT_STEP = "apply_late_snapshot"


@dataclasses.dataclass
class MergeResult:
    """Lines that a merge inserted, replaced and removed."""

    inserted: int
    replaced: int
    removed: int

    @property
    def changed(self) -> int:
        return self.inserted + self.replaced + self.removed


def merge_facts(wh: Warehouse, rows: DataFrame, step: str, gone: DataFrame | None = None,
                others: list[tuple] = (), rejected: int = 0) -> MergeResult:
    """Merge ``rows`` (fact columns but ``sales_key``) into the fact by line id and remove the lines of ``gone``.

    ``others`` are further catalog changes to publish in the same commit.  Without any
    change nothing is published, not even an audit row.
    """
    started = dt.datetime.now(dt.timezone.utc)
    incoming = wh.pinned(rows.select("order_line_id", *VALUES, F.lit(False).alias("gone")).unionByName(
        (gone if gone is not None else rows.limit(0)).select(
            "order_line_id", *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in VALUES], F.lit(True).alias("gone"))),
        "fact-merge")
    # Of the fact, only rows that may match are shuffled, here and below.
    stored = wh.pinned(possible_rows(wh.table(FACT_TABLE), "order_line_id", incoming).join(incoming.select("order_line_id"), "order_line_id", "left_semi"), "fact-merge")
    old = stored.select("order_line_id", "sales_key", F.struct(*VALUES).alias("old"))
    same = F.struct(*VALUES).eqNullSafe(F.col("old"))
    changed = wh.pinned(incoming.join(old, "order_line_id", "left").where(
        F.when(F.col("gone"), F.col("sales_key").isNotNull()).otherwise(F.col("sales_key").isNull() | ~same)), "fact-merge")
    counts = changed.agg(F.count_if(F.col("sales_key").isNull()), F.count_if(~F.col("gone") & F.col("sales_key").isNotNull()),
                         F.count_if("gone"), F.collect_set(F.expr("old.date_key div 100"))).first()
    result = MergeResult(*map(int, counts[:3]))
    changes = list(others)
    if result.changed:
        months = {int(month) for month in counts[3]}
        start = wh.max_of(FACT_TABLE, "sales_key")
        new = number_rows(changed.where(F.col("sales_key").isNull()).drop("sales_key"), "sales_key", start_after=start)
        before = flag_possible(wh.fact_months(months).select(*facts.FACT_COLUMNS), "order_line_id", changed)
        kept = before.where("possible").join(changed.select("order_line_id"), "order_line_id", "left_anti")
        written = (kept.select(*facts.FACT_COLUMNS)
                   .unionByName(changed.where("sales_key IS NOT NULL AND NOT gone").select(*facts.FACT_COLUMNS))
                   .unionByName(new.select(*facts.FACT_COLUMNS)))
        changes = wh.stage_facts(written, months, in_place=before.where("NOT possible").drop("possible")) + changes
    if changes:
        audit = wh._audit_rows(step, started, dt.datetime.now(dt.timezone.utc), result.changed + rejected,
                               result.inserted + result.replaced, rejected, "success")
        changes.append(("run_audit", "", APPEND, wh.catalog.stage("run_audit", wh.spark.createDataFrame(audit, RUN_AUDIT_SCHEMA))))
        wh.catalog.commit(changes)
    return result


def next_unresolved(wh: Warehouse, looked_at: DataFrame, resolved: DataFrame) -> tuple[list[tuple], int]:
    """Changes that bring the unresolved lines in step with a load, and how many lines are new among them.

    ``looked_at`` names the lines that the load decided on; ``resolved`` has those that it tried, with
    their keys or the reason why they have none.
    """
    before = wh.table(UNRESOLVED_TABLE)
    still = facts.unresolved_lines(resolved)
    after = wh.pinned(before.join(looked_at.select("order_line_id"), "order_line_id", "left_anti").unionByName(still), "unresolved")
    if before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty():
        return [], 0
    new = wh.pinned(after.join(before.select("order_line_id"), "order_line_id", "left_anti"), "unresolved")
    changes = [(UNRESOLVED_TABLE, "", REPLACE, wh.catalog.stage(UNRESOLVED_TABLE, after))]
    count = new.count()
    if count:
        changes.append(("dead_letter", "", APPEND, wh.catalog.stage(
            "dead_letter", wh._dead_letters(new, dt.datetime.now(dt.timezone.utc)))))
    return changes, count


# Order statuses ---------------------------------------------------------------

def latest_statuses(changes: DataFrame) -> DataFrame:
    """Each order's status after its latest change; re-sent copies count once."""
    return changes.groupBy("order_id").agg(F.max_by("status", F.struct("changed_at", "status")).alias("status"),
                                           F.max("changed_at").alias("changed_at"))


def correct_order_statuses(wh: Warehouse, orders: DataFrame, lines: DataFrame, changes: DataFrame) -> MergeResult:
    """Bring the fact into line with order statuses that changed after it was loaded.

    Lines of orders that are no longer completed are removed, lines of orders completed since are loaded, however old
    they are.  Only the months of those orders are read and rewritten.
    """
    latest = latest_statuses(changes)
    changed = wh.pinned(possible_rows(orders.drop("status"), "order_id", latest).join(latest, "order_id"), "status-changes")
    lines = possible_rows(lines, "order_id", changed)
    resolved = wh.pinned(facts.resolve_batch(changed, lines, INITIAL_MARK, wh.table("dim_store"), wh.table("dim_product"),
                                             wh.table("dim_customer")), "status-changes")
    retracted = changed.where(~F.col("status").eqNullSafe("completed"))
    gone = (possible_rows(wh.table(FACT_TABLE).select("order_id", "order_line_id"), "order_id", retracted)
            .join(retracted.select("order_id"), "order_id", "left_semi").select("order_line_id"))
    looked_at = lines.join(changed.select("order_id"), "order_id", "left_semi")
    others, rejected = next_unresolved(wh, looked_at, resolved)
    return merge_facts(wh, facts.fact_rows(resolved), STATUS_STEP, gone, others, rejected)


def fact_status_correction(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact after the order status changes were applied to a finished load."""
    x = Extracts(spark, source_dir)
    wh = star.warehouse_copy(star.built_warehouse(spark, source_dir), "corrected")
    correct_order_statuses(wh, x.orders, x.order_lines, x.table("order_status_changes"))
    return wh.table(FACT_TABLE)


def late_status_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders in the fact that were returned or cancelled since, with the revenue they still claim."""
    x = Extracts(spark, source_dir)
    undone = latest_statuses(x.table("order_status_changes")).where(F.col("status").isin("returned", "cancelled"))
    claimed = star.built_warehouse(spark, source_dir).table(FACT_TABLE).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("fact_lines"), F.sum("line_amount").cast("decimal(22,2)").alias("fact_revenue"))
    return undone.join(claimed, "order_id").select("order_id", "status", "changed_at", "fact_lines", "fact_revenue")


# Unresolved lines ---------------------------------------------------------------

def retry_unresolved(wh: Warehouse) -> MergeResult:
    """Try the unresolved lines again; those that the dimensions now resolve move into the fact."""
    waiting = wh.table(UNRESOLVED_TABLE)
    resolved = wh.pinned(facts.resolve_lines(waiting, wh.table("dim_store"), wh.table("dim_product"),
                                             wh.table("dim_customer")), "retry")
    others, _ = next_unresolved(wh, waiting, resolved)
    return merge_facts(wh, facts.fact_rows(resolved), RETRY_STEP, others=others)


# Point-of-sale feed ---------------------------------------------------------------

def load_staged_sales(wh: Warehouse, clean: DataFrame) -> MergeResult:
    """Load validated point-of-sale lines: of each line id the row that arrived last counts.

    A later batch replaces the lines that it corrects.  A line whose latest row fits no customer version leaves the
    fact and is kept as a dead letter.
    """
    latest = validation.latest_line_rows(clean).withColumnRenamed("sale_ts", "order_ts")
    resolved = wh.pinned(facts.resolve_lines(latest, wh.table("dim_store"), wh.table("dim_product"),
                                             wh.table("dim_customer")), "staged-facts")
    others, rejected = next_unresolved(wh, resolved, resolved)
    return merge_facts(wh, facts.fact_rows(resolved), STAGED_STEP, facts.unresolved_lines(resolved), others, rejected)


def staged_sales_fact_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact as the validated point-of-sale feed alone gives it."""
    wh = star.warehouse_copy(star.built_dimensions(spark, source_dir), "staged-facts", ("dim_store", "dim_product", "dim_customer"))
    load_staged_sales(wh, run_staged_validation(spark, source_dir, root=wh.root).clean)
    return Warehouse(spark, wh.root).table(FACT_TABLE)


# Late customer snapshots ---------------------------------------------------------------

def apply_late_snapshot(wh: Warehouse, x: Extracts, late: dt.date) -> MergeResult:
    """Slot the customer snapshot of ``late`` into the finished history and re-point the facts that it moves.

    Only customers that the snapshot names can change.  Their versions are rebuilt from the extract and their
    snapshots; a version that starts on the same day keeps its key.  Facts on those customers' versions
    are keyed again, and unresolved lines are tried again.
    """
    dim = wh.table("dim_customer")
    named = x.customer_snapshots.where(F.col("snapshot_date") == F.lit(late)).select("customer_id").distinct()
    applied = x.customer_snapshots.where(F.col("snapshot_date") <= F.lit(max(wh.mark("dim_customer").date(), late)))
    orders = possible_rows(x.orders, "customer_id", named)
    firsts = dimensions.first_customer_order_dates(orders.join(named, "customer_id", "left_semi"))
    first_versions = dimensions.customer_initial_load(
        dim.limit(0), x.customers.join(named, "customer_id", "left_semi"), firsts)
    rebuilt = wh.pinned(scd2.apply_snapshots(first_versions, applied.join(named, "customer_id", "left_semi"), firsts)
                        .drop("customer_key"), "late-snapshot")
    before = wh.pinned(dim.join(named, "customer_id", "left_semi").select(*dim.columns), "late-snapshot")
    keys = before.select("customer_id", "valid_from", "customer_key")
    known = rebuilt.join(keys, ["customer_id", "valid_from"])
    new = assign_surrogate_keys(rebuilt.join(keys, ["customer_id", "valid_from"], "left_anti"), "customer_key",
                                ["customer_id", "valid_from"], start_after=max_key(dim, "customer_key"))
    after = wh.pinned(known.select(*dim.columns).unionByName(new.select(*dim.columns)), "late-snapshot")
    if before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty():
        return MergeResult(0, 0, 0)
    others = dim.join(named, "customer_id", "left_anti")
    wh.publish([("dim_customer", REPLACE, others.select(*dim.columns).unionByName(after))])
    versions = after.select("customer_id", F.col("customer_key").alias("new_key"), "valid_from", "valid_to")
    # A sale moves only if its version got other dates or is gone.
    dates = ["customer_key", "customer_id", "valid_from", "valid_to"]
    altered = wh.pinned(before.select(*dates).subtract(after.select(*dates)).select("customer_key", "customer_id"), "late-snapshot")
    sold = (possible_rows(wh.table(FACT_TABLE), "customer_key", altered).join(altered, "customer_key")
            .withColumn("sale_date", F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")))
    moved = (sold.join(versions, "customer_id").where("sale_date >= valid_from AND sale_date < valid_to AND customer_key != new_key")
             .drop("customer_key").withColumnRenamed("new_key", "customer_key"))
    result = merge_facts(wh, moved, LATE_SNAPSHOT_STEP)
    retry_unresolved(wh)
    return result
