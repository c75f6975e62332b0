"""Staged point-of-sale validation: classify once, route to clean rows or dead letters.

``validate_staged_batch`` classifies a batch of staged lines once (pinned
with a reliable checkpoint), then stages the clean rows and the dead letters
and publishes both in one catalog commit under the batch's id: both become
visible together, and rerunning the same batch replaces its earlier output
instead of duplicating it.  A run audit row records rows read, loaded and
rejected.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.rows import JSON_OPTIONS
from larder.operators import validation
from larder.operators.keys import number_rows
from larder.plans.warehouse import RUN_AUDIT_SCHEMA, Warehouse
from larder.session import shared_dir
from larder.sources import schemas
from larder.sources.catalog import APPEND, REPLACE
from larder.sources.extracts import Extracts

CLEAN_TABLE = "staged_sales_clean"
STEP = "validate_staging_sales"
REPLAY_STEP = "replay_dead_letters"
BATCH_PREFIX = "staged_sales:"


@dataclasses.dataclass
class ValidationResult:
    batch_id: str
    rows_read: int
    rows_clean: int
    rows_rejected: int
    clean: DataFrame
    dead_letters: DataFrame


def staged_sales_classification(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every staged line with the first validation rule it breaks (NULL if none)."""
    x = Extracts(spark, source_dir)
    return validation.classify(x.staged_sales, x.customers, x.products, x.stores)


def keyed_dead_letters(wh: Warehouse, classified: DataFrame, rejected_at: dt.datetime,
                       source_table: str = "staged_sales") -> DataFrame:
    """Dead-letter rows with ids after the largest id already stored.

    ``classified`` is pinned, so its rejected rows are numbered where they
    lie, without a shuffle.
    """
    rows = validation.dead_letter_rows(classified, rejected_at, source_table)
    start = wh.max_of("dead_letter", "dead_letter_id")
    keyed = number_rows(rows, "dead_letter_id", start_after=start)
    return keyed.select(*schemas.DEAD_LETTER.fieldNames())


def validate_staged_batch(wh: Warehouse, staged: DataFrame, customers: DataFrame,
                          products: DataFrame, stores: DataFrame, batch_id: str,
                          now: dt.datetime | None = None) -> ValidationResult:
    """Validate one batch and publish its clean rows and dead letters together."""
    started = dt.datetime.now(dt.timezone.utc)
    now = now or started
    classified = validation.classify(staged, customers, products, stores).checkpoint(eager=True)
    counts = classified.agg(F.count(F.lit(1)).alias("n"),
                            F.count_if(F.col("violation").isNull()).alias("ok")).first()
    part = f"{BATCH_PREFIX}{batch_id}"
    clean_path = wh.catalog.stage(CLEAN_TABLE, validation.clean_rows(classified))
    dead_path = wh.catalog.stage("dead_letter", keyed_dead_letters(wh, classified, now))
    wh.catalog.commit([(CLEAN_TABLE, part, REPLACE, clean_path),
                       ("dead_letter", part, REPLACE, dead_path)])
    n, ok = int(counts["n"]), int(counts["ok"])
    wh._append_audit(STEP, started, dt.datetime.now(dt.timezone.utc), n, ok, n - ok, "success")
    return ValidationResult(
        batch_id, n, ok, n - ok,
        wh.spark.read.schema(schemas.STAGED_SALES).parquet(clean_path),
        wh.spark.read.schema(schemas.DEAD_LETTER).parquet(dead_path))


def replay_dead_letters(wh: Warehouse, customers: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Check the stored dead letters of staged lines again and return those that now pass.

    Rows are read back from ``raw_row``.  Those that pass move to the clean table; the others keep their id and
    text and are stored under the first rule they break now.  Both tables and the audit row change in
    one commit per batch, and a batch without any change is left alone, so a replay can stop and start again.
    """
    released = []
    for part, paths in wh.catalog.part_paths("dead_letter").items():
        if not part.startswith(BATCH_PREFIX):
            continue
        started = dt.datetime.now(dt.timezone.utc)
        letters = wh.spark.read.schema(schemas.DEAD_LETTER).parquet(*paths)
        rows = letters.withColumn("row", F.from_json("raw_row", schemas.STAGED_SALES, JSON_OPTIONS)).select("*", "row.*")
        checked = wh.pinned(validation.classify(rows, customers, products, stores, tuple(letters.columns)), "dead-letter-replay")
        read, passing, moved = checked.agg(
            F.count(F.lit(1)), F.count_if(F.col("violation").isNull()), F.count_if(F.col("violation") != F.col("rule_violated"))).first()
        if not passing and not moved:
            continue
        clean_path = wh.catalog.stage(CLEAN_TABLE, validation.clean_rows(checked))
        rest = checked.where("violation IS NOT NULL").withColumn("rule_violated", F.col("violation")).select(*letters.columns)
        audit = wh._audit_rows(REPLAY_STEP, started, dt.datetime.now(dt.timezone.utc), read, passing, read - passing, "success")
        wh.catalog.commit([
            (CLEAN_TABLE, part, APPEND, clean_path), ("dead_letter", part, REPLACE, wh.catalog.stage("dead_letter", rest)),
            ("run_audit", "", APPEND, wh.catalog.stage("run_audit", wh.spark.createDataFrame(audit, RUN_AUDIT_SCHEMA)))])
        released.append(clean_path)
    if not released:
        return wh.spark.createDataFrame([], schemas.STAGED_SALES)
    return wh.spark.read.schema(schemas.STAGED_SALES).parquet(*released)


def staged_batch_id(staged: DataFrame) -> str:
    """A batch's natural id: the arrival time of its latest row."""
    row = staged.agg(F.unix_micros(F.max("received_at"))).first()
    return f"received-{row[0]}"


def run_staged_validation(spark: SparkSession, source_dir: str, root: str | None = None,
                          now: dt.datetime | None = None) -> ValidationResult:
    x = Extracts(spark, source_dir)
    wh = Warehouse(spark, root or shared_dir(spark, "staging"))
    staged = x.staged_sales
    return validate_staged_batch(wh, staged, x.customers, x.products, x.stores,
                                 staged_batch_id(staged), now)


def staged_sales_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the staged lines once and return the clean rows."""
    return run_staged_validation(spark, source_dir).clean


def dead_letter_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the staged lines once and return the dead letters written."""
    return run_staged_validation(spark, source_dir).dead_letters
