"""Structured Streaming over the point-of-sale staging feed.

Staged files land in a folder; the stream reads them in arrival order with
the staged schema.  Each micro-batch is handled in ``foreachBatch``:

* validation classifies the batch against the static extracts and publishes
  its clean rows and dead letters together under the micro-batch id, so a
  micro-batch replayed after a restart replaces its own output instead of
  duplicating it.  With the stream's checkpoint (offsets) this gives each
  staged row exactly one landing, across stops and restarts;
* hourly revenue keeps, per micro-batch, the latest row of each line id with
  its classification.  The report resolves the latest row per line across all
  micro-batches - a re-sent copy or a later correction replaces the earlier
  row instead of adding to it - and sums valid lines per store and UTC hour.
  Late rows are processed like any other; nothing is dropped, so no
  watermark evicts a line that may still be corrected.

Every micro-batch looks its keys up in all extracts, so micro-batches are cut by
size and not by number of files: many small files share one lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.dates import utc_hour_start
from larder.operators import validation
from larder.plans.validation import validate_staged_batch
from larder.plans.warehouse import Warehouse
from larder.session import shared_dir
from larder.sources import schemas
from larder.sources.extracts import Extracts

BATCH_BYTES = 1 << 30

LINE_ROWS_TABLE = "staged_line_rows"
LINE_ROWS_SCHEMA = ("order_line_id bigint, received_at timestamp, store_id bigint, "
                    "window_start timestamp, line_amount decimal(12,2), counted boolean, "
                    "arrival struct<received_at: timestamp, order_id: bigint, sale_ts: timestamp, "
                    "customer_id: bigint, product_id: bigint, store_id: bigint, quantity: int, "
                    "unit_price: decimal(10,2), line_amount: decimal(12,2)>")


def staged_stream(spark: SparkSession, landing_dir: str, glob: str = "staged_sales*.parquet",
                  max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """Staged lines as a stream over ``landing_dir``, whose extracts are files or folders of part files.

    A micro-batch takes files up to ``max_bytes_per_trigger``, and one file at least.
    """
    return (spark.readStream.schema(schemas.STAGED_SALES)
            .option("maxBytesPerTrigger", max_bytes_per_trigger)
            .parquet(f"{landing_dir.rstrip('/')}/{glob}"))


def _run(stream: DataFrame, handler, checkpoint_dir: str) -> None:
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def validate_stream(stream: DataFrame, wh: Warehouse, customers: DataFrame, products: DataFrame,
                    stores: DataFrame, checkpoint_dir: str) -> None:
    """Route every staged row to the clean table or the dead-letter table."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        validate_staged_batch(wh, batch, customers, products, stores, f"epoch-{epoch_id}")

    _run(stream, handle, checkpoint_dir)


def track_latest_lines(stream: DataFrame, wh: Warehouse, customers: DataFrame,
                       products: DataFrame, stores: DataFrame, checkpoint_dir: str) -> None:
    """Store, per micro-batch, the latest classified row of each staged line id."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        classified = validation.classify(batch, customers, products, stores)
        latest = validation.latest_line_rows(classified).select(
            "order_line_id", "received_at", "store_id",
            utc_hour_start("sale_ts").alias("window_start"), "line_amount",
            F.col("violation").isNull().alias("counted"),
            F.struct(*[F.col(c) for c in validation.LATEST_ORDER]).alias("arrival"))
        wh.catalog.replace(LINE_ROWS_TABLE, latest, part=f"epoch-{epoch_id}")

    _run(stream, handle, checkpoint_dir)


def hourly_store_revenue(line_rows: DataFrame) -> DataFrame:
    """Revenue and line count per (store, UTC hour) over the latest valid row of each line."""
    latest = line_rows.groupBy("order_line_id").agg(
        F.max_by(F.struct("store_id", "window_start", "line_amount", "counted"),
                 F.col("arrival")).alias("r"))
    counted = latest.filter(F.col("r.counted")).select("r.store_id", "r.window_start",
                                                       "r.line_amount")
    return counted.groupBy("store_id", "window_start").agg(
        F.sum("line_amount").cast("decimal(22,2)").alias("revenue"),
        F.count(F.lit(1)).cast("bigint").alias("lines"))


def staged_sales_stream_validation(spark: SparkSession, source_dir: str,
                                   root: str | None = None) -> DataFrame:
    """Validate the staged feed as a stream; return the clean sink after the stream."""
    x = Extracts(spark, source_dir)
    wh = Warehouse(spark, root or shared_dir(spark, "stream-validation"))
    validate_stream(staged_stream(spark, source_dir), wh, x.customers, x.products, x.stores,
                    f"{wh.root}/_stream_checkpoint")
    return wh.table("staged_sales_clean")


def staged_sales_stream_store_hourly_revenue(spark: SparkSession, source_dir: str,
                                             root: str | None = None) -> DataFrame:
    """Hourly store revenue from the staged feed, corrections and copies counted once."""
    x = Extracts(spark, source_dir)
    wh = Warehouse(spark, root or shared_dir(spark, "stream-hourly"))
    track_latest_lines(staged_stream(spark, source_dir), wh, x.customers, x.products, x.stores,
                       f"{wh.root}/_stream_checkpoint")
    schema = spark.createDataFrame([], LINE_ROWS_SCHEMA).schema
    return hourly_store_revenue(wh.catalog.read(LINE_ROWS_TABLE, schema))
