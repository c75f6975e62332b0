"""Helpers of the corpus operators: reading tables and staging intermediate results.

Every operator takes a DataFrame and names the columns it reads; other columns
never enter its plan, so extra columns cannot clash.  Intermediate results are
written as Parquet under the cluster's shared folder, which cuts lineage and
survives lost executors.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.session import shared_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """``<source_dir>/<name>.parquet``, a file or a folder of part files."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def texts(docs: DataFrame, *more: Column | str) -> DataFrame:
    """``doc_id``, ``text`` (NULL as the empty text) and any further columns asked for."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *more)


def keyed_texts(docs: DataFrame, *more: Column | str) -> DataFrame:
    """Texts with ``text_key``, so that rows sharing a ``doc_id`` are still told apart by text."""
    rows = texts(docs, *more)
    return rows.withColumn("text_key", F.xxhash64("text"))


class Staging:
    """Intermediate Parquet tables of one job run, in a fresh shared folder."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = shared_dir(spark, label)
        self._written: set[str] = set()

    def write(self, name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write ``df`` as a table of this run, in a folder for each value of ``partition_by``, and return it read back."""
        path = f"{self.root}/{name}"
        with finished_shuffles_removed(self.spark), small_batches(self.spark):
            df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
        self._written.add(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables that this run wrote and no longer needs."""
        for name in names:
            path = f"{self.root}/{name}"
            if path in self._written:
                hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
                conf = self.spark._jsc.hadoopConfiguration()
                hadoop_path.getFileSystem(conf).delete(hadoop_path, True)
                self._written.discard(path)


@contextmanager
def changed_setting(spark: SparkSession, name: str, value: str):
    """A Spark setting that holds for one write."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def finished_shuffles_removed(spark: SparkSession):
    """Let Spark drop a write's shuffle files as soon as the write is done."""
    return changed_setting(spark, SHUFFLE_CLEANUP, "true")


def small_batches(spark: SparkSession):
    """Hand texts to Python by 8 MB, not by 10,000 rows, which an executor and its workers each hold several times."""
    return changed_setting(spark, BATCH_BYTES, "8m")
