"""Session settings and shared scratch folders.

Jobs never build their own session; they take the caller's.  ``build_session``
is the recommended configuration for local runs and tests, and
``shared_dir`` hands out fresh folders under the cluster's shared checkpoint
folder (``spark.checkpoint.dir``) for staged writes and lineage cuts.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# About a quarter smaller than Spark's default, for every table and every batch kept between steps.
COMPRESSION = "zstd"

# Settings every larder job is written against.  UTC keeps day and month
# buckets stable; AQE re-plans joins from runtime sizes and splits skewed
# partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "larder", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            value = None
    return value or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only where none exists.

    On a cluster the folder must come from ``spark.checkpoint.dir``; a local
    session without one gets a fresh folder under the system temp folder.
    """
    sc = spark.sparkContext
    base = _configured_checkpoint_dir(spark)
    if base:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(base)
        return base
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor shares")
    base = tempfile.mkdtemp(prefix="larder-checkpoints-")
    sc.setCheckpointDir(base)
    spark.conf.set("spark.checkpoint.dir", base)
    return base


def shared_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"
