"""Spark session settings and the shared work folder.

Jobs that write intermediate or final tables put them under the checkpoint
directory the cluster names (``spark.checkpoint.dir``), which must be a shared
file system: executors may be lost at any time, and a table written there (or a
reliable ``checkpoint()``) survives that, where executor-local files do not.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every store job relies on: adaptive execution re-plans joins and
# shuffle sizes from runtime statistics and splits skewed join partitions (one
# product takes a large share of all orders), and timestamps are wall-clock
# values read as TIMESTAMP_NTZ.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Stream state grows with the number of keys; RocksDB keeps it on disk, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Remove checkpoint files of this session once their DataFrames are unreachable.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "storeroom",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint directory of this session.

    Raises if none is configured: writing scratch tables to a machine-local
    folder would not survive the loss of an executor.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "no shared checkpoint directory: set spark.checkpoint.dir "
            "(or call sparkContext.setCheckpointDir) before running store jobs")
    return root


def work_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the checkpoint directory."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"
