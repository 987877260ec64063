"""Session set-up and shared-storage helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

STATE_STORE = ("spark.sql.streaming.stateStore.providerClass",
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")

# Settings every job relies on: one session time zone (timestamps are instants,
# business dates are computed explicitly at UTC+8), adaptive execution with
# skew-join splitting, and Arrow for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    STATE_STORE[0]: STATE_STORE[1],
    # Commit state by appending change logs instead of uploading a snapshot per batch.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "eventmart",
                  extra: dict | None = None) -> SparkSession:
    """Build (or get) a session with the recommended settings.

    On a cluster pass the master through spark-submit instead and size
    ``shuffle_partitions`` so one partition is a few hundred MB.
    """
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``. Only when the setting is
    absent (a local session, e.g. in tests) is a fresh local folder created and
    registered, so that lineage cuts and stream checkpoints still have a home. On a
    cluster a missing setting is an error, since executors don't share local folders.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        path = tempfile.mkdtemp(prefix="eventmart-")
        spark.conf.set("spark.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(path, "rdd"))
    return path


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused sub-folder of the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df, name: str, partition_by=None):
    """Write ``df`` once as a Parquet table in the shared folder and return a
    reader of it.

    Used for a layer's output that several branches of a job read (the cleaned
    changes feed four fact branches; the cleaned logs feed the flag repair twice):
    the raw JSON is then parsed once, each branch scans the table with its own
    column pruning and, with ``partition_by``, partition pruning, and the lineage
    is cut. The shuffle files behind the table are removed as soon as it is written.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    cleanup = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(cleanup)
    spark.conf.set(cleanup, "true")
    try:
        w.parquet(path)
    finally:
        spark.conf.set(cleanup, before)
    return spark.read.parquet(path)
