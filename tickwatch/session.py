"""Session settings and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock (all stored times are epoch values) and AQE for
# runtime coalescing and skew splitting.  The coalescing floor is lowered so small feeds keep
# one task per core; large feeds have partitions far above it anyway.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Jobs run unattended; no web UI is started.
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming state (message ids within the de-duplication delay, per-symbol carry)
    # lives in RocksDB on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "tickwatch",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_recommended_conf(spark: SparkSession) -> None:
    """Apply the runtime-settable parts of RECOMMENDED_CONF to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.isModifiable(key):
            spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors, from ``spark.checkpoint.dir``.

    On a cluster this must be set to a distributed file system path.  When it is unset
    (a local session, as in tests) a fresh local folder is created and registered as the
    checkpoint directory so that later calls agree.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        configured = tempfile.mkdtemp(prefix="tickwatch-")
        spark.sparkContext.setCheckpointDir(configured)
        spark.conf.set("spark.checkpoint.dir", configured)
    return configured.rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/tickwatch/{purpose}/{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per session).

    Operators that run Python on executors (grouped-map state functions) are pickled by
    reference, so workers must import the package.  When it is not installed on the
    cluster, it is zipped once and distributed with ``addPyFile``.
    """
    import os
    import zipfile

    if spark.conf.get("tickwatch.shipped", "false") == "true":
        return
    root = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="tickwatch-py-"), "tickwatch.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set("tickwatch.shipped", "true")
