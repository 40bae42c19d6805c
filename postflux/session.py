"""Session settings the jobs rely on and the shared working folder for job state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# JSON objects that repeat a key keep the key's last value (as most JSON readers do).
_REQUIRED_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings that parsing and bucketing depend on."""
    for key, value in _REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


# State store for keyed streaming state that never expires (per-tag totals):
# RocksDB keeps it off the JVM heap and checkpoints only changed files.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Use the RocksDB state store unless the application chose a provider at launch.

    The provider is recorded in a query's checkpoint on its first run, so a
    restarted query keeps the provider it started with.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.sparkContext.getConf().get(key, None):
        return
    spark.conf.set(key, ROCKSDB_STATE_STORE)
    # Commit a change log per batch and upload full snapshots in the background,
    # instead of uploading a snapshot of every state partition on every batch.
    changelog = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
    if spark.conf.get(changelog, "false") == "false":
        spark.conf.set(changelog, "true")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, sink tables and lineage cuts live below it, so every
    executor and a restarted driver see the same files.  A local session
    without the setting gets a fresh temporary folder (the test set-up); a
    cluster session without it is an error, because a machine-local folder
    would not survive the loss of that machine.
    """
    conf = spark.sparkContext.getConf()
    base = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        existing = spark.sparkContext.getCheckpointDir()
        if existing:
            base = existing.rsplit("/", 1)[0]
    if not base:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job state")
        base = tempfile.mkdtemp(prefix="postflux-state-")
        spark.conf.set("spark.checkpoint.dir", base)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/postflux/{job}/{uuid.uuid4().hex}"


def hadoop_path(spark: SparkSession, path: str):
    """The file system that holds ``path``, the path as its object, and the JVM gateway."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm
