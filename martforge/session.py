"""Session settings the jobs rely on, and where jobs keep the tables they write."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job expects. UTC makes timestamp text and NTZ casts exact;
# adaptive execution re-plans joins at runtime and splits skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state (distinct orders per market, minute windows) lives in
    # RocksDB on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# Starting points for a large cluster; size them to the data, not here.
# Many shuffle partitions let adaptive execution coalesce small ones and keep
# large ones near the advisory size; skewed partitions above the threshold are
# split.
LARGE_CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
}

STORAGE_CONF = "spark.martforge.storage"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def storage_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables.

    Order of preference: ``spark.martforge.storage``, then a folder inside the
    shared ``spark.checkpoint.dir``, then Spark's own warehouse directory.
    """
    explicit = spark.conf.get(STORAGE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    shared = checkpoint_dir(spark)
    if shared:
        return shared.rstrip("/") + "/martforge"
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/martforge"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, so runs never share files."""
    return f"{storage_root(spark)}/{job}/run-{uuid.uuid4().hex}"
