"""Session settings the jobs rely on, and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes.  Times are stored and reported in UTC.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Keyed state of streams lies on disk beside the tasks, and only changes are stored.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs need to a session supplied by the caller."""
    for key, value in JOB_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


# Target bytes per task for scans and shuffles on large inputs.
PARTITION_BYTES = 256 * 1024 * 1024


def scale_settings(input_bytes: int, total_cores: int,
                   partition_bytes: int = PARTITION_BYTES) -> dict[str, str]:
    """Settings sized for the data, for sessions on a cluster.

    Scan splits and post-shuffle partitions aim at ``partition_bytes`` each,
    and the starting shuffle width is at least three waves of the cluster's
    cores; adaptive execution then coalesces small partitions and splits
    skewed ones (five times the median and over a partition size)."""
    shuffle = max(3 * total_cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes),
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    }


def build_session(master: str = "local[*]", app_name: str = "postpulse",
                  shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    """Create (or reuse) a session configured for the jobs, with the UI off."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**JOB_CONF, **extra}.items():
        builder = builder.config(key, value)
    return prepare(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage, keep streaming progress or stage a table before
    swapping it in write below this folder, so that the files outlive any
    single executor.  On a cluster the setting must be present and a job
    never invents a machine-local folder; only a local-mode session without
    the setting gets a temporary folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example on HDFS or an object store) before running this job")
        # A single-machine session has no shared storage to name; its own
        # temporary folder is what every task can reach.
        root = tempfile.mkdtemp(prefix="postpulse-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def table_path(root: str, name: str) -> str:
    """Location of a stored table below a folder of tables."""
    return os.path.join(root, f"{name}.parquet")
