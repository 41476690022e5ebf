"""Session helpers: recommended settings and the shared folder for job state.

Jobs never pick a machine-local folder for state. Checkpoints, streaming progress and
materialized intermediate tables live under the folder the cluster names in
``spark.checkpoint.dir``. When a session has none (a laptop or a test), a folder inside
the session's warehouse directory is used and registered as the checkpoint directory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that suit these jobs at any scale; a cluster would add its own sizing.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``master`` is left to ``spark-submit`` when None; pass ``"local[*]"`` on one machine.
    The width of shuffles is left to the submitted configuration unless given. ``conf`` entries (for example from :func:`scale_conf`) override the defaults.
    """
    builder = SparkSession.builder.appName("corbel")
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scale_conf(input_bytes: int, total_cores: int, partition_bytes: int = 256 * 1024**2) -> dict[str, str]:
    """Settings sized for a cluster reading ``input_bytes`` with ``total_cores`` task slots.

    Shuffles start wide enough that each partition holds about ``partition_bytes`` of the
    input (and at least two waves of tasks), scans split files at the same size, and AQE
    coalesces small partitions back toward that size and splits any partition more than
    five times the median (a hot key). For 100 TB on 8,000 cores this gives about 400,000
    shuffle partitions of 256 MB.
    """
    shuffle = max(2 * total_cores, -(-input_bytes // partition_bytes))
    size = str(partition_bytes)
    return {
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for job state.

    ``spark.checkpoint.dir`` when the session names one; otherwise the folder already given
    to ``SparkContext.setCheckpointDir``; otherwise, in local mode, ``<warehouse>/_checkpoints``.
    A cluster without a named folder is an error, as its machines may not share the warehouse. The
    SparkContext's checkpoint directory is set to it when it has none, so
    ``DataFrame.checkpoint()`` writes there too.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if current.isDefined():
            return current.get().rstrip("/")
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if not current.isDefined():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the cluster's file system (any scheme)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


__all__ = [
    "RECOMMENDED_CONF",
    "build_session",
    "scale_conf",
    "checkpoint_root",
    "fresh_path",
    "path_exists",
]
