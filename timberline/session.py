"""Spark session and working-folder helpers."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    master: str | None = None,
    app: str = "timberline",
    shuffle_partitions: int | None = None,
    driver_memory: str | None = None,
    checkpoint_dir: str | None = None,
    min_partition_size: str | None = None,
) -> SparkSession:
    """A session with the settings these jobs rely on.

    Adaptive execution re-plans joins and partition counts from runtime sizes
    (a broadcast happens only when the measured side is below the threshold),
    and skew-join splitting guards the hot forest classes and counties.
    Checkpoint files of tables no longer referenced are removed by Spark.
    ``min_partition_size`` bounds how far adaptive execution merges small
    shuffle partitions; lower it for small inputs whose per-row work
    (projection, band maps) is CPU-heavy, so that work still spreads over
    all cores.
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    b = (
        b.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if driver_memory:
        b = b.config("spark.driver.memory", driver_memory)
    if checkpoint_dir:
        b = b.config(CHECKPOINT_CONF, checkpoint_dir)
    if min_partition_size:
        b = b.config("spark.sql.adaptive.coalescePartitions.minPartitionSize", min_partition_size)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    This is ``spark.checkpoint.dir`` of the session (or the folder set with
    ``SparkContext.setCheckpointDir``).  When neither is set and the session
    runs in local mode, a fresh private folder is created and registered as
    the checkpoint folder; on a cluster an unset value is an error, because a
    machine-local folder is not visible to every executor.
    """
    root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="timberline-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def dataset_key(root: str) -> str:
    """A short stable folder name for one input dataset.

    Outputs of jobs (and the manifest of resumable runs) live under it, so two
    datasets processed with the same work folder never see each other's
    committed batches or tables.
    """
    norm = root.rstrip("/")
    tail = norm.rsplit("/", 1)[-1] or "root"
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:12]
    safe = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in tail)
    return f"{safe}-{digest}"
