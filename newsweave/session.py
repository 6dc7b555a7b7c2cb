"""Session helpers: partition sizing, shared work folders and lineage cuts."""

from __future__ import annotations

import os
import sys
import tempfile
import uuid

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "newsweave", master: str | None = None) -> SparkSession:
    """Create or reuse a session with settings suited to text jobs.

    Adaptive execution stays on so that shuffle partitions are coalesced and skewed
    joins are split at run time; the session time zone is UTC because record times are.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    return spark


def work_partitions(spark: SparkSession) -> int:
    """Number of partitions for CPU-heavy text work: at least twice the cores."""
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    cores = spark.sparkContext.defaultParallelism
    return max(2 * cores, min(shuffle, 4 * cores))


def spread(df: DataFrame, key: str | None = None) -> DataFrame:
    """Hash-spread a narrow input so that text work uses every core.

    Small parquet files hold one row group and are read by one task. Large inputs
    already arrive in many splits and are left as they are, so no extra shuffle is
    paid at scale. Spreading by the row key also co-locates later per-row groupings.
    """
    spark = df.sparkSession
    target = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    n = work_partitions(spark)
    return df.repartition(n, key) if key else df.repartition(n)


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for lineage cuts and job outputs, read from the session.

    On a cluster this is the folder named by ``spark.checkpoint.dir``. A local session
    without one gets a fresh temporary folder; a cluster session without one is an error,
    since a machine-local folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="newsweave-ckpt-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")


def job_folder(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of a job, under the shared root."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    path = os.path.join(root, f"{job}-{uuid.uuid4().hex[:12]}")
    return path


def file_system(spark: SparkSession, path: str):
    """The file system of a path (local, HDFS or object store) and the path on it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def send_with_jobs(module: str) -> None:
    """Send a module's functions to Python workers with each job that uses them, so that the
    workers don't need this package on their path."""
    cloudpickle.register_pickle_by_value(sys.modules[module])
