"""Session settings and the shared work folder that jobs write snapshots and checkpoints to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time, adaptive execution with skew-join splitting,
# and ANSI mode left on (text boundaries use try_* functions).
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "chairside") -> SparkSession:
    """A session for running the jobs locally; on a cluster use the cluster's own session."""
    builder = SparkSession.builder.master(master).appName(app)
    for k, v in JOB_CONF.items():
        builder = builder.config(k, v)
    builder = (
        builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Pin the runtime settings the jobs depend on (session time zone, AQE)."""
    for k, v in JOB_CONF.items():
        spark.conf.set(k, v)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of the cluster (``spark.checkpoint.dir``) where jobs cut lineage and
    write snapshots.

    It is read from the session. Only a local-mode session without the setting gets a fresh
    folder of its own, so that tests and local runs work; a cluster session must name one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="chairside-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the shared folder for one run of one job."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def kept_folder(spark: SparkSession, name: str) -> str:
    """A folder under the shared folder that later sessions find again. Without the setting it lasts as long as the session's own."""
    return f"{(spark.conf.get('spark.checkpoint.dir', None) or shared_dir(spark)).rstrip('/')}/{name}"


def read_partitioned(spark: SparkSession, path: str):
    """Read a Parquet table partitioned into many folders."""
    return spark.read.parquet(path)


def _status(spark: SparkSession, path: str):
    """What the session's file systems say about a path (the default one if the path names none), or None."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.getFileStatus(hpath) if files.exists(hpath) else None


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists where Spark would read or write it."""
    return _status(spark, path) is not None


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path is a single file where Spark would read it."""
    status = _status(spark, path)
    return status is not None and status.isFile()


def matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the files and folders that match a path pattern."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(hpath)
    return [status.getPath().getName() for status in found or []]


def set_mark(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hpath, True).close()
