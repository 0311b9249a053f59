"""Session helpers: a tuned local session for tests and tools, and the shared work folder.

Jobs that write tables (quarantine, features, models, checkpoints) put them under the
folder the cluster names in ``spark.checkpoint.dir``. On a cluster that setting must be a
shared file system; only a local session may fall back to a fresh private folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_SHARED_DIR_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[8]", app: str = "marketframe",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings this library is tuned for."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Read from ``spark.checkpoint.dir``. When it is unset and the session runs locally, a
    fresh private folder is created and registered; on a cluster an unset value is an error,
    since a machine-local folder would not survive the loss of an executor.
    """
    value = spark.conf.get(_SHARED_DIR_KEY, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if value:
        return value.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    # The setting can't change in a running session, but Spark keeps the context's own folder.
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marketframe-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def complete_address(spark: SparkSession, path: str) -> str:
    """A path with the scheme and host of its file system, as other programs need it.

    A path without them belongs to the cluster's default file system, not to the local disk.
    """
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    where = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(where)
    return re.sub("^file:/+", "file:///", where.toString())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the file system that the path names."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder, for one run of one job."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    What is built on the result starts from the files, also after executors are lost.
    """
    path = fresh_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: point it at the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/checkpoints")
