"""Spark session helpers and the shared working folder.

Jobs that must materialise intermediate results (checkpoints, stream state,
staging tables) do so under the folder named by ``spark.checkpoint.dir``.
On a cluster that setting must point at shared storage; this module never
invents a machine-local folder there.  Only a local-mode session without
the setting (tests, a laptop) gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "payscope", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library relies on.

    The session time zone is UTC because every stored instant is UTC and
    calendar buckets (dates, minutes) are UTC buckets.  AQE stays on so that
    shuffle partition counts and skewed joins are re-planned at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and staging tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and
    the session runs in local mode, a new temporary folder is created and
    registered as the checkpoint folder; on a cluster an unset value is an
    error, since a machine-local folder would not survive executor loss.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a shared folder before running this job")
    folder = tempfile.mkdtemp(prefix="payscope-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under :func:`work_root` for one job run."""
    path = f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    fs, folder = file_system(spark, path)
    fs.mkdirs(folder)
    return path


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that Spark uses for ``path``, and the path as that system names it.

    A path without a scheme lies on the default file system, which on a
    cluster is not the driver's disk.
    """
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def materialized(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and return a reader of it."""
    path = f"{new_run_dir(df.sparkSession, label)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    root = work_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root}/rdd-checkpoints")
    return root
