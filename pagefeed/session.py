"""Session settings and shared storage locations used by the jobs.

Every job works on UTC instants and truncates them to UTC hours, so the session time zone is
pinned to UTC before any timestamp expression is built.  Jobs that write intermediate tables
(report stores, keyed-table logs, streaming checkpoints) put them under the shared folder named
by ``spark.checkpoint.dir`` so that any executor, and a restarted driver, can reach them.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, as hour buckets and labels are UTC hours, and accept JSON objects that
    repeat a name, as most JSON readers do."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session.

    A local-mode session without the setting (a developer laptop, a unit test) gets a fresh
    folder of its own; a cluster session without it is a configuration error, because a
    machine-local folder is not visible to the other executors.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    context_dir = spark.sparkContext.getCheckpointDir()
    if configured and not context_dir:
        spark.sparkContext.setCheckpointDir(configured)
    configured = configured or context_dir
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_DIR_KEY} must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="pagefeed-")
    spark.conf.set(CHECKPOINT_DIR_KEY, local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the cluster's file system client."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly in a folder; none when it does not exist."""
    if not path_exists(spark, path):
        return []
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(folder)]


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, for plans that read it often or change its sources."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def name_as_json(spark: SparkSession, folder: str) -> None:
    """Give the text files that Spark has written, one in each partition folder of ``folder``, the name ``document.json``."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/part-*")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for status in fs.globStatus(pattern):
        path = status.getPath()
        fs.rename(path, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path.getParent(), "document.json"))


def broadcast_if_bounded(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it holds at most ``max_rows`` rows.

    Beyond the bound the frame is returned as is and the join shuffles both sides (adaptive
    execution may still pick a broadcast once it has measured the real size).
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df

