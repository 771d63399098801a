"""Spark session settings and the shared state folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_STATE_ROOT: str | None = None


def build_session(app_name: str = "moodflow", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs assume.

    Times are UTC, adaptive execution re-plans joins and splits skewed
    partitions at run time, and the web UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               # Parse each JSON value once and share the struct between its fields
               # (per-field pruning would parse the same text once per field).
               .config("spark.sql.optimizer.enableJsonExpressionOptimization", "false")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def state_root(spark: SparkSession) -> str:
    """Folder for durable job state: stream checkpoints, stores and queues.

    The cluster names a shared folder in ``spark.checkpoint.dir``; that is
    used when set.  Only a local-mode session without the setting gets a
    fresh folder of its own, so single-machine runs work out of the box.
    """
    global _LOCAL_STATE_ROOT
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    if _LOCAL_STATE_ROOT is None:
        _LOCAL_STATE_ROOT = tempfile.mkdtemp(prefix="moodflow-state-")
        spark.sparkContext.setCheckpointDir(_LOCAL_STATE_ROOT)
    return _LOCAL_STATE_ROOT


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the state root for one run of ``job``."""
    return f"{state_root(spark)}/moodflow/{job}-{uuid.uuid4().hex[:12]}"


def folders(spark: SparkSession, path: str, finished: bool = False) -> list[str]:
    """Names of the folders under ``path``; with ``finished``, of those that Spark has written completely."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(root):
        return []
    found = [status.getPath() for status in files.listStatus(root) if status.isDirectory()]
    return [f.getName() for f in found if not finished or files.exists(jvm.org.apache.hadoop.fs.Path(f, "_SUCCESS"))]
