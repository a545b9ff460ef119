"""Session settings the jobs are written for, and shared-folder helpers."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: AQE on (coalescing and skew splits at run time),
# UTC session clock, Arrow transfer for the few Python steps, no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 8 << 20


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "marketframe",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and stored tables.

    It is the session's ``spark.checkpoint.dir`` (or the checkpoint folder set on
    the SparkContext). The library never invents a machine-local folder: when
    neither is set it refuses to run stateful work.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; stateful jobs need a shared folder")
    if path.startswith("file:"):
        path = path[len("file:"):]
    return path.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder, unique to this run and purpose."""
    return os.path.join(shared_dir(spark), "marketframe", f"{purpose}-{uuid.uuid4().hex[:12]}")


def ensure_small_batches(spark: SparkSession) -> None:
    """Hand Python workers landed files in batches of ``BATCH_BYTES``, unless the session sets a size of its own.

    A worker holds up to two batches, so with Spark's 64 MB they would take most of its memory.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def ensure_importable(spark: SparkSession) -> None:
    """Let Python workers import this package.

    Functions shipped to ``mapInArrow`` refer to this package by name. When the
    package is installed on the executors this changes nothing; otherwise the
    folder holding it is added to the workers' ``PYTHONPATH``.
    """
    sc = spark.sparkContext
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    current = sc.environment.get("PYTHONPATH", "")
    if root not in current.split(os.pathsep):
        sc.environment["PYTHONPATH"] = os.pathsep.join([p for p in (root, current) if p])
