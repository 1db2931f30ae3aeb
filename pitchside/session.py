"""Spark session and shared-folder helpers."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "pitchside",
                  shuffle_partitions: int | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the library relies on.

    UTC session time zone (kickoff text is UTC), adaptive execution with
    partition coalescing and skew-join splitting, Arrow for pandas exchange,
    and no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if driver_memory:
        # Takes effect only when this call starts the JVM (local mode).
        builder = builder.config("spark.driver.memory", driver_memory)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``.  Only a local-mode session without
    that setting gets a fresh folder of its own (as in tests); on a cluster
    the setting is required, because a machine-local folder is not visible
    to other executors.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHARED:
        return _SHARED[key]
    path = sc.getConf().get(CHECKPOINT_KEY, None)
    if not path:
        path = spark.conf.get(CHECKPOINT_KEY, None)
    if not path:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} must name a shared folder when running on a cluster")
        path = tempfile.mkdtemp(prefix="pitchside-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    _SHARED[key] = path
    return path


_SHARED: dict[str, str] = {}


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def save_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder once and read it back.

    For a table that several parts of a job read: it is computed once, survives lost
    executors, and Spark knows its size when it plans joins.
    """
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per context).

    Grouped pandas functions are pickled by reference, so executors must be
    able to import ``pitchside``.  In local mode a zip of the package is
    added with ``addPyFile``; on a cluster the package must be installed on
    the executors (as any job dependency), and this does nothing.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    if not (sc.master or "").startswith("local"):
        # On a cluster the package is installed on the executors; nothing is
        # staged on the driver's local disk.
        _SHIPPED.add(sc.applicationId)
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="pitchside-pkg-"), "pitchside")
    archive = shutil.make_archive(target, "zip", root_dir=os.path.dirname(pkg_dir),
                                  base_dir="pitchside")
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
