"""Spark session helpers and the shared work folder.

Jobs that write tables (typed copies, appended history, stream checkpoints,
saved models) put them under the folder the cluster names in
``spark.checkpoint.dir``. On a cluster that setting must point at shared
storage; only a local-mode session without the setting gets a fresh
temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "matchlab", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings these jobs assume: UTC, AQE, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Read from ``spark.checkpoint.dir``. When it is unset and the session runs
    in local mode, a fresh temporary folder is created and registered as the
    checkpoint folder; on a cluster an unset value is an error, because a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getConf().get(_CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not current:
        try:
            current = spark.conf.get(_CHECKPOINT_KEY)
        except Exception:
            current = None
    if current:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage for this cluster")
    local = tempfile.mkdtemp(prefix="matchlab-")
    sc.setCheckpointDir(local)
    spark.conf.set(_CHECKPOINT_KEY, local)
    return local


#: Folders handed out within each open :func:`run_scope`, the innermost last.
_scopes: list[list[str]] = []


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder under the work folder that no earlier run has used."""
    folder = os.path.join(work_dir(spark), job, uuid.uuid4().hex)
    if _scopes:
        _scopes[-1].append(folder)
    return folder


@contextmanager
def run_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables of a job at the end of the block.

    These are the folders that :func:`new_run_dir` gave out within the block.
    Whatever the job returns must be written elsewhere before the block ends.
    """
    _scopes.append([])
    try:
        yield
    finally:
        for folder in _scopes.pop():
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def table_path(base_dir: str, name: str) -> str:
    """Path of a one-file Parquet table ``name`` inside ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"
