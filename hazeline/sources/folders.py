"""Checkpoint and scratch directories, and path listing on any Hadoop-compatible file system."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, setting it up for ``DataFrame.checkpoint`` if needed.

    On a cluster, configure it with ``spark.checkpoint.dir``. Only local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="hazeline-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a unique subdirectory of the checkpoint directory that is deleted when the application exits."""
    scratch_dir = f"{ensure_checkpoint_dir(spark)}/hazeline-{uuid.uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, scratch_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return scratch_dir


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a scratch directory and delete it after the block, so long-running streams do not accumulate files."""
    scratch_dir = create_scratch_dir(spark)
    file_system, path = _resolve_hadoop_path(spark, scratch_dir)
    try:
        yield scratch_dir
    finally:
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
