"""Staging tables in shared storage, which truncate lineage and survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hazeline.sources.folders import create_scratch_dir, temporary_folder

Stage = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet and read them back. By default the files are kept until the application ends.

    Shuffle file cleanup is enabled for the write, so a multi-step job only needs enough disk for its largest step
    rather than for all steps combined.
    """
    spark = rows.sparkSession
    path = f"{folder or create_scratch_dir(spark)}/{uuid.uuid4().hex}"
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like :func:`stored` whose tables are deleted when the context exits."""
    with temporary_folder(spark) as folder:
        yield lambda rows: stored(rows, folder)
