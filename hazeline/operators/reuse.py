"""Caching, checkpointing and materialisation helpers for reusing results. All of them tolerate executor loss."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from hazeline.sources.folders import create_scratch_dir, ensure_checkpoint_dir


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Does nothing if the DataFrame is already cached."""
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage and truncate the lineage."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_parquet(
    rows: DataFrame, scratch_dir: str | None = None, partition_by: str | None = None
) -> DataFrame:
    """Like :func:`checkpointed`, but writes Parquet, which enables column pruning and accurate size statistics."""
    path = f"{scratch_dir or create_scratch_dir(rows.sparkSession)}/rows"
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, wait for all of them and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
