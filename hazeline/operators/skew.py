"""Data skew handling: hot key detection, partition sizing and salted joins."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.operators.reuse import checkpointed

# Session config keys and defaults: the row count up to which a key is never split, and the maximum broadcast size.
SPLIT_ROWS_SETTING = "spark.hazeline.minSplitRows"
DEFAULT_SPLIT_ROWS = 50_000
BROADCAST_BYTES_SETTING = "spark.hazeline.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
# Average rows per task for sorts whose partition count scales with the data.
SORT_ROWS_SETTING = "spark.hazeline.rowsPerSort"
DEFAULT_SORT_ROWS = 500_000

MAX_SPLITS = 100_000

_SPLITS_PER_PARTITION = 4
_MAX_TASKS_PER_INPUT_SPLIT = 8


class KeySizeStats(NamedTuple):
    """Row counts for the ``largest`` key, the target size of one split of a key (``share``), and the ``total``."""

    largest: int
    share: int
    total: int

    @property
    def skewed(self) -> bool:
        return self.largest > self.share


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a freshly scanned DataFrame if cores would otherwise be idle. Large inputs are left unchanged.

    Spark splits files by their size on disk, but compressed text is far more work to parse than its size suggests.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    input_splits = cores if df.isStreaming else df.rdd.getNumPartitions()
    return (
        df.repartition(min(cores, input_splits * _MAX_TASKS_PER_INPUT_SPLIT))
        if 0 < 2 * input_splits <= cores
        else df
    )


def sort_partition_count(spark: SparkSession, total_rows: int) -> int | None:
    """Return a partition count that keeps each task's sort small, no lower than the session's shuffle partitions.

    Return None if the input is small enough for adaptive query execution to coalesce it to one partition per core.
    """
    required_partitions = math.ceil(
        total_rows / int(spark.conf.get(SORT_ROWS_SETTING, str(DEFAULT_SORT_ROWS)))
    )
    if required_partitions <= min(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    ):
        return None
    return max(shuffle_partitions(spark), required_partitions)


def target_rows_per_split(
    spark: SparkSession, total_rows: int, partitions: int | None = None
) -> int:
    """Return the target row count for one split of a key: a quarter of an average partition, or the configured minimum.

    ``partitions`` defaults to the session's shuffle partitions. There are never more than ``MAX_SPLITS`` splits, so a
    table with one row per split is small enough to broadcast at any data volume.
    """
    num_splits = min(
        _SPLITS_PER_PARTITION * (partitions or shuffle_partitions(spark)), MAX_SPLITS
    )
    return max(
        int(spark.conf.get(SPLIT_ROWS_SETTING, str(DEFAULT_SPLIT_ROWS))),
        math.ceil(total_rows / num_splits),
    )


def compute_key_stats(df: DataFrame, keys: Sequence[str]) -> KeySizeStats:
    return _key_stats_from_counts(df.groupBy(*keys).count())


def find_hot_keys(df: DataFrame, keys: Sequence[str], rows_per_split: int) -> DataFrame:
    """Return the keys that exceed ``rows_per_split``, with their split count as ``_salts``, marked for broadcast."""
    return _hot_keys_from_counts(df.groupBy(*keys).count(), keys, rows_per_split)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: str = "id",
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key; ``how`` is ``inner``, ``left`` or ``left_semi``.

    Measure the lookup table and broadcast it if it is small enough. Otherwise fall back to :func:`salted_join`.
    """
    if _fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how, spread_by)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: str = "id",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table of any size with one row per key.

    Rows with hot keys are salted by the hash of ``spread_by``, and only those keys' lookup rows are replicated. Pass
    a precomputed ``count`` of rows per key as ``counts`` to avoid an extra scan of ``df``.
    """
    keys = list(keys)
    counts = df.groupBy(*keys).count() if counts is None else counts
    key_stats = _key_stats_from_counts(counts)
    if not key_stats.skewed:
        return df.join(lookup_df, keys, how)
    hot_keys_df = _hot_keys_from_counts(counts, keys, key_stats.share)
    salted_df = (
        df.join(hot_keys_df, keys, "left")
        .withColumn("_salt", _row_salt(spread_by))
        .drop("_salts")
    )
    replicated_df = (
        lookup_df.join(hot_keys_df, keys, "left")
        .withColumn("_salt", F.explode(_all_salts()))
        .drop("_salts")
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def fanout_join(
    left: DataFrame, right: DataFrame, key: str, output_rows: int
) -> DataFrame:
    """Run a many-to-many inner join of distinct rows, balancing tasks by output row count.

    For keys that produce more than one split of ``output_rows``, the larger side is salted and the smaller replicated.
    """
    rows_per_split = target_rows_per_split(left.sparkSession, output_rows)
    if output_rows <= rows_per_split:
        return left.join(right, key)
    counts_df = (
        left.groupBy(key)
        .count()
        .toDF(key, "left")
        .join(right.groupBy(key).count().toDF(key, "right"), key)
    )
    larger_side = (
        F.when(F.col("left") >= F.col("right"), "left")
        .otherwise("right")
        .alias("_larger")
    )
    salt_counts_df = counts_df.select(
        key,
        F.ceil(F.col("left") * F.col("right") / rows_per_split).alias("_salts"),
        larger_side,
    )
    hot_keys_df = F.broadcast(checkpointed(salt_counts_df.where(F.col("_salts") > 1)))

    def salt_and_repartition(df: DataFrame, side: str) -> DataFrame:
        salts = F.when(
            F.col("_larger") == side, F.array(_row_salt(*df.columns))
        ).otherwise(_all_salts())
        salted_df = df.join(hot_keys_df, key, "left").select(
            *df.columns, F.explode(salts).alias("_salt")
        )
        # Fix the partition count, or adaptive query execution would coalesce partitions that are small only before the join.
        return salted_df.repartition(shuffle_partitions(df.sparkSession), key, "_salt")

    return (
        salt_and_repartition(left, "left")
        .join(salt_and_repartition(right, "right"), [key, "_salt"])
        .drop("_salt")
    )


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _key_stats_from_counts(counts: DataFrame) -> KeySizeStats:
    total_rows, max_key_rows = counts.agg(F.sum("count"), F.max("count")).collect()[0]
    return KeySizeStats(
        max_key_rows or 0,
        target_rows_per_split(counts.sparkSession, total_rows or 0),
        total_rows or 0,
    )


def _hot_keys_from_counts(
    counts: DataFrame, keys: Sequence[str], rows_per_split: int
) -> DataFrame:
    hot_keys_df = counts.where(F.col("count") > rows_per_split).select(
        *keys, F.ceil(F.col("count") / rows_per_split).alias("_salts")
    )
    return F.broadcast(checkpointed(hot_keys_df))


def _row_salt(*columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.coalesce("_salts", F.lit(1)))


def _all_salts() -> Column:
    return F.sequence(F.lit(0), F.coalesce("_salts", F.lit(1)) - 1)


def _fits_broadcast(lookup_df: DataFrame) -> bool:
    max_bytes = int(
        lookup_df.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
    )
    estimated_bytes = lookup_df.agg(
        F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).collect()[0][0]
    return (estimated_bytes or 0) <= max_bytes
