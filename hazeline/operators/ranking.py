"""Top-N selection per key. Rows are pruned map-side first, so hot keys stay cheap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows of each key, with a 1-based row number in ``rank_col``.

    Spark plans this as a ``WindowGroupLimit`` on both sides of the shuffle when ``n`` is at most
    ``spark.sql.optimizer.windowGroupLimitThreshold``. For larger values, a partial top-N is first computed per key
    and input partition.
    """

    def take_top_n(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        ranked = candidates.withColumn(
            rank_col,
            F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by)),
        )
        return ranked.where(F.col(rank_col) <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_n(
            df.withColumn("_part", F.spark_partition_id()), *keys, "_part"
        ).drop("_part")
    return take_top_n(df, *keys)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def deduplicate_keep_first(
    df: DataFrame, keys: Sequence[str], order_col: str, *extra_aggs: Column
) -> DataFrame:
    """Keep each key's row with the lowest ``order_col``, preserving nulls, and add ``extra_aggs`` over all its rows."""
    first_values = [
        F.min_by(name, order_col).alias(name)
        for name in df.columns
        if name not in (*keys, order_col)
    ]
    return df.groupBy(*keys).agg(
        F.min(order_col).alias(order_col), *first_values, *extra_aggs
    )


def with_ids_above(
    df: DataFrame, keys: Sequence[str], offset: int, id_col: str = "id"
) -> DataFrame:
    """Assign unique ids greater than ``offset`` to rows with distinct ``keys``. Ids are stable across task retries.

    Rows are hashed into buckets and the per-bucket row numbers are interleaved, which leaves few gaps and avoids a
    global sort.
    """
    num_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_index = (
        F.row_number().over(Window.partitionBy("_lane").orderBy(*keys)).cast("bigint")
        - 1
    )
    bucketed = df.withColumn("_lane", F.pmod(F.xxhash64(*keys), F.lit(num_buckets)))
    return bucketed.withColumn(
        id_col, row_index * num_buckets + F.col("_lane") + (offset + 1)
    ).drop("_lane")
