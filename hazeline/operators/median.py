"""Distributed exact median. Unlike Spark's built-in ``median``, it never collects a group's values in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.operators.series import OrderedSeries


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the median of each key's non-null values, averaging the middle two when the count is even."""
    histogram = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_times"))
    )
    return histogram_median(histogram, keys, value_col, "_times", output_col)


def histogram_median(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    output_col: str,
) -> DataFrame:
    """Like :func:`exact_median`, but takes one row per key and value, with its frequency in ``count_col``."""
    cumulative = (
        OrderedSeries.of(histogram, keys, [value_col])
        .numbered("_through", "_all", weight=F.col(count_col))
        .rows
    )
    running_count = F.col("_through")
    half_total = F.col("_all") / 2
    middle_rows = cumulative.where(
        (running_count >= half_total) & (running_count - F.col(count_col) <= half_total)
    )
    return middle_rows.groupBy(*keys).agg(
        _midpoint(F.min(value_col), F.max(value_col)).alias(output_col)
    )


def _midpoint(low: Column, high: Column) -> Column:
    return low / 2 + high / 2
