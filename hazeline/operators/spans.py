"""Sessionise events into spans of activity. Merging is exact, so late events can be merged into stored spans."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.times import date_of, time_bucket_of_day
from hazeline.operators.series import MAX, OrderedSeries

SpanAggregations = Mapping[str, Callable[[str], Column]]


def preaggregate_spans(
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    aggregations: SpanAggregations,
) -> DataFrame:
    """Aggregate events into one span per key and time bucket. A bucket is too short to contain a pause over ``gap``.

    ``aggregations`` maps columns to aggregates that can be reapplied to their own results, such as sum and max.
    """
    if gap <= timedelta(0):
        raise ValueError("The gap must be positive.")
    bucket_cols = [
        date_of(time_col).alias("_date"),
        time_bucket_of_day(time_col, gap).alias("_slot"),
    ]
    return (
        events_df.groupBy(*keys, *bucket_cols)
        .agg(*_span_aggregates(time_col, time_col, aggregations))
        .drop("_date", "_slot")
    )


def merge_spans(
    spans_df: DataFrame,
    keys: Sequence[str],
    gap: timedelta,
    aggregations: SpanAggregations,
) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``gap`` apart."""
    start = F.col("started_at")
    max_previous_end = F.col("_reach")
    series = (
        OrderedSeries.of(spans_df, keys, ["started_at", "ended_at"])
        .running(MAX, {"_reach": F.col("ended_at")}, inclusive=False)
        .running(
            MAX,
            {
                "_opened_at": F.when(
                    max_previous_end.isNull() | (start > max_previous_end + gap), start
                )
            },
        )
    )
    agg_exprs = _span_aggregates("started_at", "ended_at", aggregations)
    return series.rows.groupBy(*keys, "_opened_at").agg(*agg_exprs).drop("_opened_at")


def _span_aggregates(
    start_col: str, end_col: str, aggregations: SpanAggregations
) -> list[Column]:
    bounds = [F.min(start_col).alias("started_at"), F.max(end_col).alias("ended_at")]
    return bounds + [
        aggregate(name).alias(name) for name, aggregate in aggregations.items()
    ]
