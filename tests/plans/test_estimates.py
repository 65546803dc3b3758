"""Compare approximate, sketch-based aggregates with exact results."""

import math
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from hazeline.functions.errors import FORECAST_VALUES
from hazeline.functions.times import timestamp_literal
from hazeline.plans.monitoring.delivery import (
    approx_reporting_stations,
    estimate_network_activity,
)
from hazeline.plans.serving.accuracy import approx_error_bands
from hazeline.plans.serving.predictions import prediction_errors
from hazeline.plans.summaries.profiles import approx_measure_percentiles
from hazeline.schemas import MEASURES, POLLUTANTS
from tests.rows import at, collect_sorted, stored_rows


@pytest.fixture(params=["medium_dir", "odd_dir"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def is_finite_number(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def assert_close_in_rank(
    estimated_rows: list, groups: dict[tuple, list[float]], quantiles: list[float]
) -> None:
    """Assert that rows of (two key columns, count, estimates) have exact counts and at most 0.5% rank error."""
    assert sorted(map(str, groups)) == sorted(str(row[:2]) for row in estimated_rows)
    for row in estimated_rows:
        values = sorted(groups[row[:2]])
        assert row[2] == len(values)
        for estimate, quantile in zip(row[3:], quantiles, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * len(values)), 1)
            max_rank = min(math.ceil((quantile + 0.005) * len(values)), len(values))
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_measure_percentiles(spark, tables):
    groups = defaultdict(list)
    for row in stored_rows(tables, "processed_readings"):
        for measure in filter(lambda name: is_finite_number(row[name]), MEASURES):
            for station_id in (row["station_id"], None):
                groups[station_id, measure].append(row[measure])
    assert_close_in_rank(
        approx_measure_percentiles(spark, tables).collect(), groups, [0.5, 0.9, 0.98]
    )


def test_error_bands(spark, tables):
    categories = dict(
        collect_sorted(prediction_errors(spark, tables), "id", "aqi_category")
    )
    groups = defaultdict(list)
    for row in stored_rows(tables, "predictions"):
        if categories[row["id"]] and all(
            is_finite_number(row[name]) for name in FORECAST_VALUES
        ):
            for target in POLLUTANTS:
                groups[target, categories[row["id"]]].append(
                    row[f"{target}_actual"] - row[f"{target}_predicted"]
                )
    assert_close_in_rank(
        approx_error_bands(spark, tables).collect(), groups, [0.05, 0.5, 0.95]
    )


def test_small_distinct_counts_are_exact(spark, tables):
    readings_by_day = defaultdict(list)
    for row in stored_rows(tables, "raw_readings"):
        if row["measured_at"] and is_finite_number(row["value"]):
            readings_by_day[row["measured_at"].date()].append(
                (row["station_id"], row["measured_at"])
            )

    def count_stations(end_date, window_days: int) -> int:
        return len(
            {
                station_id
                for offset in range(window_days)
                for station_id, _ in readings_by_day.get(
                    end_date - timedelta(days=offset), []
                )
            }
        )

    expected = [
        (day, len(rows), count_stations(day, 1), len(set(rows)), count_stations(day, 7))
        for day, rows in readings_by_day.items()
    ]
    assert sorted(
        map(tuple, approx_reporting_stations(spark, tables).collect())
    ) == sorted(expected)


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates_and_order(
    spark,
):
    unique_df = spark.range(100_000, numPartitions=1).select(
        F.col("id").alias("station_id"),
        timestamp_literal(at(0)).alias("measured_at"),
        F.lit(1.0).alias("value"),
    )
    duplicated_df = unique_df.union(unique_df).repartition(5, "station_id")
    unique_result, duplicated_result = (
        estimate_network_activity(df).first() for df in (unique_df, duplicated_df)
    )
    assert (
        unique_result[2:]
        == duplicated_result[2:]
        == pytest.approx((100_000,) * 3, rel=0.05)
    )
