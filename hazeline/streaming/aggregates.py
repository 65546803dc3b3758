"""Streaming aggregations. They use map-side partial aggregation and keep only a few state values per output row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.columns import translate
from hazeline.functions.errors import (
    forecast_errors,
    is_scorable,
    pooled_mae,
    pooled_rmse,
)
from hazeline.functions.measures import STORED_NAMES, alert_level_columns, severity
from hazeline.functions.numbers import is_finite
from hazeline.plans.monitoring.alerts import LevelsByMeasure, read_alert_levels
from hazeline.plans.summaries.daily import DAILY_METRICS, aggregate_daily_metrics
from hazeline.sources.inputs import stream_input
from hazeline.sources.store import Store, TableSpec
from hazeline.streaming.runner import start_upserts

ERROR_WINDOW = "6 hours"
ERROR_WINDOW_SLIDE = "1 hour"

CURRENT_CONDITIONS = TableSpec(
    "current_conditions",
    "station_id bigint, measure string, measured_at timestamp_ntz, value double, severity string",
    key=("station_id", "measure"),
    mutable=True,
)
WINDOWED_ERRORS = TableSpec(
    "windowed_forecast_errors",
    "station_id bigint, window_start timestamp_ntz, used_rows bigint, rmse double, mae double",
    key=("station_id", "window_start"),
    dated_by="window_start",
    mutable=True,
)


def get_latest_conditions(
    observations: DataFrame, levels: LevelsByMeasure
) -> DataFrame:
    """Return the latest value by event time for each station and measure, with its alert severity."""
    mapped_df = observations.withColumn(
        "measure", translate(F.col("parameter"), STORED_NAMES)
    )
    valid_df = mapped_df.where(is_finite("value")).dropna(
        subset=["measure", "measured_at"]
    )
    agg_df = valid_df.groupBy("station_id", "measure").agg(
        F.max(F.struct("measured_at", "id", "value")).alias("newest")
    )
    latest_df = agg_df.select(
        "station_id", "measure", "newest.measured_at", "newest.value"
    )
    return latest_df.withColumn(
        "severity",
        severity(F.col("value"), *alert_level_columns(F.col("measure"), levels)),
    )


def compute_sliding_window_errors(predictions: DataFrame) -> DataFrame:
    window = F.window("measured_at", ERROR_WINDOW, ERROR_WINDOW_SLIDE)
    errors = (
        predictions.where(is_scorable())
        .groupBy("station_id", window)
        .agg(
            F.count("*").alias("used_rows"),
            pooled_rmse(forecast_errors()).alias("rmse"),
            pooled_mae(forecast_errors()).alias("mae"),
        )
    )
    return errors.withColumn("window_start", F.col("window.start")).drop("window")


def stream_daily_aqi(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update daily metrics as observations arrive. A late observation updates the day it was measured on."""
    daily_metrics = aggregate_daily_metrics(
        stream_input(spark, data_dir, "raw_readings")
    )
    return _materialize_aggregates(
        daily_metrics, Store(spark, out_dir), DAILY_METRICS, every
    )


def stream_current_conditions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each station's latest values, classified using the alert levels loaded at job start."""
    latest_df = get_latest_conditions(
        stream_input(spark, data_dir, "raw_readings"),
        read_alert_levels(spark, data_dir),
    )
    return _materialize_aggregates(
        latest_df, Store(spark, out_dir), CURRENT_CONDITIONS, every
    )


def stream_forecast_error(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track each station's forecast error over six-hour sliding windows that start on the hour."""
    errors = compute_sliding_window_errors(stream_input(spark, data_dir, "predictions"))
    return _materialize_aggregates(
        errors, Store(spark, out_dir), WINDOWED_ERRORS, every
    )


def _materialize_aggregates(
    aggregates: DataFrame, store: Store, spec: TableSpec, every: str | None
) -> DataFrame:
    start_upserts(aggregates, store, spec, every).awaitTermination()
    return store[spec].read()
