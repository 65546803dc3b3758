"""Accuracy metrics for stored forecasts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazeline.functions.aqi import aqi_category
from hazeline.functions.errors import (
    forecast_errors,
    is_scorable,
    pooled_mae,
    pooled_rmse,
)
from hazeline.functions.numbers import approx_quantiles
from hazeline.plans.ingest.readings import build_station_series
from hazeline.plans.serving.predictions import read_predictions, with_errors
from hazeline.plans.training.versions import (
    MODEL_KEY,
    MODEL_VERSIONS,
    SERVED_MODEL,
    model_versions,
)
from hazeline.schemas import POLLUTANTS
from hazeline.sources.inputs import read_input
from hazeline.sources.store import Store

ERROR_BAND_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

_VERSION_KEY = ["station_id", "model_version"]


def compute_accuracy_per_version(
    predictions: DataFrame, *extra_aggs: Column
) -> DataFrame:
    errors = [F.when(is_scorable(), error) for error in forecast_errors()]
    scorable_count = F.count_if(is_scorable())
    return predictions.groupBy(*_VERSION_KEY).agg(
        scorable_count.alias("used_rows"),
        (F.count("*") - scorable_count).alias("skipped_rows"),
        pooled_rmse(errors).alias("rmse"),
        pooled_mae(errors).alias("mae"),
        *extra_aggs,
    )


def compute_skill_vs_persistence(predictions: DataFrame) -> DataFrame:
    """Compute each station's RMSE skill score against a persistence baseline that repeats the previous actual."""
    actual_cols = [f"{name}_actual" for name in POLLUTANTS]
    with_previous = build_station_series(
        predictions.where(is_scorable())
    ).nearest_at_other_time("previous", F.struct(*actual_cols))
    by_station = with_previous.rows.dropna(subset="previous").groupBy("station_id")
    metrics = by_station.agg(
        F.count("*").alias("used_rows"),
        pooled_rmse(forecast_errors()).alias("model_rmse"),
        pooled_rmse(
            [F.col(f"previous.{name}") - F.col(name) for name in actual_cols]
        ).alias("baseline_rmse"),
    )
    return metrics.withColumn("skill", 1 - F.try_divide("model_rmse", "baseline_rmse"))


def build_category_confusion_matrix(predictions: DataFrame) -> DataFrame:
    aqi_df = with_errors(predictions).dropna(subset=["aqi_predicted", "aqi_actual"])
    by_category_pair = aqi_df.groupBy(
        aqi_category("aqi_actual").alias("actual_category"),
        F.col("aqi_category").alias("predicted_category"),
    )
    counts = by_category_pair.agg(
        F.count("*").alias("forecasts"),
        F.count_distinct("station_id").alias("stations"),
    )
    actual_category_total = F.sum("forecasts").over(
        Window.partitionBy("actual_category")
    )
    return counts.withColumn(
        "share_of_actual", F.col("forecasts") / actual_category_total
    )


def compare_live_with_holdout(
    predictions: DataFrame, runs: DataFrame, registered: DataFrame | None = None
) -> DataFrame:
    """Compare live and holdout RMSE. Versions in ``registered`` take precedence over those derived from ``runs``."""
    versions = model_versions(runs)
    if registered is not None:
        versions = registered.unionByName(
            versions.join(registered, [*MODEL_KEY, "model_version"], "left_anti")
        )
    live = compute_accuracy_per_version(
        predictions.where(is_scorable()).dropna(subset="model_version")
    )
    holdout = versions.where(F.col("model_name") == SERVED_MODEL).select(
        "station_id",
        F.col("model_version").cast("string"),
        "run_id",
        F.col("rmse").alias("holdout_rmse"),
    )
    joined = live.select(
        *_VERSION_KEY, "used_rows", F.col("rmse").alias("live_rmse")
    ).join(holdout, _VERSION_KEY, "left")
    return joined.withColumn("error_ratio", F.try_divide("live_rmse", "holdout_rmse"))


def compute_error_bands(predictions: DataFrame) -> DataFrame:
    categorized = with_errors(predictions.where(is_scorable())).dropna(
        subset="aqi_category"
    )
    residuals = [
        (F.col(f"{name}_actual") - F.col(f"{name}_predicted")).alias(name)
        for name in POLLUTANTS
    ]
    grouped = categorized.unpivot(
        "aqi_category", residuals, "target", "residual"
    ).groupBy("target", "aqi_category")
    return grouped.agg(
        F.count("*").alias("forecasts"),
        *approx_quantiles("residual", ERROR_BAND_QUANTILES),
    )


def forecast_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the live RMSE and MAE per station and model version."""
    return compute_accuracy_per_version(read_predictions(spark, data_dir, out_dir))


def forecast_skill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each station's forecasts against a persistence (no-change) baseline."""
    return compute_skill_vs_persistence(read_predictions(spark, data_dir, out_dir))


def forecast_category_confusion(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the confusion matrix of predicted and actual AQI categories."""
    return build_category_confusion_matrix(read_predictions(spark, data_dir, out_dir))


def live_vs_holdout_error(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare each model version's live RMSE with the holdout RMSE used to promote it."""
    registered = Store(spark, out_dir)[MODEL_VERSIONS].read() if out_dir else None
    predictions = read_predictions(spark, data_dir, out_dir)
    runs = read_input(spark, data_dir, "model_runs")
    return compare_live_with_holdout(predictions, runs, registered)


def approx_error_bands(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the central 90% interval of forecast residuals per pollutant and predicted AQI category."""
    return compute_error_bands(read_predictions(spark, data_dir, out_dir))
