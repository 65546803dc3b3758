"""Evaluation of all saved versions of a station's model on a common test set.

A version is promoted on the test error from its own training run, which may not reflect current performance.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.errors import pooled_mae, pooled_rmse
from hazeline.functions.features import linear_prediction_sql
from hazeline.operators.reuse import checkpointed, materialize_parquet
from hazeline.operators.skew import fanout_join, lookup_join
from hazeline.plans.serving.forecasts import (
    is_loadable,
    read_served_models,
    resolve_production,
)
from hazeline.plans.training.samples import TEST, training_samples
from hazeline.schemas import POLLUTANTS


def rescore_models(samples: DataFrame, models: DataFrame) -> DataFrame:
    """Evaluate each loadable model on its station's test samples, and flag the serving and best versions."""
    test_df = materialize_parquet(samples.where(F.col("split") == TEST))
    loadable_models = models.where(is_loadable())
    sample_counts = (
        test_df.groupBy("station_id")
        .count()
        .join(loadable_models.select("station_id"), "station_id")
    )
    pairs = fanout_join(
        test_df,
        loadable_models,
        "station_id",
        sample_counts.agg(F.sum("count")).first()[0] or 0,
    )
    errors = {
        f"{name}_error": F.expr(
            f"{linear_prediction_sql(f'{name}_coef')} - {name}_next1"
        )
        for name in POLLUTANTS
    }
    error_cols = list(map(F.col, errors))
    metrics = (
        F.count("*").alias("test_rows"),
        pooled_rmse(error_cols).alias("rmse"),
        pooled_mae(error_cols).alias("mae"),
    )
    scores = checkpointed(
        pairs.withColumns(errors)
        .groupBy("model_id", "station_id", "model_version")
        .agg(*metrics)
    )

    best_models = scores.groupBy("station_id").agg(
        F.min(F.struct("rmse", "model_version", "model_id")).alias("best")
    )
    best_and_serving = best_models.join(resolve_production(models), "station_id")
    return lookup_join(
        scores, best_and_serving, ["station_id"], spread_by="model_id"
    ).select(
        *scores.columns,
        F.col("model_version").eqNullSafe(F.col("serving_version")).alias("is_serving"),
        (F.col("model_id") == F.col("best.model_id")).alias("is_best"),
    )


def rescore_saved_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score all saved versions on their station's latest samples to find any that outperform the serving version."""
    return rescore_models(
        training_samples(spark, data_dir, out_dir),
        read_served_models(spark, data_dir, out_dir),
    )
