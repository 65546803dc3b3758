"""Feature importances of the tree-based forecast models."""

from collections.abc import Iterator, Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazeline.functions.features import FEATURES, lagged_measures
from hazeline.operators.reuse import materialize_parquet
from hazeline.plans.training.models import (
    BOOSTED,
    DEFAULT_TREE_SETTINGS,
    FOREST,
    NUM_PARTITIONS,
    TreeSettings,
    fit_models,
    get_network_model_paths,
)
from hazeline.plans.training.samples import (
    NEXT_STEP,
    TRAIN,
    target_names,
    training_samples,
)
from hazeline.sources.inputs import create_local_dataframe
from hazeline.sources.store import Store

ENSEMBLES = (FOREST, BOOSTED)

_IMPORTANCE_SCHEMA = "algorithm string, target string, feature string, measure string, lag int, importance double"


def explain_ensembles(
    spark: SparkSession, models: Mapping[str, PipelineModel]
) -> DataFrame:
    """Return each feature's importance (its share of the total impurity reduction) per ensemble and target.

    ``place`` is the feature's rank within its model. ``measure_importance`` and ``lag_importance`` sum the
    importances of all features with the same measure or lag.
    """
    rows = [
        row
        for algorithm, model in models.items()
        for row in _iter_importance_rows(algorithm, model)
    ]
    model_key = ("algorithm", "target")
    return create_local_dataframe(spark, rows, _IMPORTANCE_SCHEMA).withColumns(
        {
            "place": F.row_number().over(
                Window.partitionBy(*model_key).orderBy(F.desc("importance"), "feature")
            ),
            "measure_importance": F.sum("importance").over(
                Window.partitionBy(*model_key, "measure")
            ),
            "lag_importance": F.sum("importance").over(
                Window.partitionBy(*model_key, "lag")
            ),
        }
    )


def compute_feature_importances(
    samples: DataFrame, tree_settings: TreeSettings = DEFAULT_TREE_SETTINGS
) -> DataFrame:
    """Fit both ensembles on next-step samples and return their feature importances.

    Nothing is scored, so only the training split is materialized.
    """
    models = fit_models(
        ENSEMBLES,
        materialize_parquet(samples.where(F.col("split") == TRAIN)),
        target_names(NEXT_STEP),
        tree_settings,
    )
    return explain_ensembles(samples.sparkSession, models)


def forecast_feature_importance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    partitions: int = NUM_PARTITIONS,
) -> DataFrame:
    """Rank measures and lags by importance in the network-wide random forest and gradient-boosted trees.

    Uses the models saved in ``out_dir`` if both exist, and fits new ones otherwise.
    """
    model_paths = get_network_model_paths(Store(spark, out_dir))
    if model_paths.keys() >= set(ENSEMBLES):
        return explain_ensembles(
            spark,
            {
                algorithm: PipelineModel.load(model_paths[algorithm])
                for algorithm in ENSEMBLES
            },
        )
    return compute_feature_importances(
        training_samples(spark, data_dir, out_dir), TreeSettings(partitions=partitions)
    )


def _iter_importance_rows(algorithm: str, model: PipelineModel) -> Iterator[tuple]:
    for target, ensemble in zip(NEXT_STEP, model.stages[1:]):
        for feature, (measure, lag), importance in zip(
            FEATURES, lagged_measures(), ensemble.featureImportances.toArray()
        ):
            yield algorithm, target.measure, feature, measure, lag, float(importance)
