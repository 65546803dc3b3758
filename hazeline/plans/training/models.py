"""Linear, random forest and gradient-boosted forecast models.

Each is an MLlib pipeline that adds a ``<target>_predicted`` column per target.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.columns import optimization_barrier
from hazeline.functions.features import FEATURES
from hazeline.operators.ensembles import fit_boosted, fit_forest
from hazeline.operators.least_squares import Factor, factorise
from hazeline.operators.reuse import run_concurrently, materialize_parquet
from hazeline.operators.trees import Binned, binned
from hazeline.plans.training.samples import (
    NEXT_STEP,
    TEST,
    TRAIN,
    target_names,
    training_samples,
)
from hazeline.sources.inputs import create_local_dataframe
from hazeline.sources.store import Store, TableSpec

LINEAR, FOREST, BOOSTED = ALGORITHMS = ("linear", "forest", "boosted")
NUM_PARTITIONS = 8

NETWORK_MODELS = TableSpec(
    "network_models",
    "algorithm string, model_path string",
    key=("algorithm",),
    stamp="saved_at",
    mutable=True,
)

_FEATURE_VECTOR_COLUMN = "feature_vector"


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters of both ensembles. Split candidates are the edges of a feature's quantile ``bins``.

    ``partitions`` (the minimum number of tasks per pass over a large dataset) and ``forest_memory_mb`` do not
    affect the fitted trees.
    """

    trees: int = 100
    forest_depth: int = 6
    forest_memory_mb: int = 256
    boosting_rounds: int = 100
    boosting_depth: int = 3
    learning_rate: float = 0.1
    bins: int = 128
    partitions: int = NUM_PARTITIONS
    seed: int = 42


DEFAULT_TREE_SETTINGS = TreeSettings()


def prediction_column(target: str) -> str:
    return f"{target}_predicted"


def fit_models(
    algorithms: Sequence[str],
    samples: DataFrame,
    targets: Sequence[str],
    trees: TreeSettings = DEFAULT_TREE_SETTINGS,
    on_fitted: Callable[[str, PipelineModel], None] | None = None,
) -> dict[str, PipelineModel]:
    """Fit each algorithm on the training split. Return no models if that split is empty.

    Ensembles are trained concurrently, since a single fit leaves the cluster idle between passes. For the same
    reason, ``on_fitted`` is called with each model as soon as it is ready.
    """
    if unknown := set(algorithms) - set(ALGORITHMS):
        raise ValueError(
            f"Unknown algorithms {sorted(unknown)}; choose from {ALGORITHMS}."
        )
    spark = samples.sparkSession
    train = samples.where(F.col("split") == TRAIN)
    if train.isEmpty():
        return {}
    assembler = VectorAssembler(inputCols=FEATURES, outputCol=_FEATURE_VECTOR_COLUMN)
    tree_algorithms = set(algorithms) - {LINEAR}

    def fit(algorithm: str, binned_train: Binned | None) -> PipelineModel:
        if algorithm == LINEAR:
            model = _fit_linear(train, targets)
        else:
            fit_ensemble = _fit_forest if algorithm == FOREST else _fit_boosted
            model = PipelineModel(
                [assembler, *fit_ensemble(spark, binned_train, targets, trees)]
            )
        if on_fitted:
            on_fitted(algorithm, model)
        return model

    with (
        binned(train, FEATURES, targets, trees.bins, trees.partitions)
        if tree_algorithms
        else nullcontext()
    ) as binned_train:
        fit_tasks = [partial(fit, algorithm, binned_train) for algorithm in algorithms]
        return dict(zip(algorithms, run_concurrently(spark, *fit_tasks)))


def with_all_forecasts(
    samples: DataFrame, models: Mapping[str, PipelineModel], targets: Sequence[str]
) -> DataFrame:
    """Add a struct column per algorithm with its forecast of each target, so all models are scored in one pass."""
    forecasts = F.struct(
        *[F.col(prediction_column(target)).alias(target) for target in targets]
    )
    for algorithm, model in models.items():
        samples = model.transform(samples).select(
            *samples.columns, optimization_barrier(forecasts).alias(algorithm)
        )
    return samples


def save_model(model: PipelineModel, store: Store, *path_parts: str) -> str:
    """Save a model and return its path. Each save uses a unique directory, so no model is ever overwritten."""
    path = store.path("models", *path_parts, uuid.uuid4().hex)
    model.save(path)
    return path


def get_network_model_paths(store: Store) -> dict[str, str]:
    """Return the path of the latest network-wide model in the store for each algorithm."""
    return dict(store[NETWORK_MODELS].read().collect())


def load_network_model(store: Store, algorithm: str) -> PipelineModel:
    if path := get_network_model_paths(store).get(algorithm):
        return PipelineModel.load(path)
    raise LookupError(f"No {algorithm} model has been saved under {store.folder}.")


def fit_network_model(
    algorithm: str,
    samples: DataFrame,
    store: Store,
    trees: TreeSettings = DEFAULT_TREE_SETTINGS,
) -> DataFrame:
    """Fit and save one next-step model for all stations, and return its forecasts for the test samples."""
    samples = materialize_parquet(samples)
    targets = target_names(NEXT_STEP)
    model = fit_models([algorithm], samples, targets, trees).get(algorithm)
    if model is None:
        scored = samples.limit(0).withColumns(
            {prediction_column(target): F.lit(0.0) for target in targets}
        )
    else:
        model_rows = [(algorithm, save_model(model, store, "network", algorithm))]
        store[NETWORK_MODELS].upsert(
            create_local_dataframe(store.spark, model_rows, NETWORK_MODELS.columns)
        )
        scored = model.transform(samples.where(F.col("split") == TEST))
    return scored.select(
        "id",
        "station_id",
        *[
            F.col(prediction_column(target.name)).alias(f"{target.measure}_predicted")
            for target in NEXT_STEP
        ],
        *[F.col(target.name).alias(f"{target.measure}_actual") for target in NEXT_STEP],
    )


def fit_linear_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a network-wide least-squares model, and score the last 20% of each station's samples."""
    return fit_network_model(
        LINEAR, training_samples(spark, data_dir, out_dir), Store(spark, out_dir)
    )


def fit_forest_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    partitions: int = NUM_PARTITIONS,
) -> DataFrame:
    """Fit and save a network-wide random forest, and score the last 20% of each station's samples."""
    samples = training_samples(spark, data_dir, out_dir)
    return fit_network_model(
        FOREST, samples, Store(spark, out_dir), TreeSettings(partitions=partitions)
    )


def fit_boosted_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    partitions: int = NUM_PARTITIONS,
) -> DataFrame:
    """Fit and save network-wide gradient-boosted trees, and score the last 20% of each station's samples."""
    samples = training_samples(spark, data_dir, out_dir)
    return fit_network_model(
        BOOSTED, samples, Store(spark, out_dir), TreeSettings(partitions=partitions)
    )


def _fit_linear(train: DataFrame, targets: Sequence[str]) -> PipelineModel:
    """Fit all targets in one pass. Unlike MLlib's normal equations, this stays exact for collinear features."""
    factor = Factor.of(
        factorise(
            train.withColumn("split", F.lit(TRAIN)), ["split"], FEATURES, targets
        ).toArrow()
    )

    def build_prediction_sql(target: str, coefficients: Sequence[float]) -> str:
        terms = (
            f"double('{weight!r}') * {feature}"
            for weight, feature in zip(coefficients, ["1", *FEATURES])
        )
        return f"{' + '.join(terms)} AS {prediction_column(target)}"

    prediction_exprs = map(build_prediction_sql, targets, factor.solve().tolist())
    return PipelineModel(
        [
            SQLTransformer(
                statement=f"SELECT *, {', '.join(prediction_exprs)} FROM __THIS__"
            )
        ]
    )


def _fit_forest(
    spark: SparkSession, train: Binned, targets: Sequence[str], trees: TreeSettings
) -> list[Transformer]:
    """Fit a random forest per target.

    A final stage clips predictions to the training label range, which rounding or overflow could otherwise exceed.
    """
    fit_tasks = [
        partial(fit_forest, spark, train, index, _build_forest_regressor(target, trees))
        for index, target in enumerate(targets)
    ]
    forests = run_concurrently(spark, *fit_tasks)
    clipped_exprs = (
        f"least(greatest({target}_mean, double('{low!r}')), double('{high!r}')) AS {prediction_column(target)}"
        for target, (low, high) in zip(targets, train.ranges)
    )
    return [
        *forests,
        SQLTransformer(statement=f"SELECT *, {', '.join(clipped_exprs)} FROM __THIS__"),
    ]


def _fit_boosted(
    spark: SparkSession, train: Binned, targets: Sequence[str], trees: TreeSettings
) -> list[Transformer]:
    return fit_boosted(
        spark, train, [_build_gbt_regressor(target, trees) for target in targets]
    )


def _build_forest_regressor(target: str, trees: TreeSettings) -> RandomForestRegressor:
    return RandomForestRegressor(
        featuresCol=_FEATURE_VECTOR_COLUMN,
        labelCol=target,
        predictionCol=f"{target}_mean",
        numTrees=trees.trees,
        maxDepth=trees.forest_depth,
        maxBins=trees.bins,
        featureSubsetStrategy="all",
        maxMemoryInMB=trees.forest_memory_mb,
        seed=trees.seed,
    )


def _build_gbt_regressor(target: str, trees: TreeSettings) -> GBTRegressor:
    return GBTRegressor(
        featuresCol=_FEATURE_VECTOR_COLUMN,
        labelCol=target,
        predictionCol=prediction_column(target),
        maxIter=trees.boosting_rounds,
        maxDepth=trees.boosting_depth,
        maxBins=trees.bins,
        stepSize=trees.learning_rate,
        seed=trees.seed,
    )
