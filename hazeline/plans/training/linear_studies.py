"""Least-squares fits per station, per day and per lookback, reusing matrix factors to avoid a scan for each fit."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazeline.functions.errors import pooled_mae, pooled_rmse
from hazeline.functions.features import FEATURES, LOOKBACK, linear_prediction_sql
from hazeline.functions.times import date_of, timestamp_literal, utc_now
from hazeline.operators.least_squares import Factor, factorise
from hazeline.operators.ranking import first_per_key
from hazeline.operators.reuse import checkpointed
from hazeline.operators.skew import lookup_join
from hazeline.plans.serving.forecasts import STATION_MODELS, read_served_models
from hazeline.plans.training.samples import (
    NEXT_STEP,
    TEST,
    TRAIN,
    target_names,
    training_samples,
)
from hazeline.plans.training.versions import (
    MODEL_VERSIONS,
    SERVED_MODEL,
    reserve_versions,
)
from hazeline.schemas import MEASURES, POLLUTANTS
from hazeline.sources.inputs import create_local_dataframe
from hazeline.sources.store import Store

# Training set size for a station with 100 readings, the minimum required for training.
MIN_TRAIN_SAMPLES = 74

_TARGETS = target_names(NEXT_STEP)
_COEFFICIENT_FIELDS = "pm25_coef array<double>, pm10_coef array<double>"
_SCORE_FIELDS = (
    "train_rows bigint, test_rows bigint, train_rmse double, test_rmse double"
)


def fit_per_station(
    samples: DataFrame, min_train_samples: int = MIN_TRAIN_SAMPLES
) -> DataFrame:
    """Fit a linear model per station and return its coefficients and error metrics.

    The solver receives only the matrix factors, regardless of how many samples a station has.
    """
    schema = StructType.fromDDL(
        f"station_id bigint, {_SCORE_FIELDS}, {_COEFFICIENT_FIELDS}"
    )

    def fit_station(station_factors: pa.Table) -> pa.Table:
        train, test = (
            Factor.of(station_factors.filter(pc.equal(station_factors["split"], split)))
            for split in (TRAIN, TEST)
        )
        if train.samples < max(min_train_samples, 1):
            return pa.table({})
        coefficients = train.solve()
        metrics = (
            train.samples,
            test.samples,
            train.rmse(coefficients),
            test.rmse(coefficients),
        )
        return pa.table(
            [
                [value]
                for value in (station_factors["station_id"][0], *metrics, *coefficients)
            ],
            schema.names,
        )

    factors = factorise(samples, ["station_id", "split"], FEATURES, _TARGETS)
    return factors.groupBy("station_id").applyInArrow(fit_station, schema)


def publish_station_models(
    fitted_models: DataFrame, served_models: DataFrame, store: Store
) -> None:
    """Promote fitted models to production, skipping those whose coefficients match the latest served version.

    Each new version number is higher than all of the station's served and trained versions.
    """
    coefficients = F.struct("pm25_coef", "pm10_coef")
    latest_served = first_per_key(
        served_models, ["station_id"], [F.desc("model_version")]
    )
    served_coefficients = latest_served.select(
        "station_id", "model_version", coefficients.alias("stored")
    )
    trained_by_station = (
        store[MODEL_VERSIONS]
        .read()
        .where(F.col("model_name") == SERVED_MODEL)
        .groupBy("station_id")
    )
    changed = fitted_models.join(served_coefficients, "station_id", "left").where(
        ~coefficients.eqNullSafe(F.col("stored"))
    )
    changed = changed.join(
        trained_by_station.agg(F.max("model_version").alias("trained_version")),
        "station_id",
        "left",
    )
    next_version = F.greatest("model_version", "trained_version", F.lit(0)) + 1
    id_columns = {
        "model_id": F.xxhash64("station_id", next_version),
        "model_version": next_version,
    }
    store[STATION_MODELS].append(
        changed.withColumns(id_columns).withColumn(
            "promoted_at", timestamp_literal(utc_now())
        )
    )
    reserve_versions(store[STATION_MODELS].read(), store)


def backtest_nightly(
    samples: DataFrame, min_train_samples: int = MIN_TRAIN_SAMPLES
) -> DataFrame:
    """Return daily errors of a model fitted on all earlier dates and of a persistence (last reading) baseline.

    One pass reduces the samples to a factor per date, from which every nightly model is solved, and a second pass
    scores them. Only the factors and models, a few kilobytes per calendar day, are held on the driver.
    """
    dated_samples = samples.withColumn("date", date_of("measured_at"))
    factors = factorise(dated_samples, ["date"], FEATURES, _TARGETS).toArrow()
    train_factors = (
        (day, Factor.of(factors.filter(pc.field("date") < day)))
        for day in factors["date"].unique().to_pylist()
    )
    model_rows = [
        (day, train.samples, *train.solve().tolist())
        for day, train in train_factors
        if train.samples >= min_train_samples
    ]
    models = create_local_dataframe(
        samples.sparkSession,
        model_rows,
        f"date date, train_rows bigint, {_COEFFICIENT_FIELDS}",
    )
    errors = {
        f"{name}_error": F.expr(
            f"{linear_prediction_sql(f'{name}_coef')} - {name}_next1"
        )
        for name in POLLUTANTS
    }
    scored = lookup_join(dated_samples, models, ["date"]).withColumns(errors)
    return scored.groupBy("date", "train_rows").agg(
        F.count("*").alias("test_rows"),
        pooled_rmse([F.col(name) for name in errors]).alias("rmse"),
        pooled_mae([F.col(name) for name in errors]).alias("mae"),
        pooled_rmse(
            [F.col(f"{name}_lag1") - F.col(f"{name}_next1") for name in POLLUTANTS]
        ).alias("baseline_rmse"),
    )


def compare_lookbacks(samples: DataFrame) -> DataFrame:
    """Return the network-wide model's RMSE per lookback. Shorter lookbacks use column subsets of the same factors."""
    factors = factorise(samples, ["split"], FEATURES, _TARGETS).toArrow()
    train, test = (
        Factor.of(factors.filter(pc.field("split") == split)) for split in (TRAIN, TEST)
    )

    def evaluate_lookback(lookback: int) -> tuple[float, float]:
        train_subset, test_subset = (
            factor.with_last_features(lookback * len(MEASURES))
            for factor in (train, test)
        )
        coefficients = train_subset.solve()
        return train_subset.rmse(coefficients), test_subset.rmse(coefficients)

    scores = {
        lookback: evaluate_lookback(lookback)
        for lookback in range(1, LOOKBACK + 1)
        if train.samples
    }
    best = min(scores, key=lambda lookback: scores[lookback][1], default=None)
    rows = [
        (lookback, train.samples, test.samples, *score, lookback == best)
        for lookback, score in scores.items()
    ]
    return create_local_dataframe(
        samples.sparkSession, rows, f"lookback int, {_SCORE_FIELDS}, is_best boolean"
    )


def fit_station_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a linear forecast for each station on its own readings, and publish the models for serving."""
    fitted_models = checkpointed(
        fit_per_station(training_samples(spark, data_dir, out_dir))
    )
    publish_station_models(
        fitted_models,
        read_served_models(spark, data_dir, out_dir),
        Store(spark, out_dir),
    )
    return fitted_models


def walk_forward_backtest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backtest a linear forecast retrained every night against a persistence baseline, day by day."""
    return backtest_nightly(training_samples(spark, data_dir, out_dir))


def lookback_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare linear forecasts with lookbacks of one to six readings and flag the one with the lowest test RMSE."""
    return compare_lookbacks(training_samples(spark, data_dir, out_dir))
