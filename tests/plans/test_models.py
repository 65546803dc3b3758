"""Validate fitted models against NumPy's solver where the solution is unique, and by held-out accuracy otherwise."""

from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from hazeline.functions.features import FEATURES, feature_names
from hazeline.plans.training.clusters import cluster_stations
from hazeline.plans.training.early_warning import breach_early_warning
from hazeline.plans.training.importance import (
    ENSEMBLES,
    compute_feature_importances,
    forecast_feature_importance,
)
from hazeline.plans.training.linear_studies import (
    fit_station_models,
    lookback_search,
    walk_forward_backtest,
)
from hazeline.plans.training.models import (
    ALGORITHMS,
    TreeSettings,
    fit_boosted_forecast,
    fit_forest_forecast,
    fit_linear_forecast,
    fit_models,
    fit_network_model,
    load_network_model,
    prediction_column,
    with_all_forecasts,
)
from hazeline.plans.training.samples import training_samples
from hazeline.schemas import MEASURES
from hazeline.sql_specs import load_sql_spec
from tests.comparing import assert_same_rows, run_sql
from tests.rows import (
    at,
    write_input_file,
    collect_sorted,
    message,
    reading,
    stored_rows,
)

TARGETS = ["pm25_next1", "pm10_next1"]
FORECAST_COLUMNS = ["pm25_predicted", "pm10_predicted"]
SMALL_TREE_SETTINGS = TreeSettings(trees=5, forest_depth=3, boosting_rounds=5)


@pytest.fixture(params=["small_dir", "odd_dir"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def load_reference_samples(data_dir: str) -> pd.DataFrame:
    return (
        run_sql(load_sql_spec("training_samples"), data_dir)
        .to_pandas()
        .set_index("id")
        .sort_index()
    )


def split_train_test(samples: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    return samples[samples.split == "train"], samples[samples.split == "test"]


def build_design_matrix(
    samples: pd.DataFrame, features: list[str] = FEATURES
) -> np.ndarray:
    return np.column_stack([np.ones(len(samples)), samples[features]])


def compute_fit_residuals(
    train: pd.DataFrame, eval_samples: pd.DataFrame, features: list[str] = FEATURES
) -> np.ndarray:
    scale = np.linalg.norm(build_design_matrix(train, features), axis=0) + 1
    coefficients = np.linalg.lstsq(
        build_design_matrix(train, features) / scale, train[TARGETS]
    )[0]
    return (
        build_design_matrix(eval_samples, features) / scale @ coefficients
        - eval_samples[TARGETS].to_numpy()
    )


def rms(errors: np.ndarray) -> float:
    return np.sqrt(np.mean(np.square(errors)))


def test_network_linear_fit_matches_least_squares_solution(spark, tables):
    train, test = split_train_test(load_reference_samples(tables))
    scored = fit_linear_forecast(spark, tables).toPandas().set_index("id").sort_index()
    assert list(scored.index) == list(test.index)
    errors = (
        scored[FORECAST_COLUMNS].to_numpy()
        - scored[["pm25_actual", "pm10_actual"]].to_numpy()
    )
    assert errors == pytest.approx(
        compute_fit_residuals(train, test), rel=1e-5, abs=1e-6
    )


def test_wide_samples_are_written_unpartitioned(spark, odd_dir):
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as mock_parquet:
        fit_linear_forecast(spark, odd_dir)
    assert [call.kwargs.get("partitionBy") for call in mock_parquet.call_args_list] == [
        None
    ]


def test_backtest_trains_only_on_earlier_dates(spark, tables):
    samples = load_reference_samples(tables)
    expected = {}
    for day, test in samples.groupby(samples.measured_at.dt.date):
        train = samples[samples.measured_at.dt.date < day]
        if len(train) >= 74:
            errors = compute_fit_residuals(train, test)
            persistence_errors = (
                test[["pm25_lag1", "pm10_lag1"]].to_numpy() - test[TARGETS].to_numpy()
            )
            metrics = (
                len(train),
                len(test),
                rms(errors),
                np.abs(errors).mean(),
                rms(persistence_errors),
            )
            expected[day] = pytest.approx(metrics, rel=1e-5)
    assert expected
    assert {
        row.date: row[1:] for row in walk_forward_backtest(spark, tables).collect()
    } == expected


def test_lookback_search_evaluates_every_lookback_on_same_samples(spark, tables):
    train, test = split_train_test(load_reference_samples(tables))
    rows = lookback_search(spark, tables).orderBy("test_rmse", "lookback").collect()
    assert [row.is_best for row in rows] == [True] + [False] * 5
    for row in rows:
        errors = [
            rms(compute_fit_residuals(train, split, feature_names(row.lookback)))
            for split in (train, test)
        ]
        assert row[1:5] == pytest.approx((len(train), len(test), *errors), rel=1e-5)


@pytest.mark.parametrize(
    ("algorithm", "job"),
    [("forest", fit_forest_forecast), ("boosted", fit_boosted_forecast)],
)
def test_ensembles_beat_mean_baseline_and_match_after_reload(
    spark, medium_dir, out_dir, store, algorithm, job
):
    train, test = split_train_test(load_reference_samples(medium_dir))
    forecasts = (
        job(spark, medium_dir, out_dir)
        .orderBy("id")
        .toPandas()[FORECAST_COLUMNS]
        .to_numpy()
    )
    baseline_mae = (test[TARGETS] - train[TARGETS].mean()).abs().mean()
    assert ((test[TARGETS] - forecasts).abs().mean() < 0.7 * baseline_mae).all()

    loaded_model = load_network_model(store, algorithm)
    rescored = loaded_model.transform(
        training_samples(spark, medium_dir).where("split = 'test'")
    ).orderBy("id")
    tree_counts = [
        stage.getNumTrees
        for stage in loaded_model.stages
        if hasattr(stage, "getNumTrees")
    ]
    assert tree_counts == [100, 100]
    assert rescored.select(
        *map(prediction_column, TARGETS)
    ).toPandas().to_numpy() == pytest.approx(forecasts)


def test_held_out_samples_do_not_leak_into_training(spark, odd_dir):
    samples = training_samples(spark, odd_dir).checkpoint()
    corrupted_samples = samples.withColumns(
        {
            name: F.when(F.col("split") == "train", F.col(name)).otherwise(1e6)
            for name in [*FEATURES, *TARGETS]
        }
    )
    clean_models, corrupted_models = (
        fit_models(ALGORITHMS, df, TARGETS, SMALL_TREE_SETTINGS)
        for df in (samples, corrupted_samples)
    )
    columns = ["id", *map(prediction_column, TARGETS)]
    for algorithm in ALGORITHMS:
        assert_same_rows(
            *(
                models[algorithm].transform(samples).select(columns)
                for models in (clean_models, corrupted_models)
            )
        )


def test_ensembles_are_independent_of_parallelism_and_partitioning(spark, small_dir):
    samples = training_samples(spark, small_dir).checkpoint()
    forecasts = []
    for parallelism in (2, 5):
        with patch.object(SparkContext, "defaultParallelism", parallelism):
            models = fit_models(
                ENSEMBLES,
                samples.repartition(parallelism),
                TARGETS,
                SMALL_TREE_SETTINGS,
            )
        scored = with_all_forecasts(samples, models, TARGETS)
        forecasts.append(
            scored.select(
                "id",
                *[scored[name][target] for name in ENSEMBLES for target in TARGETS]
            )
        )
    assert_same_rows(*(df.toDF("id", *"abcd") for df in forecasts))


def test_forest_fits_negatively_correlated_targets(spark, data_dir):
    sine_wave = 5 * np.sin(np.arange(400) / 9)
    write_input_file(
        data_dir,
        "processed_readings",
        [reading(i, i, pm25=value, pm10=-value) for i, value in enumerate(sine_wave)],
    )
    samples = training_samples(spark, data_dir)
    scored = fit_models(["forest"], samples, TARGETS, SMALL_TREE_SETTINGS)[
        "forest"
    ].transform(samples)
    mae_exprs = [
        F.avg(F.abs(F.col(name) - F.col(prediction_column(name)))) for name in TARGETS
    ]
    assert max(scored.agg(*mae_exprs).first()) < 1


def test_feature_importance_ranks_the_only_predictive_feature_first(spark, data_dir):
    noise = np.random.default_rng(0).uniform(1, 20, size=(600, len(MEASURES)))
    rows = [
        reading(i, i, **dict(zip(MEASURES, values))) for i, values in enumerate(noise)
    ]
    for lagged_row, row in zip(rows, rows[2:]):
        row["pm25"] = row["pm10"] = lagged_row["rh"]
    write_input_file(
        data_dir,
        "processed_readings",
        [*rows, reading(600, 50.5, pm1=None), reading(601, 700, rh=np.nan)],
    )
    importances = compute_feature_importances(
        training_samples(spark, data_dir), SMALL_TREE_SETTINGS
    ).toPandas()
    assert list(importances[importances.place == 1].feature) == ["rh_lag2"] * 4
    assert list(
        importances.groupby(["algorithm", "target"]).importance.sum()
    ) == pytest.approx([1] * 4)


def test_feature_importance_reuses_saved_ensembles_without_refitting(
    spark, odd_dir, data_dir, out_dir, store
):
    samples = training_samples(spark, odd_dir)
    for algorithm in ENSEMBLES:
        fit_network_model(algorithm, samples, store, SMALL_TREE_SETTINGS)
    assert_same_rows(
        forecast_feature_importance(spark, data_dir, out_dir),
        compute_feature_importances(samples, SMALL_TREE_SETTINGS),
    )


def test_early_warning_ranks_breaches_above_normal_readings(spark, medium_dir):
    scored = breach_early_warning(spark, medium_dir).toPandas()
    breach_scores, normal_scores = (
        scored.probability[scored.anomalous == label].to_numpy()
        for label in (True, False)
    )
    assert scored.probability.between(0, 1).all()
    assert np.mean(np.sign(breach_scores[:, None] - normal_scores) + 1) / 2 >= 0.8


def test_early_warning_is_constant_without_breaches_in_training_data(spark, data_dir):
    normal_messages = [message(i, i) for i in range(1, 16)]
    edge_case_messages = [
        message(0, 0, rh=None),
        message(16, 16, pm25=99),
        message(17, 17, rh="?"),
        message(18, 3, pm25=99),
    ]
    write_input_file(data_dir, "raw_messages", normal_messages + edge_case_messages)
    scored = collect_sorted(
        breach_early_warning(spark, data_dir), "measured_at", "anomalous", "probability"
    )
    assert scored == [(at(15), False, 0), (at(16), True, 0)]


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"], indirect=True)
def test_stations_are_assigned_to_nearest_centroid(spark, tables):
    readings = pd.DataFrame(stored_rows(tables, "processed_readings")).replace(
        [np.inf, -np.inf], np.nan
    )
    means = readings.groupby("station_id")[list(MEASURES)].mean().dropna()
    points = (means - means.mean()) / means.std(ddof=0)
    clusters = (
        cluster_stations(spark, tables).toPandas().set_index("station_id").sort_index()
    )
    centroids = points.groupby(clusters.cluster_no).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert list(clusters.cluster_no) == list(distances.argmin(axis=1))
    assert list(clusters.distance) == pytest.approx(distances.min(axis=1), abs=1e-9)


@pytest.mark.parametrize("levels", [[0.1], [0.1, 5.0], [0.1, 1e300, -1e300]])
def test_cluster_count_is_capped_at_distinct_station_profiles(spark, data_dir, levels):
    rows = [reading(i, i, i % 6, pm25=levels[i % len(levels)]) for i in range(40)]
    write_input_file(
        data_dir, "processed_readings", [*rows, reading(99, 0, 99, rh=None)]
    )
    clusters = cluster_stations(spark, data_dir).toPandas()
    assert sorted(clusters.station_id) == list(range(6))
    assert set(clusters.cluster_no) == set(range(len(levels)))
    assert (clusters.distance == 0).all()


def test_feature_importance_materializes_exactly_the_train_split(spark, odd_dir):
    train, _ = split_train_test(load_reference_samples(odd_dir))
    with patch(
        "hazeline.plans.training.importance.fit_models", return_value={}
    ) as mock_fit_models:
        compute_feature_importances(training_samples(spark, odd_dir))
    assert collect_sorted(
        spark.read.parquet(*mock_fit_models.call_args.args[1].inputFiles()), "id"
    ) == [(sample_id,) for sample_id in train.index]
