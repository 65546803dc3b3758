"""Tests for training samples, versioning and the training pipeline from quality gate to model registry."""

from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pytest
from hazeline.plans.monitoring.gates import quality_gate, retrain_due
from hazeline.plans.training.models import ALGORITHMS
from hazeline.plans.training.samples import (
    NEXT_STEP,
    PM25_HORIZON,
    build_history_samples,
)
from tests.rows import at, frame, collect_sorted, reading


def run(
    training_number: int, rmse: float, algorithm: str = "linear", **overrides: object
) -> dict:
    id_fields = {
        "run_id": f"{training_number}-{algorithm}",
        "training_id": training_number,
        "station_id": 1,
    }
    model_fields = {
        "model_name": "next_step",
        "algorithm": algorithm,
        "data_source": "table",
    }
    return {
        **id_fields,
        **model_fields,
        "started_at": at(training_number),
        "rmse": rmse,
        **overrides,
    }


def assert_best_model_promoted(
    report: pd.DataFrame, previous_runs: list[dict], model_name: str
) -> None:
    """Assert that each station's lowest-RMSE run is marked best and is promoted only if it beats all previous runs."""
    assert len(report) > 0
    assert (report.mae <= report.rmse).all()
    for station_id, station_report in report.groupby("station_id"):
        runs = station_report.set_index("algorithm").loc[list(ALGORITHMS)]
        model_key = station_id, model_name
        previous_rmses = [
            row["rmse"]
            for row in previous_runs
            if (row["station_id"], row["model_name"]) == model_key
        ]
        best_previous_rmse = min(
            (rmse for rmse in previous_rmses if rmse is not None and np.isfinite(rmse)),
            default=np.inf,
        )
        assert list(runs.index[runs.is_best]) == [runs.rmse.idxmin()]
        assert list(runs.promoted) == list(
            runs.is_best & (runs.rmse < best_previous_rmse)
        )


def test_history_samples_use_row_based_lags_and_exclude_latest_row(spark):
    history_df = frame(
        spark,
        "processed_readings",
        [reading(i, i**2, pm25=float(i)) for i in range(1, 14)],
    )
    next_step_samples = collect_sorted(
        build_history_samples(history_df, NEXT_STEP),
        "pm25_lag6",
        "pm25_lag1",
        "pm25_next1",
        "split",
    )
    assert next_step_samples == [
        (i - 6, i - 1, i, "train" if i < 11 else "test") for i in range(7, 13)
    ]
    assert collect_sorted(
        build_history_samples(history_df, PM25_HORIZON),
        "pm25_lag1",
        "pm25_next1",
        "pm25_next6",
    ) == [(6, 7, 12)]
