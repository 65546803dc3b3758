import math
from dataclasses import replace

import pytest

from hazeline.plans.serving.accuracy import compute_accuracy_per_version
from tests.rows import at, frame, reading

# Linear model coefficients that predict the latest reading's pm25 plus one.
LAST_VALUE_PLUS_ONE_COEFS = [1.0] + [0.0] * 32 + [1.0, 0.0, 0.0, 0.0]


def model(version: int, minutes: float, coefficients: list[float]) -> dict:
    id_fields = {"model_id": version, "station_id": 1, "model_version": version}
    return {
        **id_fields,
        "promoted_at": at(minutes),
        "pm25_coef": coefficients,
        "pm10_coef": coefficients,
    }


def test_errors_are_pooled_over_both_targets(spark):
    values = {
        "pm25_predicted": 3.0,
        "pm10_predicted": 0.0,
        "pm25_actual": 0.0,
        "pm10_actual": 4.0,
    }
    accuracy = compute_accuracy_per_version(
        frame(spark, "predictions", [{"id": 1, "station_id": 1, **values}])
    ).first()
    assert (accuracy.rmse, accuracy.mae) == pytest.approx((math.sqrt(12.5), 3.5))
