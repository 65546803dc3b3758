"""Forecast error metrics pooled over multiple targets."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazeline.functions.columns import sum_of
from hazeline.functions.numbers import all_finite
from hazeline.schemas import POLLUTANTS

FORECAST_VALUES = ("pm25_predicted", "pm10_predicted", "pm25_actual", "pm10_actual")


def is_scorable() -> Column:
    """Check whether a stored forecast has finite predicted and actual values for both pollutants."""
    return all_finite(FORECAST_VALUES)


def forecast_errors() -> list[Column]:
    """Return a stored forecast's signed error (predicted minus actual) for each pollutant."""
    return [
        F.col(f"{pollutant}_predicted") - F.col(f"{pollutant}_actual")
        for pollutant in POLLUTANTS
    ]


def pooled_rmse(errors: Sequence[Column]) -> Column:
    """Aggregate the errors of all targets into one RMSE. This differs from the mean of the per-target RMSEs."""
    return F.sqrt(F.avg(sum_of(error * error for error in errors)) / len(errors))


def pooled_mae(errors: Sequence[Column]) -> Column:
    """Aggregate the errors of all targets into one mean absolute error."""
    return F.avg(sum_of(F.abs(error) for error in errors)) / len(errors)
