"""Lag features for forecasting, and the linear prediction expression that uses them.

A reading's measures are packed into one array for window operations, so only six lags are needed instead of 36.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazeline.functions.numbers import finite_sql
from hazeline.schemas import MEASURES

LOOKBACK = 6


def lagged_measures(lookback: int = LOOKBACK) -> list[tuple[str, int]]:
    """Return each feature's ``(measure, lag)`` in the order of the model weights: oldest reading first."""
    return [(measure, lag) for lag in range(lookback, 0, -1) for measure in MEASURES]


def feature_names(lookback: int = LOOKBACK) -> list[str]:
    return [f"{measure}_lag{lag}" for measure, lag in lagged_measures(lookback)]


FEATURES = feature_names()


def measure_array() -> Column:
    """Pack a reading's measures into an array, or return null unless all of them are finite."""
    return F.expr(f"if({finite_sql(*MEASURES)}, array({', '.join(MEASURES)}), NULL)")


def lag_columns(measure_arrays: Sequence[str]) -> list[str]:
    """Build ``selectExpr`` expressions that unpack consecutive readings, given newest first, into named features."""
    elements = (
        f"get({name}, {index})"
        for name in reversed(measure_arrays)
        for index in range(len(MEASURES))
    )
    return [
        f"{element} AS {name}"
        for element, name in zip(elements, feature_names(len(measure_arrays)))
    ]


def feature_columns(feature_array: str) -> list[str]:
    """Build ``selectExpr`` expressions that unpack a single array column into named features."""
    return [
        f"get({feature_array}, {index}) AS {name}"
        for index, name in enumerate(FEATURES)
    ]


def linear_prediction_sql(coefficients: str, features: Iterable[str] = FEATURES) -> str:
    """Build the SQL for a linear prediction from an array column holding the intercept followed by the weights."""
    terms = " + ".join(
        f"get({coefficients}, {index}) * {feature}"
        for index, feature in enumerate([1, *features])
    )
    # The lambda keeps this long sum out of whole-stage codegen, whose generated method would be too large for the JIT.
    return f"if(exists({coefficients}, weight -> weight IS NOT NULL), {terms}, NULL)"
