"""Mappings from feed parameters to measures, and threshold rules for routing and alerting."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazeline.functions.columns import translate
from hazeline.functions.numbers import all_finite, finite_sql
from hazeline.schemas import MEASURES, PARTICLE_MASSES

# Maps the feed's parameter names to reading columns.
FEED_NAMES = {
    "pm1": "pm1",
    "pm10": "pm10",
    "pm25": "pm25",
    "relativehumidity": "rh",
    "temperature": "temperature",
    "um003": "pm003",
}
# Stored observations may also use the column names as parameter names.
STORED_NAMES = FEED_NAMES | {measure: measure for measure in MEASURES}

# A reading with any measure at or above its limit is anomalous.
ROUTING_LIMITS = {
    "pm1": 25.0,
    "pm10": 30.0,
    "pm25": 40.0,
    "rh": 95.0,
    "temperature": 50.0,
    "pm003": 5000.0,
}

CLEAN, ANOMALOUS, INCOMPLETE = ROUTES = ("clean", "anomalous", "incomplete")


class AlertLevels(NamedTuple):
    warning: float
    danger: float
    units: str | None


# Default alert thresholds, used until an operator overrides them. They are independent of the routing limits.
DEFAULT_LEVELS = {
    "pm1": AlertLevels(10.0, 25.0, "µg/m³"),
    "pm10": AlertLevels(45.0, 75.0, "µg/m³"),
    "pm25": AlertLevels(15.0, 35.0, "µg/m³"),
    "rh": AlertLevels(80.0, 95.0, "%"),
    "temperature": AlertLevels(35.0, 40.0, "°C"),
    "pm003": AlertLevels(500.0, 1000.0, "particles/cm³"),
}


def measure_value(measure: str, aliases: Mapping[str, str] = STORED_NAMES) -> Column:
    """Return an observation's ``value`` if its ``parameter`` maps to ``measure``, else null."""
    return F.when(
        F.col("parameter").isin(
            [alias for alias in aliases if aliases[alias] == measure]
        ),
        F.col("value"),
    )


def is_complete() -> Column:
    """Check whether a reading has all three particle masses, which training and forecasting require."""
    return all_finite(PARTICLE_MASSES)


def breaches(limits: Mapping[str, float] = ROUTING_LIMITS) -> dict[str, Column]:
    """Return a flag per measure for whether it is at or above its limit. Missing values never count as breaches."""
    return {
        measure: F.expr(_breach_sql(measure, limit))
        for measure, limit in limits.items()
    }


def route(limits: Mapping[str, float] = ROUTING_LIMITS) -> Column:
    """Classify a reading as anomalous on any breach, otherwise clean if all measures are finite, else incomplete."""
    any_breach = " OR ".join(
        _breach_sql(measure, limit) for measure, limit in limits.items()
    )
    return F.expr(
        f"if({any_breach}, '{ANOMALOUS}', if({finite_sql(*limits)}, '{CLEAN}', '{INCOMPLETE}'))"
    )


def alert_level_columns(
    measure: Column, levels: Mapping[str, AlertLevels]
) -> tuple[Column, Column]:
    """Look up the warning and danger thresholds for each row's measure."""
    return (
        translate(measure, {name: level.warning for name, level in levels.items()}),
        translate(measure, {name: level.danger for name, level in levels.items()}),
    )


def severity(value: Column, warning: Column, danger: Column) -> Column:
    return (
        F.when(value >= danger, "danger")
        .when(value >= warning, "warning")
        .otherwise("ok")
    )


def _breach_sql(measure: str, limit: float) -> str:
    return f"({measure} >= {limit}D AND {finite_sql(measure)}) IS TRUE"
