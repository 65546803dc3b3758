"""Air quality indices: the breakpoint AQI used in reports and the ratio AQI used in forecasts."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazeline.functions.numbers import finite_sql

Band = tuple[float, float]

# The US EPA air-quality index: its categories, their index ranges and the matching concentrations in µg/m³.
CATEGORIES = (
    "Good",
    "Moderate",
    "Unhealthy for Sensitive Groups",
    "Unhealthy",
    "Very Unhealthy",
    "Hazardous",
)
INDEX_BANDS = ((0, 50), (51, 100), (101, 150), (151, 200), (201, 300), (301, 500))
CONCENTRATION_BANDS = {
    "pm25": (
        (0.0, 12.0),
        (12.1, 35.4),
        (35.5, 55.4),
        (55.5, 150.4),
        (150.5, 250.4),
        (250.5, 500.4),
    ),
    "pm10": (
        (0.0, 54.0),
        (55.0, 154.0),
        (155.0, 254.0),
        (255.0, 354.0),
        (355.0, 424.0),
        (425.0, 604.0),
    ),
}

# The concentrations in µg/m³ at which the ratio index equals 100, and the cap on that index.
RATIO_REFERENCE_LEVELS = {"pm25": 35.0, "pm10": 75.0}
MAX_RATIO_INDEX = 500.0

UNKNOWN_CATEGORY = "Unknown"


def sub_index(
    concentration: str, bands: Sequence[Band], index_bands: Sequence[Band] = INDEX_BANDS
) -> Column:
    """Interpolate linearly within the band that contains the concentration (inclusive) and round half to even.

    The bands have gaps (12.05 µg/m³ of pm25 falls in none); a value in a gap or out of range returns null.
    """
    when_clauses = (
        f"""WHEN {concentration} >= {low}D AND {concentration} <= {high}D
        THEN ({index_high} - {index_low}) / ({high}D - {low}D) * ({concentration} - {low}D) + {index_low}"""
        for (low, high), (index_low, index_high) in zip(bands, index_bands, strict=True)
    )
    return F.expr(f"int(rint(CASE {' '.join(when_clauses)} END))")


def sub_indices(pm25: str, pm10: str) -> tuple[Column, Column]:
    return sub_index(pm25, CONCENTRATION_BANDS["pm25"]), sub_index(
        pm10, CONCENTRATION_BANDS["pm10"]
    )


def breakpoint_aqi(pm25: str, pm10: str) -> Column:
    """Return the larger of the two sub-indices, or null if both are null."""
    return F.greatest(*sub_indices(pm25, pm10))


def is_outside_bands(concentration: str, index: str) -> Column:
    """Check whether a finite concentration has no sub-index, in which case the AQI may be understated."""
    return F.expr(f"({finite_sql(concentration)}) IS TRUE AND {index} IS NULL")


def ratio_aqi(pm25: str, pm10: str) -> Column:
    """Return the higher of the two concentrations as percentages of their reference levels, truncated and capped.

    The result is null unless both concentrations are finite, and it has no lower bound.
    """
    percent = f"greatest({pm25} / {RATIO_REFERENCE_LEVELS['pm25']}D * 100, {pm10} / {RATIO_REFERENCE_LEVELS['pm10']}D * 100)"
    return F.expr(
        f"if({finite_sql(pm25, pm10)}, try_cast(least({percent}, {MAX_RATIO_INDEX}D) AS int), NULL)"
    )


def aqi_category(index: str, default: str | None = None) -> Column:
    """Return the category label for a breakpoint or ratio AQI, or ``default`` if the index is null."""
    when_clauses = " ".join(
        f"WHEN {index} <= {high} THEN '{name}'"
        for name, (_, high) in zip(CATEGORIES[:-1], INDEX_BANDS)
    )
    return F.coalesce(
        F.expr(
            f"CASE {when_clauses} WHEN {index} IS NOT NULL THEN '{CATEGORIES[-1]}' END"
        ),
        F.lit(default),
    )
