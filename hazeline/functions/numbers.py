"""Finite-value guards, and means and percentages whose rounding does not depend on row order."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

MEAN_DECIMAL_PLACES = 4

# Magnitudes from _DECIMAL_LIMIT up are summed in nine-digit limbs, and from _EXACT_LIMIT up as scaled-down doubles.
_DECIMAL_LIMIT = "1e11"
_EXACT_LIMIT = "1e36"
_VAST_SCALE = "pow(2, 64)"
_LIMBS = ("limb0", "limb1", "limb2", "limb3")
_EXACT_SUM_FIELDS = ("count", "wholes", "millionths", "long_decimals", *_LIMBS, "vast")
_QUANTILE_ACCURACY = 1000


def finite_sql(*names: str) -> str:
    """Build a SQL predicate that all the columns are finite. This excludes NaN, which Spark orders above infinity."""
    return " AND ".join(f"abs({name}) < double('inf')" for name in names)


def is_finite(name: str) -> Column:
    """Check whether a column is finite: false for NaN and infinities, null for null."""
    return F.expr(finite_sql(name))


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.expr(f"if({finite_sql(name)}, {name}, NULL)")


def finite_columns(names: Iterable[str]) -> dict[str, Column]:
    """Build a ``withColumns`` mapping that replaces non-finite values in the named columns with null."""
    return {name: finite_or_null(name) for name in names}


def all_finite(names: Iterable[str]) -> Column:
    return F.expr(finite_sql(*names))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers exactly, truncating toward zero. Return null if the divisor is zero."""
    return F.call_function("div", dividend, F.nullifzero(F.lit(divisor)))


def rounded_percent(part: Column, total: Column) -> Column:
    """Compute ``100 * part / total`` for two counts, rounded half up to two decimals using integer arithmetic."""
    return integer_divide(part * 20_000 + total, total * 2) / 100


def population_std(value: Column | str) -> Column:
    """Aggregate to the population standard deviation, returning exactly 0 if all values are equal."""
    return F.when(F.min(value) == F.max(value), 0.0).otherwise(F.stddev_pop(value))


def approx_quantiles(
    value: Column | str, probabilities: Mapping[str, float]
) -> list[Column]:
    """Aggregate to named approximate quantiles from one mergeable sketch, with a rank error of at most 0.1%."""
    estimates = F.percentile_approx(
        value, list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(probabilities)]


def tally(name: str) -> Column:
    """Aggregate a column's finite values into a struct of their count and decimal sum, for :func:`exact_mean`.

    Sensor values have few digits, so they are summed as two integers, which is much faster than Spark's decimals and
    scales to trillions of rows. The sum is exact for all values below 1e36; larger values keep double precision.
    """
    is_short_decimal = f"(abs({name}) < 1e6 AND rint({name} * 1e6) / 1e6 = {name})"
    is_large = f"(abs({name}) >= {_DECIMAL_LIMIT} AND abs({name}) < {_EXACT_LIMIT})"
    integer_value = f"cast({name} AS decimal(36, 0))"
    millionths = f"""CASE
        WHEN {is_short_decimal} THEN bigint(rint({name} * 1e6)) % 1000000
        WHEN {is_large} AND {name} <> rint({name})
        THEN bigint((cast({name} AS decimal(23, 6)) - cast({name} AS decimal(17, 0))) * 1000000)
        ELSE 0 END"""
    limb_sums = (
        f"sum(if({is_large}, ({integer_value} % {10 ** (9 * index + 9)}BD) div {10 ** (9 * index)}BD, 0)) AS {limb}"
        for index, limb in enumerate(_LIMBS)
    )
    return F.expr(f"""struct(
            count_if({finite_sql(name)}) AS count,
            sum(if({is_short_decimal}, bigint({name}), 0)) AS wholes,
            sum({millionths}) AS millionths,
            sum(if(abs({name}) < {_DECIMAL_LIMIT} AND NOT {is_short_decimal}, cast({name} AS decimal(28, 17)), NULL))
                AS long_decimals,
            {", ".join(limb_sums)},
            sum(if(abs({name}) >= {_EXACT_LIMIT} AND {finite_sql(name)}, {name} / {_VAST_SCALE}, 0)) AS vast
        )""")


def exact_sum_over(name: str, window: WindowSpec) -> Column:
    """Merge a column of :func:`tally` structs by summing each field over a window frame."""
    return F.struct(
        *[
            F.sum(f"{name}.{field}").over(window).alias(field)
            for field in _EXACT_SUM_FIELDS
        ]
    )


def exact_mean(name: str) -> Column:
    """Compute the mean of a :func:`tally` struct, rounded half away from zero to four decimals; null if it is empty.

    A double cannot resolve four decimals at 1e11 or above, so such means use floating-point division.
    """
    count, integer_sum, millionths, long_decimals, *limbs, scaled_sum = (
        f"{name}.{field}" for field in _EXACT_SUM_FIELDS
    )
    low, high = (
        f"({upper} * {10**9}BD + {lower})" for lower, upper in (limbs[:2], limbs[2:])
    )
    large_sum = f"try_add(try_multiply({high}, {10**18}BD), {low})"
    small_sum = f"({integer_sum} + {millionths} * 0.000001 + cast(coalesce({long_decimals}, 0) AS decimal(37, 17)))"
    total = f"(try_cast({small_sum} AS decimal(37, 17)) + try_cast({large_sum} AS decimal(37, 17)))"
    half_units = f"({total} div ({count} * {0.5 / 10**MEAN_DECIMAL_PLACES:f}))"
    approx_total = (
        f"(double({small_sum}) + coalesce(double({large_sum}), {high} * 1e18 + {low}))"
    )
    return F.expr(f"""CASE
            WHEN {count} = 0 THEN NULL
            WHEN {scaled_sum} = 0 AND abs({total}) < {_DECIMAL_LIMIT} * {count}
            THEN round({half_units} / 2) / {10**MEAN_DECIMAL_PLACES}
            ELSE round({approx_total} / {count} + {scaled_sum} / {count} * {_VAST_SCALE}, {MEAN_DECIMAL_PLACES})
        END""")
