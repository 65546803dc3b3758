import math
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import example, given, settings
from hypothesis import strategies as st

from hazeline.functions.numbers import (
    population_std,
    rounded_percent,
    tally,
    exact_mean,
)
from hazeline.sources.inputs import create_local_dataframe

FIVE_DECIMAL_FLOATS = st.integers(-(10**9), 10**9).map(
    lambda unscaled: unscaled / 10**5
)
NINE_DECIMAL_FLOATS = st.integers(-(10**14), 10**14).map(
    lambda unscaled: unscaled / 10**9
)


def compute_means_per_key(spark, rows: list[tuple]) -> dict:
    aggregated_df = (
        create_local_dataframe(spark, rows, "key int, value double")
        .groupBy("key")
        .agg(tally("value").alias("tally"))
    )
    return dict(aggregated_df.select("key", exact_mean("tally")).collect())


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(FIVE_DECIMAL_FLOATS | NINE_DECIMAL_FLOATS, min_size=1, max_size=8),
        min_size=20,
        max_size=40,
    )
)
@example(
    [[0.00015], [-0.00015], [0.0001, 0.0002], [1.00005, 1.00005], [0.1, 0.2, -0.3]]
)
@example(
    [
        [0.0000499999, 0.0000500001],
        [0.0000499999],
        [999999.99995, -1000000.00005],
        [-1.5, 2.7501],
    ]
)
def test_mean_matches_decimal_arithmetic_with_half_up_rounding(spark, groups):
    def compute_decimal_mean(values: list[float]) -> float:
        mean = sum(Decimal(repr(value)) for value in values) / len(values)
        return float(mean.quantize(Decimal("0.0001"), ROUND_HALF_UP))

    rows = [(key, value) for key, values in enumerate(groups) for value in values]
    assert compute_means_per_key(spark, rows) == dict(
        enumerate(map(compute_decimal_mean, groups))
    )


def test_mean_ignores_non_finite_values_and_handles_large_values(spark):
    rows = [(1, 2.0), (1, math.nan), (1, math.inf), (2, None), (3, 1e300), (3, 1.0)]
    assert compute_means_per_key(spark, rows) == {1: 2.0, 2: None, 3: 5e299}


def test_mean_avoids_cancellation_error_and_overflow(spark):
    groups = {
        1e11: [1e30, 3e11, -1e30],
        1.7e308: [1.7e308, 1.7e308],
        0.25: [1.5e35, -1.4e35, -1e34, 1.0],
        0.0313: [123456789012.5625, -123456789012.5],
        -0.1: [1e300, -1e300, -0.3],
        9e35: [9e35] * 256,
    }
    rows = [
        (key, value) for key, values in enumerate(groups.values()) for value in values
    ]
    assert compute_means_per_key(spark, rows) == dict(enumerate(groups))


def test_percent_rounds_exact_fraction_half_up(spark):
    counts_df = create_local_dataframe(
        spark, [(1, 800), (1, 3), (2, 3), (0, 5), (0, 0)], "part bigint, whole bigint"
    )
    percentages = counts_df.select(
        rounded_percent(counts_df.part, counts_df.whole)
    ).collect()
    assert [percent for (percent,) in percentages] == [0.13, 33.33, 66.67, 0.0, None]


def test_population_std_is_exactly_zero_for_constant_values(spark):
    rows = (
        [(1, 0.1)] * 7
        + [(2, float(value)) for value in (2, 4, 4, 4, 5, 5, 7, 9)]
        + [(3, None)]
    )
    std_df = (
        create_local_dataframe(spark, rows, "key int, value double")
        .groupBy("key")
        .agg(population_std("value"))
    )
    assert dict(std_df.collect()) == {1: 0.0, 2: 2.0, 3: None}
