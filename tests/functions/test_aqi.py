import math

from pyspark.sql import functions as F

from hazeline.functions.aqi import breakpoint_aqi, aqi_category, ratio_aqi, sub_index
from hazeline.plans.summaries.indices import with_aqi
from hazeline.sources.inputs import create_local_dataframe
from tests.rows import evaluate_expression

# (pm25, pm10, expected breakpoint AQI, expected ratio AQI), calculated by hand.
AQI_CASES = [
    (0.0, 0.0, 0, 0),
    (3.0, 0.0, 12, 8),
    (12.0, 54.0, 50, 72),
    (12.1, 55.0, 51, 73),
    (12.05, 54.5, None, 72),
    (12.05, 100.0, 73, 133),
    (40.0, 20.0, 112, 114),
    (500.4, 604.0, 500, 500),
    (600.0, 20.0, 19, 500),
    (-1.0, -1.0, None, -1),
    (-1e12, -1e12, None, None),
    (1e308, 0.0, 0, 500),
    (None, 100.0, 73, None),
    (math.nan, 100.0, 73, None),
    (math.inf, math.inf, None, None),
]


def test_breakpoint_and_ratio_aqi_handle_boundaries_gaps_and_out_of_range_values(spark):
    df = create_local_dataframe(
        spark, [case[:2] for case in AQI_CASES], "pm25 double, pm10 double"
    )
    result_df = df.select(breakpoint_aqi("pm25", "pm10"), ratio_aqi("pm25", "pm10"))
    assert [tuple(row) for row in result_df.collect()] == [
        case[2:] for case in AQI_CASES
    ]


def test_category_upper_bounds_are_inclusive(spark):
    expected = {
        -1: "Good",
        50: "Good",
        51: "Moderate",
        100: "Moderate",
        150: "Unhealthy for Sensitive Groups",
        200: "Unhealthy",
        300: "Very Unhealthy",
        301: "Hazardous",
        None: None,
    }
    assert evaluate_expression(
        spark, lambda _: aqi_category("input"), "int", expected
    ) == list(expected.values())


def test_sub_index_accepts_custom_breakpoints(spark):
    custom_index = sub_index("input", [(0.0, 10.0)], [(100, 200)])
    assert evaluate_expression(
        spark, lambda _: custom_index, "double", [0.0, 5.0, 11.0]
    ) == [100, 150, None]


def test_value_outside_breakpoint_ranges_flags_aqi_as_partial(spark):
    df = create_local_dataframe(
        spark, [(600.0,), (12.05,), (8.0,), (None,), (math.nan,)], "pm25 double"
    )
    flags = with_aqi(df.withColumn("pm10", F.lit(20.0))).select("aqi_partial").collect()
    assert [flag for (flag,) in flags] == [True, True, False, False, False]
