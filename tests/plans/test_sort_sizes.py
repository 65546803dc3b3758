"""Check that the ledger and block metrics scale by task count rather than task size, with unchanged results."""

import math
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.operators.series import OrderedSeries
from hazeline.operators.skew import SORT_ROWS_SETTING
from hazeline.operators.slices import SLICE
from tests.plans.test_serving import model
from tests.rows import frame, reading
from tests.settings import changed_settings


def test_skewed_station_is_split_into_slices_below_sort_row_limit(spark, as_if_huge):
    df = spark.range(40_000).select(F.lit(1).alias("station_id"), "id")
    with changed_settings(spark, {SORT_ROWS_SETTING: "1000"}):
        series = OrderedSeries.of(df, ["station_id"], ["id"], scaled=True)
    assert series.frame.groupBy(SLICE).count().agg(F.max("count")).first()[0] < 1000
