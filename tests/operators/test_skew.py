import pytest
from pyspark.sql import functions as F

from hazeline.operators.skew import (
    ensure_parallelism,
    fanout_join,
    compute_key_stats,
    lookup_join,
)
from tests.comparing import assert_same_rows, get_physical_plan
from tests.settings import changed_settings


@pytest.fixture
def rows(spark):
    return spark.range(600).select(
        "id", F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id") % 50).alias("key")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_matches_plain_join(spark, rows, either_size, how):
    lookup_df = spark.range(40).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("found")
    )
    assert_same_rows(
        lookup_join(rows, lookup_df, ["key"], how), rows.join(lookup_df, "key", how)
    )


def test_lookup_join_is_salted_when_too_large_to_broadcast(spark, rows, as_if_huge):
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(
            lookup_join(rows, spark.range(40).toDF("key"), ["key"])
        )
    (join_line,) = (line for line in plan.splitlines() if "SortMergeJoin" in line)
    assert "_salt" in join_line


def test_fanout_join_matches_plain_join_with_skew_on_either_side(
    spark, rows, either_size
):
    right_df = spark.range(300).select(
        F.col("id").alias("other"), F.least(F.col("id") % 30, F.lit(3)).alias("key")
    )
    expected_df = rows.join(right_df, "key")
    assert_same_rows(
        fanout_join(rows, right_df, "key", expected_df.count()), expected_df
    )


def test_skew_is_detected_only_when_a_key_exceeds_row_threshold(rows, as_if_huge):
    assert compute_key_stats(rows, ["key"]).skewed
    assert compute_key_stats(rows, ["key"]).share < 400
    assert not compute_key_stats(rows, ["id"]).skewed
    assert not compute_key_stats(rows.limit(0), ["key"]).skewed


def test_ensure_parallelism_only_repartitions_inputs_with_few_partitions(spark):
    assert (
        ensure_parallelism(spark.range(9, numPartitions=1)).rdd.getNumPartitions() == 4
    )
    assert "Exchange" not in get_physical_plan(
        ensure_parallelism(spark.range(9, numPartitions=3))
    )
