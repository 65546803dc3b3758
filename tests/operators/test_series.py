"""Compare OrderedSeries window operations with plain Python results, with and without slicing the hot key."""

import re
from itertools import groupby
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from hazeline.operators.reuse import checkpointed
from hazeline.operators.series import MAX, MIN, LAST_NON_NULL, SUM, OrderedSeries
from hazeline.operators.slices import SliceOverlap
from hazeline.sources.inputs import create_local_dataframe
from tests.comparing import get_physical_plan
from tests.rows import collect_sorted
from tests.settings import changed_settings

COLUMNS = "key int, time int, id int, value int"


def make_random_rows(count: int = 300) -> list[tuple]:
    """Generate rows skewed toward one key, with many tied times and frequent null or repeated values."""
    rng = Random(3)
    return [
        (
            rng.choice([0, 0, 0, 0, 1, row_id]),
            rng.choice([20, rng.randrange(40)]),
            row_id,
            rng.choice([None, 1, 2]),
        )
        for row_id in range(count)
    ]


def compute_expected_by_id(compute) -> dict:
    """Map each row id to ``compute(rows, index)``, given its key's ordered rows and its index among them."""
    groups = [
        list(rows)
        for _, rows in groupby(sorted(make_random_rows()), lambda row: row[0])
    ]
    return {
        row[2]: compute(rows, index)
        for rows in groups
        for index, row in enumerate(rows)
    }


def values(rows: list[tuple]) -> list[int]:
    return [value for *_, value in rows if value is not None]


def collect_by_id(series: OrderedSeries, *columns: str) -> dict:
    return {
        row_id: tuple(results)
        for row_id, *results in series.rows.select("id", *columns).collect()
    }


@pytest.fixture
def series(spark, either_size) -> OrderedSeries:
    return OrderedSeries.of(
        create_local_dataframe(spark, make_random_rows(), COLUMNS),
        ["key"],
        ["time", "id"],
    )


def test_row_numbering(series):
    numbered = series.numbered("position", "length")
    assert collect_by_id(numbered, "position", "length") == compute_expected_by_id(
        lambda rows, index: (index + 1, len(rows))
    )


def test_running_aggregates(series):
    def expected_aggregates(rows, index):
        before = values(rows[:index])
        up_to_current = values(rows[: index + 1])
        from_current = values(rows[index:])
        return (
            sum(up_to_current) or None,
            min(before, default=None),
            max(from_current, default=None),
            next(iter(from_current), None),
        )

    value = F.col("value")
    aggregated = (
        series.running(SUM, {"total": value})
        .running(MIN, {"lowest": value}, inclusive=False)
        .running(MAX, {"highest": value}, backward=True)
        .running(LAST_NON_NULL, {"next": value}, backward=True)
    )
    assert collect_by_id(
        aggregated, "total", "lowest", "highest", "next"
    ) == compute_expected_by_id(expected_aggregates)


@pytest.mark.parametrize("direction", [-1, 1])
def test_neighbours_preserve_nulls_and_span_short_slices(series, direction):
    def expected_neighbours(rows, index):
        indices = (index + direction * offset for offset in range(1, 13))
        return tuple(rows[i][3] if 0 <= i < len(rows) else None for i in indices)

    columns = [f"neighbour{offset}" for offset in range(1, 13)]
    assert collect_by_id(
        series.neighbours(F.col("value"), columns, ahead=direction > 0), *columns
    ) == compute_expected_by_id(expected_neighbours)


@pytest.mark.parametrize("spacing", [1, 3, 70])
def test_overlapping_slices_give_correct_shifts_without_double_counting(
    spark, either_size, spacing
):
    def expected_shifts_and_counts(rows, index):
        sides = rows[:index], rows[index + 1 :]
        before, after = (
            [row[3] for row in side if row[2] % spacing == 0] for side in sides
        )
        return (
            *(before[::-1] + [None] * 25)[:25],
            *(after + [None] * 2)[:2],
            index + 1,
            len(rows),
        )

    neighbour_filter = F.col("id") % spacing == 0 if spacing > 1 else None
    series = OrderedSeries.of(
        create_local_dataframe(spark, make_random_rows(), COLUMNS),
        ["key"],
        ["time", "id"],
        SliceOverlap(25, 2, neighbour_filter),
    )
    shifts = {
        f"shift{i}": series.shifted(F.col("value"), offset)
        for i, offset in enumerate([*range(-1, -26, -1), 1, 2])
    }
    result = series.numbered("position", "length").with_columns(shifts)
    assert collect_by_id(
        result, *shifts, "position", "length"
    ) == compute_expected_by_id(expected_shifts_and_counts)


def test_shift_beyond_overlap_raises_regardless_of_data_size(spark):
    series = OrderedSeries.of(
        create_local_dataframe(spark, make_random_rows(), COLUMNS),
        ["key"],
        ["time", "id"],
        SliceOverlap(before=1),
    )
    for input_series, offset in (
        (series, -2),
        (series, 1),
        (series.where(F.col("value") > 0), -1),
    ):
        with pytest.raises(ValueError, match="reach"):
            input_series.shifted(F.col("value"), offset)


def test_sparse_neighbours_are_found_when_sampling_misses_them(spark, as_if_huge):
    df = spark.range(60_000).select(F.lit(0).alias("key"), "id")
    is_neighbour = F.col("id") % 9_000 == 0
    series = OrderedSeries.of(
        df, ["key"], ["id"], SliceOverlap(2, 1, among=is_neighbour)
    )
    offsets = {"second_last": -2, "last": -1, "next": 1}
    shifted_df = series.with_columns(
        {name: series.shifted(F.col("id"), offset) for name, offset in offsets.items()}
    ).rows
    assert shifted_df.count() == 60_000
    neighbour_ids = [None, *range(0, 60_000, 9_000), None]
    actual = collect_sorted(
        shifted_df.where(~is_neighbour).select(*offsets).distinct(), *offsets
    )
    assert actual == list(zip(neighbour_ids, neighbour_ids[1:], neighbour_ids[2:]))


def test_nearest_at_other_time_skips_ties_and_nulls(series):
    def expected_nearest(rows, index):
        earlier = values([row for row in rows if row[1] < rows[index][1]])
        later = values([row for row in rows if row[1] > rows[index][1]])
        return next(reversed(earlier), None), next(iter(later), None)

    value = F.col("value")
    result = series.nearest_at_other_time("earlier", value).nearest_at_other_time(
        "later", value, ahead=True
    )
    assert collect_by_id(result, "earlier", "later") == compute_expected_by_id(
        expected_nearest
    )


def test_runs_ignore_filtered_out_rows(series):
    runs = series.where(F.col("value").isNotNull()).runs("run", ["value"])
    expected = compute_expected_by_id(
        lambda rows, index: rows[index][3]
        and (len(list(groupby(values(rows[: index + 1])))),)
    )
    assert collect_by_id(runs, "run") == {
        row_id: run for row_id, run in expected.items() if run
    }


def test_hot_key_is_split_across_partitions_when_times_are_tied(spark, as_if_huge):
    df = (
        spark.range(20_000)
        .select(F.lit(0).alias("key"), F.lit(0).alias("time"), "id")
        .checkpoint()
    )
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = (
            OrderedSeries.of(df, ["key"], ["time", "id"]).numbered("position").rows
        )
        correct_count = F.count_if(F.col("position") == F.col("id") + 1)
        partition_counts = (
            numbered_df.withColumn("task", F.spark_partition_id())
            .groupBy("task")
            .agg(correct_count)
            .collect()
        )
    sizes = [size for _, size in partition_counts]
    assert sum(sizes) == 20_000
    assert max(sizes) < 10_000


def test_plan_scales_to_thousands_of_slices(spark, as_if_huge):
    df = spark.range(30_000).select((F.col("id") % 2).alias("key"), "id")
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "1000"}):
        series = OrderedSeries.of(df, ["key"], ["id"], SliceOverlap(before=1))
        lagged_df = series.with_columns(
            {"previous": series.shifted(F.col("id"), -1)}
        ).rows
        assert lagged_df.where(F.col("previous") == F.col("id") - 2).count() == 29_998


def test_nearest_at_other_time_does_not_shuffle_extra_copy_of_value(spark):
    series = OrderedSeries.of(
        create_local_dataframe(spark, make_random_rows(), COLUMNS),
        ["key"],
        ["time", "id"],
    )
    _, before_shuffle = get_physical_plan(
        series.nearest_at_other_time("later", F.struct("id", "value")).rows
    ).split("Exchange")
    assert "_w0" not in before_shuffle


def test_shifts_of_same_column_share_one_window_input(spark):
    overlap = SliceOverlap(before=5, among=F.col("id") % 2 == 0)
    series = OrderedSeries.of(
        create_local_dataframe(spark, make_random_rows(), COLUMNS),
        ["key"],
        ["time", "id"],
        overlap,
    )
    lagged = series.with_columns(
        {f"lag{lag}": series.shifted(F.col("value"), -lag) for lag in range(1, 6)}
    )
    assert set(re.findall(r"_w\d", get_physical_plan(lagged.rows))) == {"_w0"}


def test_cross_slice_correction_filters_unsliced_keys_before_shuffle(spark, as_if_huge):
    series = OrderedSeries.of(
        create_local_dataframe(spark, make_random_rows(), COLUMNS),
        ["key"],
        ["time", "id"],
        SliceOverlap(before=1),
    )
    lagged = series.with_columns({"last": series.shifted(F.col("value"), -1)})
    with patch(
        "hazeline.operators.series.checkpointed", side_effect=checkpointed
    ) as mock_checkpointed:
        lagged.running(SUM, {"total": F.col("last")})
    plan = get_physical_plan(mock_checkpointed.call_args.args[0])
    before_shuffle = plan.rpartition("Exchange hashpartitioning")[2]
    assert "isnotnull(_slice" in before_shuffle
