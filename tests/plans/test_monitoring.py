import math
from datetime import date

import pytest

from hazeline.functions.measures import DEFAULT_LEVELS
from hazeline.plans.monitoring.alerts import find_level_breaches, seed_thresholds
from hazeline.plans.monitoring.gates import backfill_gate, check_new_rows, check_quality
from tests.comparing import assert_same_rows
from tests.rows import at, write_input_file, frame, collect_sorted, reading


def test_quality_gate_fails_only_above_50_percent_nulls(spark):
    def make_readings(
        station_id: int, measure: str, missing_count: int, total_count: int
    ) -> list[dict]:
        return [
            reading(
                i, i, station_id, **{measure: math.nan if i < missing_count else 1.0}
            )
            for i in range(total_count)
        ]

    rows = (
        make_readings(1, "pm25", 1, 2)
        + make_readings(2, "pm25", 2501, 5001)
        + make_readings(3, "pm1", 2, 2)
    )
    results_df = check_quality(
        frame(spark, "processed_readings", rows + make_readings(4, "pm10", 2, 3))
    )
    assert collect_sorted(
        results_df, "station_id", "pm25_null_pct", "passed", "reason"
    ) == [
        (1, 50.0, True, None),
        (2, 50.01, False, "pm25_nulls"),
        (3, 0.0, True, None),
        (4, 0.0, False, "pm10_nulls"),
    ]


def test_reading_at_last_training_time_is_not_counted_as_new(spark):
    readings = frame(
        spark,
        "processed_readings",
        [reading(i, i, station_id) for i in (5, 6) for station_id in (1, 2)],
    )
    training_log = frame(
        spark,
        "training_log",
        [{"id": i, "station_id": i, "trained_at": at(5)} for i in (1, 3)],
    )
    counts = collect_sorted(
        check_new_rows(readings, training_log), "station_id", "new_rows", "due"
    )
    assert counts == [(1, 1, False), (2, 2, True), (3, 0, False)]


@pytest.mark.parametrize("job", [backfill_gate])
def test_backfill_requires_start_and_end_dates(spark, small_dir, job):
    with pytest.raises(ValueError, match="required"):
        job(spark, small_dir, start=date(2025, 3, 22), end=None)


def test_alert_thresholds_are_inclusive(spark):
    rows = [
        reading(i, i, pm25=value) for i, value in enumerate((14.9, 15.0, 35.0, None))
    ]
    breaches = find_level_breaches(
        frame(spark, "processed_readings", rows), DEFAULT_LEVELS
    )
    assert collect_sorted(breaches, "value", "threshold", "severity") == [
        (15, 15, "warning"),
        (35, 35, "danger"),
    ]


def test_seed_thresholds_is_idempotent_and_preserves_existing_values(
    spark, data_dir, out_dir
):
    write_input_file(
        data_dir,
        "thresholds",
        [{"parameter": "pm25", "warning_level": 1.0, "danger_level": 2.0}],
    )
    first_run = seed_thresholds(spark, data_dir, out_dir).toArrow()
    second_run = seed_thresholds(spark, data_dir, out_dir)
    assert_same_rows(second_run, first_run)
    assert first_run.num_rows == 6
    assert collect_sorted(
        second_run.where("NOT inserted"), "parameter", "warning_level"
    ) == [("pm25", 1.0)]
