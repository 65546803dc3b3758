from datetime import date, timedelta

import pytest

from hazeline.functions.times import utc_now
from hazeline.plans.summaries.daily import (
    DAILY_METRICS,
    daily_aqi,
    daily_metrics_upsert,
    nightly_aqi,
)
from hazeline.plans.summaries.hourly import diurnal_profile
from hazeline.plans.summaries.profiles import (
    approx_measure_percentiles,
    describe_measures,
    measure_stats,
)
from hazeline.schemas import MEASURES
from tests.rows import at, write_input_file, frame, collect_sorted, observation, reading


def test_nightly_aqi_defaults_to_yesterday_and_skips_write_for_empty_date(
    spark, data_dir, out_dir, store
):
    now = utc_now()
    rows = [
        observation(
            days_ago,
            0,
            "pm25",
            3.0 * days_ago,
            measured_at=now - timedelta(days=days_ago),
        )
        for days_ago in range(3)
    ]
    write_input_file(data_dir, "raw_readings", rows)
    assert nightly_aqi(spark, data_dir, out_dir, date(2000, 1, 1)).isEmpty()
    assert not store[DAILY_METRICS].exists()
    nightly_aqi(spark, data_dir, out_dir)
    assert collect_sorted(store[DAILY_METRICS].read(), "avg_pm25", "aqi") == [(3.0, 12)]


def test_daily_aqi_rerun_replaces_existing_rows(spark, data_dir, out_dir):
    for row_id, value in enumerate((5.0, 7.0)):
        write_input_file(
            data_dir, "raw_readings", [observation(row_id, 0, "pm25", value)]
        )
        daily_df = daily_aqi(spark, data_dir, out_dir)
    assert collect_sorted(daily_df, "avg_pm25") == [(6.0,)]


@pytest.mark.parametrize("runs", [1, 2])
def test_daily_metrics_upsert_only_updates_days_with_late_rows(
    spark, data_dir, out_dir, store, runs
):
    on_time_rows = [
        observation(station, 0, "pm25", 6.0, station_id=station, loaded_at=at(1439))
        for station in (1, 2)
    ]
    late_rows = [
        observation(
            10 + station, 0, "pm25", 12.0, station_id=station, loaded_at=at(1440)
        )
        for station in (2, 3)
    ]
    write_input_file(data_dir, "raw_readings", on_time_rows + late_rows)
    for _ in range(runs):
        result_df = daily_metrics_upsert(spark, data_dir, out_dir)
    assert collect_sorted(result_df, "station_id", "outcome", "aqi_before", "aqi") == [
        (1, "kept", 25, 25),
        (2, "replaced", 25, 38),
        (3, "inserted", None, 50),
    ]
    computed_at = dict(
        collect_sorted(
            store[DAILY_METRICS].read(stamped=True), "station_id", "computed_at"
        )
    )
    assert computed_at[1] < computed_at[2] == computed_at[3]


@pytest.mark.parametrize("job", [measure_stats, approx_measure_percentiles])
def test_station_and_network_stats_use_single_scan(spark, small_dir, capsys, job):
    job(spark, small_dir).explain()
    assert capsys.readouterr().out.count("FileScan") == 1


def test_describe_measures_returns_network_rows_for_empty_input(spark):
    stats_df = describe_measures(frame(spark, "processed_readings", []))
    assert collect_sorted(stats_df, "station_id", "row_count", "mean_value") == [
        (None, 0, None)
    ] * len(MEASURES)


def test_diurnal_profile_weights_repeated_values_using_preaggregated_counts(
    spark, data_dir
):
    minutes_and_values = [
        (0, 1.0),
        (1, 1.0),
        (1440, 1.0),
        (1441, 9.0),
        (2880, float("nan")),
    ]
    write_input_file(
        data_dir,
        "processed_readings",
        [reading(minute, minute, pm25=value) for minute, value in minutes_and_values],
    )
    profile_df = diurnal_profile(spark, data_dir)
    assert collect_sorted(
        profile_df, "readings", "day_count", "mean_pm25", "median_pm25", "max_pm25"
    ) == [(4, 2, 3.0, 1.0, 9.0)]
    assert not any("processed_readings" in path for path in profile_df.inputFiles())
