"""Tests common to all jobs: CLI registration, empty input handling and query plan efficiency."""

import inspect
from datetime import date
from pathlib import Path

import pytest

from hazeline.cli import build_parser, discover_jobs
from hazeline.functions.times import is_in_date_range
from hazeline.plans.summaries.daily import aggregate_daily_metrics
from hazeline.plans.summaries.indices import aqi_scale_comparison
from hazeline.schemas import INPUT_SCHEMAS
from hazeline.sources.inputs import read_input
from tests.comparing import get_physical_plan
from tests.rows import write_input_file

JOBS = discover_jobs()


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    input_dir = str(tmp_path_factory.mktemp("empty"))
    for table_name in INPUT_SCHEMAS:
        write_input_file(input_dir, table_name, [])
    Path(input_dir, "person_messages").mkdir()
    return input_dir


@pytest.mark.parametrize("name", list(JOBS))
def test_job_succeeds_on_empty_tables(spark, empty_dir, out_dir, name):
    expected_row_counts = {
        "seed_thresholds": 6,
        "limit_comparison": 6,
        "measure_stats": 6,
        "register_catalog_columns": 28,
    }
    expected_row_counts |= {"catalog_outputs": 10, "catalog_store": 10}
    available_options = {
        "out_dir": out_dir,
        "start": date(2025, 3, 22),
        "end": date(2025, 3, 30),
    }
    job_options = {
        option: available_options[option]
        for option in available_options.keys()
        & inspect.signature(JOBS[name]).parameters
    }
    assert len(
        JOBS[name](spark, empty_dir, **job_options).collect()
    ) == expected_row_counts.get(name, 0)


def test_cli_lists_all_jobs_and_enforces_required_options():
    parser = build_parser()
    assert all(name in parser.format_help() for name in JOBS)
    with pytest.raises(SystemExit):
        parser.parse_args(
            ["backfill_retrain", "--data-dir", "data", "--start", "2025-03-22"]
        )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("reading_aqi", 0),
        ("quality_gate", 1),
        ("training_samples", 1),
        ("warning_episodes", 1),
        ("stuck_sensor_runs", 1),
    ],
)
def test_jobs_on_largest_table_shuffle_at_most_once_and_avoid_python_udfs(
    spark, small_dir, name, shuffles
):
    plan = get_physical_plan(JOBS[name](spark, small_dir))
    assert plan.count("Exchange") == shuffles
    assert "Python" not in plan


def test_scans_prune_columns_and_push_down_date_filters(spark, small_dir):
    assert "ReadSchema: struct<pm10:double,pm25:double>" in get_physical_plan(
        aqi_scale_comparison(spark, small_dir)
    )
    date_filter = is_in_date_range("measured_at", date(2025, 3, 22), date(2025, 3, 22))
    plan = get_physical_plan(
        aggregate_daily_metrics(
            read_input(spark, small_dir, "raw_readings").where(date_filter)
        ),
        "formatted",
    )
    assert "LessThan(measured_at,2025-03-23" in plan
