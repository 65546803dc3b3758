"""Tests for reading CSV exports from a directory. The malformed files are synthetic."""

from pathlib import Path

from hazeline.plans.ingest.observations import EXPORT_PROBLEMS, load_history
from hazeline.sources.exports import CsvExports
from tests.rows import at, collect_sorted

NOON = "2025-03-22T12:00:00"


def write_exports(export_dir: Path, files: list[tuple[int, str | None]]) -> str:
    for index, (station_id, content) in enumerate(files):
        path = export_dir / f"station_id={station_id}" / f"{index}.csv"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes((content or "").encode())
    return str(export_dir)


def test_parses_each_file_with_its_own_header_and_reports_errors(
    spark, tmp_path, store
):
    file_contents = [
        f'\ufeffvalue,note,"parameter",datetimeUtc\r\n5,"a, ""b"", c",pm25,{NOON}Z\r\n\r\nNA,,pm25,{NOON}Z\r\n',
        f'datetimeUtc,parameter,value\n2025-03-22T13:00:00+01:00,"pm25","7"\n"cut off\n{NOON},o3,1\n{NOON},um003,3',
        f"datetimeUtc,parameter\n{NOON},pm25",
        f"a preamble\ndatetimeUtc,parameter,value\n{NOON},pm25,100",
        "",
        f"datetimeUtc,parameter,value\n{NOON}.0000004Z,pm25,6",
    ]
    exports = CsvExports.in_folder(
        spark,
        write_exports(
            tmp_path / "all exports", [(4, content) for content in file_contents]
        ),
    )
    assert collect_sorted(
        load_history(exports, store), "station_id", "measured_at", "pm25", "pm003"
    ) == [(4, at(720), 6, 3)]
    problems = collect_sorted(store[EXPORT_PROBLEMS].read(), "file", "problem", "lines")
    assert [(Path(file).name, *rest) for file, *rest in problems] == [
        ("0.csv", "bad_value", 1),
        ("1.csv", "bad_time", 1),
        ("1.csv", "unknown_parameter", 1),
        ("2.csv", "unreadable_file", None),
        ("3.csv", "unreadable_file", None),
        ("4.csv", "unreadable_file", None),
    ]


def test_listing_many_station_directories_uses_bounded_task_count(spark, tmp_path):
    files = [
        (station_id, f"datetimeUtc,parameter,value\n{NOON},pm25,1")
        for station_id in range(100)
    ]
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        exports = CsvExports.in_folder(
            spark, write_exports(tmp_path / "exports", files)
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert collect_sorted(exports.lines, "station_id") == [
        (station_id,) for station_id in range(100)
    ]
    (listing_stage_id,) = tracker.getJobInfo(
        min(tracker.getJobIdsForGroup("listing"))
    ).stageIds
    assert tracker.getStageInfo(listing_stage_id).numTasks == 4 * sc.defaultParallelism
