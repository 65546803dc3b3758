"""Tests for the output and idempotency of the ingest jobs. The malformed payloads are synthetic."""

import json
from pathlib import Path

import pytest

from hazeline.plans.ingest.cycle import ingest_cycle
from hazeline.plans.ingest.people import ADULT_FILTER_COUNTS, filter_enrich_messages
from hazeline.plans.ingest.polls import REJECTED_POLLS, fetch_and_publish
from hazeline.plans.ingest.readings import (
    ANOMALIES,
    READINGS,
    store_routed_readings,
    deduplicate_readings,
)
from tests.rows import at, write_input_file, frame, collect_sorted, message, reading
from tests.settings import stopping_before


def make_location_payload(
    fetch_id: int, minutes: float, sensor_parameters: dict[int, str]
) -> dict:
    sensors = [
        {"id": sensor_id, "parameter": {"name": name}}
        for sensor_id, name in sensor_parameters.items()
    ]
    body = json.dumps({"results": [{"sensors": sensors}]})
    return {
        "fetch_id": fetch_id,
        "station_id": 1,
        "fetched_at": at(minutes),
        "body": body,
    }


def poll(poll_id: int, minutes: float, results: list | None) -> dict:
    return {
        "poll_id": poll_id,
        "station_id": 1,
        "polled_at": at(minutes),
        "body": json.dumps({"results": results}),
    }


def test_poll_is_published_once_with_sensor_mapping_as_of_poll_time(
    spark, data_dir, out_dir, store
):
    values = [
        {"sensorsId": 1, "value": 5},
        {"sensorsId": 0, "sensorId": 1, "value": 0},
        {"sensorsId": 1},
    ]
    invalid_polls = [
        poll(4, 30, []),
        poll(5, 30, None),
        poll(6, 30, values) | {"body": '{"results": [{"value": NaN}]}'},
    ]
    write_input_file(
        data_dir,
        "location_payloads",
        [
            make_location_payload(1, 10, {1: "pm25"}),
            make_location_payload(2, 20, {1: "um003"}),
        ],
    )
    for _ in range(2):
        write_input_file(
            data_dir,
            "latest_payloads",
            [
                poll(1, 9, values),
                poll(2, 19, values),
                poll(3, 20, values),
                *invalid_polls,
            ],
        )
        published = fetch_and_publish(spark, data_dir, out_dir)
    assert collect_sorted(published, "poll_id", "pm25", "pm003") == [
        (1, None, None),
        (2, 0, None),
        (3, None, 0),
    ]
    reasons = collect_sorted(store[REJECTED_POLLS].read(), "poll_id", "reason")
    assert reasons == [(4, "empty"), (5, "no_results"), (6, "malformed")]


def test_store_readings_resumes_after_failure_and_keeps_existing_rows(
    spark, data_dir, out_dir, store
):
    write_input_file(data_dir, "processed_readings", [reading(40, 0, pm25=1.0)])
    write_input_file(
        data_dir,
        "raw_messages",
        [message(1, 0), message(2, 2), message(3, 4, pm25=99, rh=None)],
    )
    with stopping_before(ANOMALIES):
        store_routed_readings(spark, data_dir, out_dir)
    write_input_file(data_dir, "raw_messages", [message(4, 6)])
    store_routed_readings(spark, data_dir, out_dir)
    readings = store[READINGS].read()
    assert collect_sorted(readings, "measured_at", "pm25") == [
        (at(0), 1),
        (at(2), 8),
        (at(6), 8),
    ]
    assert len(set(collect_sorted(readings, "id"))) == 3
    assert collect_sorted(
        store[ANOMALIES].read(), "pm25", "rh", "failed_parameter", "severity"
    ) == [(99, None, None, None)]


@pytest.mark.parametrize(
    ("second", "conflicting"), [(float("nan"), False), (50.0, True)]
)
def test_duplicates_conflict_only_if_a_measure_differs(spark, second, conflicting):
    duplicates_df = frame(
        spark, "processed_readings", [reading(1, 0, rh=None), reading(2, 0, rh=second)]
    )
    assert collect_sorted(
        deduplicate_readings(duplicates_df), "id", "rh", "copies", "conflicting"
    ) == [(1, None, 2, conflicting)]


def test_filter_enrich_keeps_adults_and_counts_dropped_messages(
    spark, data_dir, out_dir, store
):
    people = [{"name": 'Å "B"', "age": 18, "city": "Lyon"}] * 2 + [
        {"name": "C", "age": 17},
        {"name": "D", "age": 40},
    ]
    messages_dir = Path(data_dir, "person_messages")
    messages_dir.mkdir(parents=True)
    (messages_dir / "messages.json").write_text(
        "\n".join([*map(json.dumps, people), "{cut"])
    )
    expected_message = 'Å "B" from Lyon is an adult'
    assert collect_sorted(
        filter_enrich_messages(spark, data_dir, out_dir), "message"
    ) == [(None,), (expected_message,), (expected_message,)]
    assert tuple(store[ADULT_FILTER_COUNTS].read().first()) == (5, 3, 2)
    (messages_dir / "later.json").write_text(json.dumps(people[0]))
    assert collect_sorted(
        filter_enrich_messages(spark, data_dir, out_dir), "message"
    ) == [(None,), *[(expected_message,)] * 3]
