"""Integration tests for jobs that share an output directory and consume each other's results."""

import math
from dataclasses import replace

import pytest

from hazeline.plans.ingest.readings import READINGS, store_routed_readings
from hazeline.plans.monitoring.gates import quality_gate, retrain_due
from hazeline.plans.serving import accuracy, predictions
from hazeline.plans.serving.loop import PREDICTIONS, ingest_serve_report
from hazeline.plans.training.linear_studies import fit_station_models
from hazeline.streaming.ordered import stream_block_metrics, stream_forecast
from tests.plans.test_serving import LAST_VALUE_PLUS_ONE_COEFS, model
from tests.rows import at, write_input_file, frame, collect_sorted, message, reading


def wave(minute: int) -> float:
    return 10 + 5 * math.sin(minute / 3)


@pytest.mark.parametrize("first_id", [0, 2**63 - 100])
def test_downstream_jobs_include_readings_that_arrive_after_ingest(
    spark, data_dir, out_dir, store, first_id
):
    write_input_file(
        data_dir, "processed_readings", [reading(first_id + i, i) for i in range(10)]
    )
    write_input_file(data_dir, "raw_messages", [message(i, i) for i in range(10, 18)])
    assert store_routed_readings(spark, data_dir, out_dir).count() == 8
    write_input_file(
        data_dir,
        "processed_readings",
        [reading(first_id + i, i + 8) for i in range(10, 60)],
    )
    assert collect_sorted(quality_gate(spark, data_dir, out_dir), "total_rows") == [
        (68,)
    ]
    assert collect_sorted(
        stream_block_metrics(spark, data_dir, out_dir), "last_at"
    ) == [(at(59),)]
    assert collect_sorted(store[READINGS].read(), "measured_at") == [
        (at(i),) for i in range(68)
    ]
    assert collect_sorted(quality_gate(spark, data_dir, out_dir), "total_rows") == [
        (68,)
    ]


def test_forecast_reports_include_streaming_forecasts(spark, data_dir, out_dir):
    write_input_file(
        data_dir, "processed_readings", [reading(i, i, pm25=float(i)) for i in range(9)]
    )
    write_input_file(
        data_dir, "served_models", [model(1, 0, LAST_VALUE_PLUS_ONE_COEFS)]
    )
    for table_name in ("predictions", "model_runs"):
        write_input_file(data_dir, table_name, [])
    stream_forecast(spark, data_dir, out_dir)
    for job, column, expected_values in [
        (predictions.prediction_errors, "pm25_error", [0, 0, 0]),
        (predictions.recent_predictions, "predicted_at", [at(5), at(6), at(7)]),
        (predictions.latest_prediction, "pm25_predicted", [8]),
        (accuracy.forecast_metrics, "used_rows", [3]),
        (accuracy.forecast_skill, "used_rows", [2]),
        (accuracy.forecast_category_confusion, "forecasts", [3]),
        (accuracy.live_vs_holdout_error, "used_rows", [3]),
        (accuracy.approx_error_bands, "forecasts", [3, 3]),
    ]:
        assert collect_sorted(job(spark, data_dir, out_dir), column) == list(
            zip(expected_values)
        )


def test_next_report_includes_new_readings_from_either_input(
    spark, data_dir, out_dir, store
):
    write_input_file(
        data_dir, "served_models", [model(1, 0, LAST_VALUE_PLUS_ONE_COEFS)]
    )
    write_input_file(
        data_dir,
        "predictions",
        [{"id": 5, "station_id": 1, "measured_at": at(6), "model_version": "1"}],
    )
    for reading_ids, message_ids, expected_new_rows in [
        (range(6), [6], 1),
        ([7], [7, 8], 3),
        ([], [], 3),
    ]:
        write_input_file(
            data_dir, "processed_readings", [reading(i, i) for i in reading_ids]
        )
        write_input_file(data_dir, "raw_messages", [message(i, i) for i in message_ids])
        assert collect_sorted(
            ingest_serve_report(spark, data_dir, out_dir), "earlier_rows", "new_rows"
        ) == [(1, expected_new_rows)]
    assert len(set(collect_sorted(store[PREDICTIONS].read(), "id"))) == 4
