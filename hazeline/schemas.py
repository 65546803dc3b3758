"""Measure names and input table schemas. All timestamps are UTC, stored without a time zone."""

MEASURES = ("pm1", "pm10", "pm25", "rh", "temperature", "pm003")
PARTICLE_MASSES = ("pm1", "pm10", "pm25")
POLLUTANTS = ("pm25", "pm10")

MEASURE_COLUMNS = ", ".join(f"{measure} double" for measure in MEASURES)
READING_KEY = ("station_id", "measured_at")

INPUT_SCHEMAS = {
    "location_payloads": "fetch_id bigint, station_id bigint, fetched_at timestamp_ntz, body string",
    "latest_payloads": "poll_id bigint, station_id bigint, polled_at timestamp_ntz, body string",
    "raw_messages": "message_id bigint, station_id bigint, appended_at timestamp_ntz, payload string",
    "processed_readings": f"id bigint, station_id bigint, measured_at timestamp_ntz, {MEASURE_COLUMNS}",
    "raw_readings": """id bigint, station_id bigint, measured_at timestamp_ntz, parameter string, value double,
        loaded_at timestamp_ntz""",
    "history_files": "file_id bigint, station_id bigint, file_name string, content string",
    "predictions": """id bigint, station_id bigint, predicted_at timestamp_ntz, measured_at timestamp_ntz,
        pm25_predicted double, pm10_predicted double, pm25_actual double, pm10_actual double, model_version string""",
    "training_log": "id bigint, station_id bigint, trained_at timestamp_ntz, rows_used int",
    "model_runs": """run_id string, training_id bigint, station_id bigint, model_name string, algorithm string,
        data_source string, started_at timestamp_ntz, rmse double, mae double""",
    "served_models": """model_id bigint, station_id bigint, model_version int, promoted_at timestamp_ntz,
        pm25_coef array<double>, pm10_coef array<double>""",
    "catalog_lineage": """id bigint, source_asset string, target_asset string, transform_note string,
        created_at timestamp_ntz""",
    "thresholds": "parameter string, warning_level double, danger_level double, units string",
}
