"""Connector and shared directory tests that do not require a Kafka broker, a database or a cluster."""

import json
from pathlib import Path
from unittest.mock import MagicMock, patch

import pytest
from pyspark.sql import functions as F
from hazeline.plans.ingest.readings import store_routed_readings
from hazeline.sources import jdbc, kafka
from hazeline.sources.folders import (
    create_scratch_dir,
    ensure_checkpoint_dir,
    temporary_folder,
)
from hazeline.sources.inputs import create_local_dataframe
from hazeline.sources.jdbc import append_database_table, read_database_table
from hazeline.sources.kafka import from_kafka_records
from tests.rows import at, write_input_file, frame, collect_sorted, message, reading
from tests.settings import changed_settings


def test_from_kafka_records_assigns_unique_id_station_and_utc_timestamp(spark):
    rows = [(b"8", b"{}", 0, 1), (None, b"{}", 1, 0), (b"?", b"{}", 1, 1)]
    records_df = create_local_dataframe(
        spark, rows, "key binary, value binary, partition int, offset bigint"
    )
    messages_df = from_kafka_records(
        records_df.withColumn(
            "timestamp", F.lit("2025-03-22T00:00:00Z").cast("timestamp")
        ),
        5,
    )
    message_ids, station_ids, timestamps = zip(
        *messages_df.select("message_id", "station_id", "appended_at").collect()
    )
    assert len(set(message_ids)) == 3
    assert message_ids[1] < message_ids[2]
    assert station_ids == (8, 5, 5)
    assert set(timestamps) == {at(0)}


def test_job_uses_sources_and_sinks_from_session_config(spark, data_dir):
    write_input_file(
        data_dir, "raw_messages", [message(1, 0), message(2, 2), message(3, 4, pm25=99)]
    )
    endpoints = {
        "spark.hazeline.source.raw_messages": f"{data_dir}/raw_messages.parquet",
        "spark.hazeline.source.processed_readings": "jdbc:example#readings",
        "spark.hazeline.sink.anomalies": "kafka://broker.example:9092/alerts",
    }
    database_df = frame(spark, "processed_readings", [reading(1, 0)])
    with (
        changed_settings(spark, endpoints),
        patch.object(
            jdbc, "read_database_table", return_value=database_df
        ) as mock_read,
        patch.object(kafka, "publish") as mock_publish,
    ):
        assert collect_sorted(
            store_routed_readings(spark, "nowhere"), "measured_at"
        ) == [(at(2),), (at(4),)]
    assert mock_read.call_args.args[1:3] == ("jdbc:example", "readings")
    published_df, *destination = mock_publish.call_args.args
    assert (collect_sorted(published_df, "pm25"), destination) == (
        [(99,)],
        ["broker.example:9092", "alerts"],
    )


def test_jdbc_read_is_partitioned_by_id_range():
    mock_spark = MagicMock()
    mock_spark.read.jdbc.return_value.first.return_value = (10, 90)
    read_database_table(mock_spark, "jdbc:example", "readings", connections=4)
    assert mock_spark.read.jdbc.call_args.args == (
        "jdbc:example",
        "readings",
        "id",
        10,
        90,
        4,
    )


def test_jdbc_append_limits_connection_count():
    mock_df = MagicMock()
    append_database_table(mock_df, "jdbc:example", "readings", connections=4)
    *write_args, options = mock_df.write.jdbc.call_args.args
    assert (*write_args, options["numPartitions"]) == (
        "jdbc:example",
        "readings",
        "append",
        "4",
    )


def test_temporary_folder_removes_only_its_own_directory_on_exit(spark):
    scratch_dir = create_scratch_dir(spark)
    with temporary_folder(spark) as temp_dir:
        spark.range(3).write.parquet(f"{temp_dir}/rows")
    assert not Path(temp_dir).exists()
    assert Path(scratch_dir).exists()


def test_scratch_dir_is_created_under_configured_checkpoint_dir(spark):
    assert create_scratch_dir(spark).startswith(spark.conf.get("spark.checkpoint.dir"))


def test_ensure_checkpoint_dir_raises_on_cluster_when_not_configured():
    mock_spark = MagicMock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(mock_spark)
