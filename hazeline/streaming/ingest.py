"""Streaming ingestion of polls and messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hazeline.operators.reuse import cached, checkpointed, run_concurrently
from hazeline.plans.ingest.messages import (
    QUARANTINE,
    decode,
    invalid_messages,
    valid_messages,
)
from hazeline.plans.ingest.polls import (
    POLLED_READINGS,
    parse_polls,
    build_poll_readings,
    publish_polls,
)
from hazeline.plans.ingest.routing import published_readings, route_and_publish
from hazeline.plans.ingest.sensors import sensor_lists
from hazeline.schemas import MEASURE_COLUMNS
from hazeline.sources.inputs import stream_input
from hazeline.sources.store import Store, TableSpec
from hazeline.streaming.runner import start_batches

TYPED_MESSAGES = TableSpec(
    "typed_messages",
    f"message_id bigint, station_id bigint, appended_at timestamp_ntz, measured_at timestamp_ntz, {MEASURE_COLUMNS}",
    key=("message_id",),
    dated_by="measured_at",
)
SENSOR_LISTS = TableSpec(
    "sensor_lists",
    "fetch_id bigint, station_id bigint, fetched_at timestamp_ntz, sensors map<bigint, string>",
)


def start_ingest_stream(
    messages: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Idempotently append each micro-batch's valid messages and quarantine the invalid ones."""

    def write_batch(batch_df: DataFrame, label: str) -> None:
        with cached(decode(batch_df)) as decoded_df:
            run_concurrently(
                store.spark,
                lambda: store[TYPED_MESSAGES].append(valid_messages(decoded_df), label),
                lambda: store[QUARANTINE].insert_absent(invalid_messages(decoded_df)),
            )

    return start_batches(messages, store, "ingest", write_batch, every)


def start_fetch_stream(
    polls: DataFrame, locations: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Publish readings from polls. Each payload in ``locations`` is parsed once, before the polls that follow it.

    Polls are deduplicated against the published log, so duplicates are detected however late they arrive.
    """
    sensors_table = store[SENSOR_LISTS]

    def write_sensor_lists(batch_df: DataFrame, label: str) -> None:
        sensors_table.append(sensor_lists(batch_df), label)

    def publish_batch(batch_df: DataFrame, _: str) -> None:
        parsed_df, _ = run_concurrently(
            store.spark,
            lambda: checkpointed(parse_polls(batch_df)),
            start_batches(
                locations, store, "sensor_lists", write_sensor_lists
            ).awaitTermination,
        )
        polled_sensors = sensors_table.read().join(
            parsed_df.select("station_id").distinct(), "station_id", "left_semi"
        )
        publish_polls(
            parsed_df,
            build_poll_readings(parsed_df, checkpointed(polled_sensors)),
            store,
        )

    return start_batches(polls, store, "fetch", publish_batch, every)


def start_routing_stream(
    messages: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Route and publish readings. Messages must arrive in log order because deduplication keeps the first copy."""
    return start_batches(
        messages,
        store,
        "routing",
        lambda batch_df, _: route_and_publish(batch_df, store),
        every,
    )


def stream_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest new messages into a typed table exactly once, quarantining invalid ones."""
    store = Store(spark, out_dir)
    start_ingest_stream(
        stream_input(spark, data_dir, "raw_messages"), store, every
    ).awaitTermination()
    return store[TYPED_MESSAGES].read()


def stream_fetch_readings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Publish a wide-format reading for each incoming poll, using the station's sensors as of the poll time."""
    store = Store(spark, out_dir)
    polls = stream_input(spark, data_dir, "latest_payloads")
    start_fetch_stream(
        polls, stream_input(spark, data_dir, "location_payloads"), store, every
    ).awaitTermination()
    return store[POLLED_READINGS].read()


def stream_route(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Route each incoming reading to the clean, anomalous or incomplete log, dropping later duplicates."""
    store = Store(spark, out_dir)
    start_routing_stream(
        stream_input(spark, data_dir, "raw_messages"), store, every
    ).awaitTermination()
    return published_readings(store)
