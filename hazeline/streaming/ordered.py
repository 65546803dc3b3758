"""Streaming jobs that depend on the order of a station's readings and recompute results when late data arrives."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hazeline.operators.reuse import run_concurrently
from hazeline.plans.ingest.readings import READINGS, update_reading_index
from hazeline.plans.serving.forecasts import read_served_models
from hazeline.plans.serving.ledger import (
    linear_ledger,
    refresh_ledger,
    report_unloadable,
)
from hazeline.plans.serving.predictions import PREDICTION_LEDGER
from hazeline.plans.summaries.blocks import refresh_blocks, stored_blocks
from hazeline.sources.inputs import stream_input
from hazeline.sources.shared_tables import append_source_rows
from hazeline.sources.store import Store
from hazeline.streaming.runner import Lookup, start_batches


def start_block_metrics_stream(
    readings: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    return _start_refresh_stream(
        readings, store, "block_metrics", lambda: refresh_blocks(store), every
    )


def start_forecast_stream(
    readings: DataFrame, load_models: Lookup, store: Store, every: str | None = None
) -> StreamingQuery:
    def refresh_forecasts() -> None:
        models = load_models()
        run_concurrently(
            store.spark,
            lambda: refresh_ledger(store, lambda df: linear_ledger(df, models)),
            lambda: report_unloadable(models, store),
        )

    return _start_refresh_stream(readings, store, "forecasts", refresh_forecasts, every)


def stream_block_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Write metrics for each block of 60 readings once it is complete, recomputing blocks shifted by late data."""
    store = Store(spark, out_dir)
    start_block_metrics_stream(
        stream_input(spark, data_dir, "processed_readings"), store, every
    ).awaitTermination()
    return stored_blocks(store)


def stream_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Write each forecast to the prediction ledger once its actual value arrives, picking up newly promoted models."""
    store = Store(spark, out_dir)
    readings = stream_input(spark, data_dir, "processed_readings")
    start_forecast_stream(
        readings, lambda: read_served_models(spark, data_dir, out_dir), store, every
    ).awaitTermination()
    return store[PREDICTION_LEDGER].read()


def _start_refresh_stream(
    readings: DataFrame,
    store: Store,
    query_name: str,
    refresh: Callable[[], None],
    every: str | None,
) -> StreamingQuery:
    def append_and_refresh(batch_df: DataFrame, _: str) -> None:
        append_source_rows(batch_df, store[READINGS])
        update_reading_index(store)
        refresh()

    if store[READINGS].exists():
        # Another job may have written readings since the last micro-batch.
        update_reading_index(store)
        refresh()
    return start_batches(readings, store, query_name, append_and_refresh, every)
