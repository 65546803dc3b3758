"""End-to-end ingestion in one run: polls, routing, storage and block metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.measures import ANOMALOUS, CLEAN, INCOMPLETE, route
from hazeline.operators.ranking import deduplicate_keep_first
from hazeline.operators.reuse import checkpointed, run_concurrently
from hazeline.plans.ingest.polls import (
    build_poll_readings,
    publish_polls,
    read_payloads,
)
from hazeline.plans.ingest.readings import (
    READINGS,
    append_routed_readings,
    update_reading_index,
)
from hazeline.plans.ingest.routing import publish_routed
from hazeline.plans.summaries.blocks import BLOCK_METRICS, refresh_blocks
from hazeline.schemas import READING_KEY
from hazeline.sources.inputs import read_input
from hazeline.sources.shared_tables import backfill_missing_rows
from hazeline.sources.store import Store

_COUNT_COLUMNS = (
    "polls",
    "rejected",
    "repeated",
    ANOMALOUS,
    CLEAN,
    INCOMPLETE,
    "stored_rows",
    "blocks",
)


def ingest_cycle(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load landed payloads into stored readings and block metrics, and return reconciliation counts per station.

    Each stage is idempotent and skips what it has already written, so rerunning the job completes an interrupted run.
    """
    store = Store(spark, out_dir)
    (polls_df, payload_lists), _ = run_concurrently(
        spark,
        lambda: read_payloads(spark, data_dir),
        lambda: backfill_missing_rows(
            read_input(spark, data_dir, "processed_readings"), store[READINGS]
        ),
    )
    readings_df = checkpointed(build_poll_readings(polls_df, payload_lists))
    messages_df = readings_df.withColumnRenamed("poll_id", "message_id")
    routed_df = checkpointed(
        deduplicate_keep_first(
            messages_df, READING_KEY, "message_id", F.count("*").alias("copies")
        ).withColumn("route", route())
    )

    def store_and_summarise() -> None:
        append_routed_readings(routed_df, store)
        update_reading_index(store)
        refresh_blocks(store)

    run_concurrently(
        spark,
        store_and_summarise,
        lambda: publish_polls(polls_df, readings_df, store),
        lambda: publish_routed(routed_df, store),
    )
    return _reconcile_counts(polls_df, routed_df, store)


def _reconcile_counts(
    polls_df: DataFrame, routed_df: DataFrame, store: Store
) -> DataFrame:
    poll_counts_df = polls_df.groupBy("station_id").agg(
        F.count("*").alias("polls"), F.count("reason").alias("rejected")
    )
    route_counts_df = routed_df.groupBy("station_id").agg(
        F.sum(F.col("copies") - 1).alias("repeated"),
        *[
            F.count_if(F.col("route") == name).alias(name)
            for name in (ANOMALOUS, CLEAN, INCOMPLETE)
        ],
    )
    stored_counts_df = (
        store[READINGS]
        .read()
        .groupBy("station_id")
        .agg(F.count("*").alias("stored_rows"))
    )
    block_stats_df = (
        store[BLOCK_METRICS]
        .read()
        .groupBy("station_id")
        .agg(
            F.count("*").alias("blocks"),
            F.max_by("aqi", "block_no").alias("last_block_aqi"),
        )
    )
    reconciliation_df = poll_counts_df.join(route_counts_df, "station_id", "left").join(
        stored_counts_df.join(block_stats_df, "station_id", "left"),
        "station_id",
        "full",
    )
    return reconciliation_df.select(
        "station_id",
        *[F.zeroifnull(name).alias(name) for name in _COUNT_COLUMNS],
        "last_block_aqi",
    )
