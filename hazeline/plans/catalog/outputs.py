"""Register job outputs (message logs, tables and models) in the catalog, with their columns and lineage."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.measures import ANOMALOUS, CLEAN
from hazeline.functions.times import timestamp_literal, utc_now
from hazeline.operators.reuse import run_concurrently
from hazeline.plans.catalog.assets import (
    ASSETS,
    CATALOG_ASSETS,
    CATALOG_COLUMNS,
    Asset,
    profile_columns,
    register_assets,
)
from hazeline.plans.catalog.lineage import EDGE_KEYS, LINEAGE
from hazeline.plans.ingest.readings import ANOMALIES, read_readings
from hazeline.plans.ingest.routing import ROUTE_LOGS, route_messages
from hazeline.plans.monitoring.alerts import THRESHOLDS, seed_thresholds
from hazeline.plans.serving.forecasts import read_served_models
from hazeline.plans.serving.loop import ingest_serve_report
from hazeline.plans.serving.predictions import read_predictions, with_errors
from hazeline.plans.summaries.blocks import block_metrics, stored_blocks
from hazeline.sources.inputs import create_local_dataframe, read_input
from hazeline.sources.store import Store

OUTPUT_ASSETS = {
    "raw_data": Asset(
        "appended_at", "Incoming messages, usable or not", "sensor feed", "topic"
    ),
    "processed_data": Asset(
        "measured_at", "Clean readings as JSON messages", "routing", "topic"
    ),
    "anomalies_topic": Asset(
        "measured_at", "Anomalous readings as JSON messages", "routing", "topic"
    ),
    **{
        name: ASSETS[name]
        for name in ("processed_readings", "predictions", "training_log")
    },
    "thresholds": Asset(
        None, "Warning and danger levels per measure", "operator, defaults"
    ),
    "anomalies": Asset(
        "measured_at", "Stored readings that reached a routing limit", "ingest"
    ),
    "metrics_batch": Asset(
        "last_at",
        "Statistics and pollution index of each 60 readings",
        "block summaries",
    ),
    "next_step": Asset(
        "promoted_at",
        "Linear models that forecast the next reading",
        "training",
        "ml_model",
    ),
}
LINEAGE_EDGES = [
    ("raw_data", "processed_data", "decode, and keep the clean readings"),
    ("raw_data", "anomalies_topic", "decode, and keep the anomalous readings"),
    ("processed_data", "processed_readings", "append unless stored"),
    ("anomalies_topic", "anomalies", "append unless stored"),
    ("thresholds", "anomalies", "rate the measures of an anomaly"),
    ("processed_readings", "metrics_batch", "summarise every 60 readings"),
    ("processed_readings", "next_step", "fit on lagged measures"),
    ("processed_readings", "training_log", "count the rows of a training"),
    ("processed_readings", "predictions", "supply windows and actuals"),
    ("next_step", "predictions", "forecast each window"),
]


def catalog_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Register a deployment's logs, tables and models in its catalog, and return their row counts and latest timestamps."""
    store = Store(spark, out_dir)
    asset_dfs = _read_output_assets(spark, data_dir, store)
    tables = {
        name: df
        for name, df in asset_dfs.items()
        if OUTPUT_ASSETS[name].type == "table"
    }
    edges_df = create_local_dataframe(
        spark,
        LINEAGE_EDGES,
        "source_asset string, target_asset string, transform_note string",
    )
    edges_df = edges_df.withColumns(
        {"id": F.xxhash64(*EDGE_KEYS), "created_at": timestamp_literal(utc_now())}
    )
    run_concurrently(
        spark,
        lambda: register_assets(OUTPUT_ASSETS, store),
        lambda: store[CATALOG_COLUMNS].insert_absent(
            profile_columns(tables, asset_dfs["thresholds"])
        ),
        lambda: store[LINEAGE].insert_absent(edges_df),
    )

    def compute_asset_stats(name: str) -> DataFrame:
        latest_timestamp = F.max(
            OUTPUT_ASSETS[name].time_column or F.lit(None).cast("timestamp_ntz")
        ).alias("newest_at")
        return asset_dfs[name].agg(
            F.lit(name).alias("name"), F.count("*").alias("row_count"), latest_timestamp
        )

    catalog_df = (
        store[CATALOG_ASSETS]
        .read()
        .join(reduce(DataFrame.union, map(compute_asset_stats, OUTPUT_ASSETS)), "name")
    )
    renamed_df = catalog_df.withColumnsRenamed(
        {"name": "asset_name", "type": "asset_type"}
    )
    return renamed_df.select(
        "asset_name",
        "asset_type",
        "owner",
        "source",
        "description",
        "row_count",
        "newest_at",
    )


def catalog_outputs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Route, store, forecast and summarise the message log, then register all outputs in the catalog."""
    job_args = spark, data_dir, Store(spark, out_dir).folder
    run_concurrently(
        spark,
        lambda: route_messages(*job_args),
        lambda: seed_thresholds(*job_args),
        lambda: ingest_serve_report(*job_args),
    )
    block_metrics(*job_args)
    return catalog_store(*job_args)


def _read_output_assets(
    spark: SparkSession, data_dir: str, store: Store
) -> dict[str, DataFrame]:
    job_args = (spark, data_dir, store.folder)
    seeded_df = store[THRESHOLDS].read()
    unseeded_df = read_input(spark, data_dir, "thresholds").join(
        seeded_df, "parameter", "left_anti"
    )
    return {
        "raw_data": read_input(spark, data_dir, "raw_messages"),
        "processed_data": store[ROUTE_LOGS[CLEAN]].read(),
        "anomalies_topic": store[ROUTE_LOGS[ANOMALOUS]].read(),
        "processed_readings": read_readings(*job_args),
        "predictions": with_errors(read_predictions(*job_args)),
        "training_log": read_input(spark, data_dir, "training_log"),
        "thresholds": seeded_df.unionByName(unseeded_df, allowMissingColumns=True),
        "anomalies": store[ANOMALIES].read(),
        "metrics_batch": stored_blocks(store),
        "next_step": read_served_models(*job_args),
    }
