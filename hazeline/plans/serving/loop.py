"""End-to-end pipeline from the message log to an accuracy report, with all stages sharing one store."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.plans.ingest.readings import store_routed_readings
from hazeline.plans.serving.accuracy import compute_accuracy_per_version
from hazeline.plans.serving.ledger import prediction_ledger
from hazeline.plans.serving.predictions import (
    PREDICTION_LEDGER,
    read_predictions,
    with_errors,
)
from hazeline.sources.store import Store

# Union of the historical and ledger forecasts, with error and AQI columns.
PREDICTIONS = replace(
    PREDICTION_LEDGER,
    name="predictions",
    columns=f"id bigint, {PREDICTION_LEDGER.columns}",
    key=("id",),
    dated_by=None,
)


def ingest_serve_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest new readings, generate forecasts, and report accuracy per version over historical and new forecasts."""
    store = Store(spark, out_dir)
    store_routed_readings(spark, data_dir, store.folder)
    prediction_ledger(spark, data_dir, store.folder)
    store[PREDICTIONS].upsert_changed(
        with_errors(read_predictions(spark, data_dir, store.folder))
    )
    report = compute_accuracy_per_version(
        store[PREDICTIONS].read(),
        F.count_if(F.col("reading_id").isNull()).alias("earlier_rows"),
        F.count("reading_id").alias("new_rows"),
        F.max("predicted_at").alias("last_predicted_at"),
    )
    count_cols = "earlier_rows", "new_rows", "used_rows", "skipped_rows"
    return report.select(
        "station_id", "model_version", *count_cols, "rmse", "mae", "last_predicted_at"
    )
