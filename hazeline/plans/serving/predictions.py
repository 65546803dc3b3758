"""Stored forecasts with their errors and AQI values."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazeline.functions.aqi import aqi_category, ratio_aqi
from hazeline.functions.errors import FORECAST_VALUES, forecast_errors
from hazeline.functions.numbers import finite_columns
from hazeline.operators.ranking import first_per_key
from hazeline.schemas import POLLUTANTS
from hazeline.sources.inputs import read_input
from hazeline.sources.store import Store, TableSpec

RECENT_LIMIT = 50

PREDICTION_LEDGER = TableSpec(
    "prediction_ledger",
    """reading_id bigint, station_id bigint, predicted_at timestamp_ntz, measured_at timestamp_ntz,
    pm25_predicted double, pm10_predicted double, pm25_actual double, pm10_actual double, pm25_error double,
    pm10_error double, aqi_predicted int, aqi_actual int, aqi_category string, model_version string""",
    key=("reading_id",),
    dated_by="predicted_at",
    stamp="stored_at",
    mutable=True,
)

# A ledger id is the reading id XORed with this mask, to avoid collisions with auto-incremented source ids.
_LEDGER_ID_BITS = 0x5A5A << 48
_DERIVED_COLUMNS = (
    "pm25_error",
    "pm10_error",
    "aqi_predicted",
    "aqi_actual",
    "aqi_category",
)
_DETAIL_COLUMNS = (
    "predicted_at",
    "measured_at",
    *FORECAST_VALUES,
    *_DERIVED_COLUMNS,
    "model_version",
)


def read_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Union the input forecasts with the ledger in ``out_dir``, if given. Only ledger rows have a ``reading_id``."""
    input_df = read_input(spark, data_dir, "predictions").withColumn(
        "reading_id", F.lit(None).cast("bigint")
    )
    if not out_dir:
        return input_df
    ledger_df = (
        Store(spark, out_dir)[PREDICTION_LEDGER]
        .read()
        .withColumn("id", F.col("reading_id").bitwiseXOR(_LEDGER_ID_BITS))
    )
    return input_df.union(ledger_df.select(input_df.columns))


def with_errors(predictions: DataFrame) -> DataFrame:
    """Add the absolute errors, the predicted and actual ratio AQI, and the predicted AQI category."""
    error_cols = {
        f"{name}_error": F.abs(error)
        for name, error in zip(POLLUTANTS, forecast_errors())
    }
    aqi_cols = {
        f"aqi_{suffix}": ratio_aqi(f"pm25_{suffix}", f"pm10_{suffix}")
        for suffix in ("predicted", "actual")
    }
    return (
        predictions.withColumns(finite_columns(FORECAST_VALUES))
        .withColumns(error_cols | aqi_cols)
        .withColumn("aqi_category", aqi_category("aqi_predicted"))
    )


def prediction_errors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the absolute errors and AQI values of each stored forecast."""
    return with_errors(read_predictions(spark, data_dir, out_dir)).select(
        "id", "station_id", *_DERIVED_COLUMNS
    )


def recent_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limit: int = RECENT_LIMIT,
) -> DataFrame:
    """List the most recent forecasts across all stations (50 by default), newest first."""
    latest = (
        read_predictions(spark, data_dir, out_dir)
        .orderBy(*_latest_first_order())
        .limit(limit)
    )
    # The unpartitioned window runs in a single task, but on at most ``limit`` rows.
    ranked = latest.withColumn(
        "recency", F.row_number().over(Window.orderBy(*_latest_first_order()))
    )
    return with_errors(ranked).select("recency", "id", "station_id", *_DETAIL_COLUMNS)


def latest_prediction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the latest stored forecast for each station."""
    latest = first_per_key(
        read_predictions(spark, data_dir, out_dir),
        ["station_id"],
        _latest_first_order(),
    )
    return with_errors(latest).select("station_id", "id", *_DETAIL_COLUMNS)


def _latest_first_order() -> list[Column]:
    return [F.desc_nulls_last("predicted_at"), F.desc("id")]
