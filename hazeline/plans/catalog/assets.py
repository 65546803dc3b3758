"""Profile stored tables: column metadata and snapshots of row count, completeness and freshness."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from hazeline.functions.columns import sum_of
from hazeline.functions.numbers import finite_or_null
from hazeline.functions.times import timestamp_literal, total_seconds, utc_now
from hazeline.operators.reuse import checkpointed, run_concurrently
from hazeline.plans.ingest.readings import read_readings
from hazeline.plans.summaries.blocks import MEASURE_SUFFIXES
from hazeline.sources.inputs import create_local_dataframe, read_input
from hazeline.sources.store import Store, TableSpec


class Asset(NamedTuple):
    time_column: str | None
    description: str
    source: str = "input table"
    type: str = "table"


OWNER = "data_analyst"
ASSETS = {
    "processed_readings": Asset(
        "measured_at",
        "Stored wide readings, one per station and poll",
        "input table, ingest",
    ),
    "raw_readings": Asset("measured_at", "Unfiltered observations, one value per row"),
    "predictions": Asset(
        "predicted_at",
        "Forecasts beside the readings that followed them",
        "input table, serving",
    ),
    "training_log": Asset("trained_at", "Finished trainings"),
}
# Non-nullable columns per table.
REQUIRED_COLUMNS = {
    **dict.fromkeys(
        ("processed_readings", "anomalies", "predictions"),
        ("id", "station_id", "measured_at"),
    ),
    "raw_readings": ("id", "station_id", "loaded_at"),
    "training_log": ("id", "station_id"),
    "metrics_batch": ("station_id", "block_no", "first_at", "last_at"),
    "thresholds": ("parameter", "warning_level", "danger_level"),
}
COLUMN_DESCRIPTIONS = {
    "id": "Number of the row, unique in its table",
    "station_id": "Station that the row belongs to",
    "measured_at": "Time of the measurement, in UTC",
    "pm1": "Mass of particles up to 1 µm",
    "pm10": "Mass of particles up to 10 µm",
    "pm25": "Mass of particles up to 2.5 µm",
    "rh": "Relative humidity of the air",
    "temperature": "Temperature of the air",
    "pm003": "Number of particles from 0.3 µm",
    "parameter": "Name of the observed quantity, as sent",
    "value": "Observed value",
    "loaded_at": "Time at which the row was stored, in UTC",
    "predicted_at": "Time at which the forecast was stored, in UTC",
    "pm25_predicted": "Forecast of pm25",
    "pm10_predicted": "Forecast of pm10",
    "pm25_actual": "pm25 of the reading that followed",
    "pm10_actual": "pm10 of the reading that followed",
    "model_version": "Version of the model that made the forecast",
    "trained_at": "Time at which the training finished, in UTC",
    "rows_used": "Number of readings that the station had then",
    "failed_parameter": "Measure that made the reading anomalous",
    "threshold": "Level that the measure reached",
    "severity": "Whether that is the warning or the danger level",
    "warning_level": "Value from which a measure is a warning",
    "danger_level": "Value from which a measure is a danger",
    "units": "Unit of the measure",
    "inserted": "Whether the levels are defaults, not an operator's",
    "reading_id": "Newest reading that the forecast was made from",
    "pm25_error": "Absolute error of the forecast of pm25",
    "pm10_error": "Absolute error of the forecast of pm10",
    "aqi": "Pollution index",
    "aqi_predicted": "Pollution index of the forecast",
    "aqi_actual": "Pollution index of the reading that followed",
    "aqi_category": "Category of the pollution index",
    "block_no": "Number of the block within its station, from 0",
    "first_at": "Time of the block's first reading, in UTC",
    "last_at": "Time of the block's last reading, in UTC",
    **{
        f"{prefix}_{suffix}": f"{statistic} of {measure} in the block"
        for prefix, statistic in {
            "min": "Minimum",
            "max": "Maximum",
            "mean": "Mean",
            "std": "Deviation",
        }.items()
        for measure, suffix in MEASURE_SUFFIXES.items()
    },
}
FRESHNESS_THRESHOLD_MINUTES = 60

CATALOG_ASSETS = TableSpec(
    "catalog_assets",
    "name string, type string, description string, owner string, source string",
    key=("name",),
    stamp="created_at",
)
CATALOG_COLUMNS = TableSpec(
    "catalog_columns",
    """asset_name string, column_name string, column_no int, data_type string, unit string, null_rows bigint,
    description string, nullable boolean""",
    key=("asset_name", "column_name"),
)
CATALOG_QUALITY = TableSpec(
    "catalog_quality",
    """asset_name string, station_id bigint, checked_at timestamp_ntz, row_count bigint, null_pct double,
    freshness_mins double, status string""",
    key=("asset_name", "station_id", "checked_at"),
    dated_by="checked_at",
)


def profile_columns(
    tables: Mapping[str, DataFrame], thresholds_df: DataFrame
) -> DataFrame:
    """Return one profile row per table and column, using a single aggregation per table."""

    def profile_column(name: str, position: int, field: StructField) -> Column:
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("column_no"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.count_if(_is_missing(field)).alias("null_rows"),
            F.lit(COLUMN_DESCRIPTIONS.get(field.name, "")).alias("description"),
            F.lit(field.name not in REQUIRED_COLUMNS.get(name, ())).alias("nullable"),
        )

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        profiles = F.array(
            *[
                profile_column(name, position, field)
                for position, field in enumerate(df.schema, 1)
            ]
        )
        return df.agg(profiles.alias("all")).select(
            F.lit(name).alias("asset_name"), F.inline("all")
        )

    profiles_df = reduce(
        DataFrame.union, (profile_table(name, df) for name, df in tables.items())
    )
    units_df = thresholds_df.select(
        F.col("parameter").alias("column_name"), F.col("units").alias("unit")
    )
    return profiles_df.join(units_df, "column_name", "left")


def register_assets(assets: Mapping[str, Asset], store: Store) -> None:
    rows = [
        (name, asset.type, asset.description, OWNER, asset.source)
        for name, asset in assets.items()
    ]
    store[CATALOG_ASSETS].insert_absent(
        create_local_dataframe(store.spark, rows, CATALOG_ASSETS.columns)
    )


def build_quality_snapshot(
    tables: Mapping[str, DataFrame], checked_at: datetime, fresh_minutes: float
) -> DataFrame:
    """Return quality metrics per table and station, for every station that appears in any of the tables."""

    def compute_station_metrics(name: str, df: DataFrame) -> DataFrame:
        missing_count = sum_of(F.count_if(_is_missing(field)) for field in df.schema)
        metrics = F.struct(
            F.count("*").alias("row_count"),
            (missing_count * 100 / (F.count("*") * len(df.schema))).alias("null_pct"),
            (
                total_seconds(
                    timestamp_literal(checked_at) - F.max(ASSETS[name].time_column)
                )
                / 60
            ).alias("freshness_mins"),
        )
        return df.groupBy("station_id").agg(
            F.struct(F.lit(name), metrics).alias("entry")
        )

    metrics_df = reduce(
        DataFrame.union,
        (compute_station_metrics(name, df) for name, df in tables.items()),
    )
    stations_df = metrics_df.groupBy("station_id").agg(
        F.map_from_entries(F.collect_list("entry")).alias("by_asset")
    )
    asset_metrics = F.try_element_at("by_asset", "asset_name")
    status = (
        F.when(asset_metrics.isNull(), "empty")
        .when(asset_metrics["freshness_mins"] <= fresh_minutes, "fresh")
        .otherwise("stale")
    )
    return stations_df.withColumn("asset_name", F.explode(F.lit(list(tables)))).select(
        "asset_name",
        "station_id",
        timestamp_literal(checked_at).alias("checked_at"),
        F.zeroifnull(asset_metrics["row_count"]).alias("row_count"),
        asset_metrics["null_pct"].alias("null_pct"),
        asset_metrics["freshness_mins"].alias("freshness_mins"),
        status.alias("status"),
    )


def register_catalog_columns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Register the stored tables and their columns in the catalog, and return the columns with current null counts."""
    store = Store(spark, out_dir)
    profiles_df = profile_columns(
        _read_assets(spark, data_dir, out_dir),
        read_input(spark, data_dir, "thresholds"),
    )
    columns_df, _ = run_concurrently(
        spark,
        lambda: checkpointed(profiles_df.select(store[CATALOG_COLUMNS].columns)),
        lambda: register_assets(ASSETS, store),
    )
    store[CATALOG_COLUMNS].insert_absent(columns_df)
    return columns_df.drop("nullable")


def quality_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    checked_at: datetime | None = None,
    fresh_minutes: float = FRESHNESS_THRESHOLD_MINUTES,
) -> DataFrame:
    """Record row count, completeness and freshness per stored table and station, by default as of now."""
    checked_at = checked_at or utc_now()
    quality_table = Store(spark, out_dir)[CATALOG_QUALITY]
    quality_table.insert_absent(
        build_quality_snapshot(
            _read_assets(spark, data_dir, out_dir), checked_at, fresh_minutes
        )
    )
    return quality_table.read().where(
        F.col("checked_at") == timestamp_literal(checked_at)
    )


def _read_assets(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> dict[str, DataFrame]:
    inputs = {name: read_input(spark, data_dir, name) for name in ASSETS}
    return inputs | {"processed_readings": read_readings(spark, data_dir, out_dir)}


def _is_missing(field: StructField) -> Column:
    is_floating_point = isinstance(field.dataType, DoubleType | FloatType)
    return (
        finite_or_null(field.name) if is_floating_point else F.col(field.name)
    ).isNull()
