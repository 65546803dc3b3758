"""Seed the warning and danger levels, and find the readings and periods that breach them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.measures import DEFAULT_LEVELS, AlertLevels, severity
from hazeline.operators.series import LAST_NON_NULL
from hazeline.plans.ingest.messages import read_decoded, routed_readings
from hazeline.plans.ingest.readings import (
    read_readings,
    build_station_series,
    with_finite_measures,
)
from hazeline.schemas import INPUT_SCHEMAS, MEASURES, READING_KEY
from hazeline.sources.inputs import create_local_dataframe, read_input
from hazeline.sources.store import Store, TableSpec

THRESHOLDS = TableSpec(
    "thresholds", f"{INPUT_SCHEMAS['thresholds']}, inserted boolean", key=("parameter",)
)

LevelsByMeasure = Mapping[str, AlertLevels]


def resolve_alert_levels(thresholds: DataFrame) -> LevelsByMeasure:
    """Return the alert levels of all six measures, with configured thresholds overriding the defaults."""
    overrides = thresholds.where(F.col("parameter").isin(*MEASURES))
    rows = overrides.select(
        "parameter", "warning_level", "danger_level", "units"
    ).collect()
    return DEFAULT_LEVELS | {measure: AlertLevels(*levels) for measure, *levels in rows}


def read_alert_levels(spark: SparkSession, data_dir: str) -> LevelsByMeasure:
    return resolve_alert_levels(read_input(spark, data_dir, "thresholds"))


def find_level_breaches(readings: DataFrame, levels: LevelsByMeasure) -> DataFrame:
    """Return one row per reading and measure at or above an alert level, with the most severe level reached."""
    value = F.col("value")
    warning = F.col("warning")
    danger = F.col("danger")
    unpivoted = readings.select(
        *READING_KEY,
        F.inline(F.array(*[_measure_levels_struct(name, levels) for name in MEASURES])),
    )
    return unpivoted.where((value >= warning) | (value >= danger)).select(
        *READING_KEY,
        F.col("measure").alias("failed_parameter"),
        value,
        F.when(value >= danger, danger).otherwise(warning).alias("threshold"),
        severity(value, warning, danger).alias("severity"),
    )


def find_warning_periods(readings: DataFrame, levels: LevelsByMeasure) -> DataFrame:
    """Return one row per run of a measure's consecutive values at or above its warning level, ignoring missing values.

    Runs are keyed by the next reading below the warning level, so all six measures are handled in a single pass.
    """
    order_columns = ["measured_at", "id"]
    cleared_columns = {
        f"{name}_cleared_{column}": F.when(
            F.col(name) < levels[name].warning, F.col(column)
        )
        for name in MEASURES
        for column in order_columns
    }
    backward_filled = (
        build_station_series(with_finite_measures(readings))
        .running(LAST_NON_NULL, cleared_columns, backward=True)
        .rows
    )

    def build_measure_struct(name: str) -> Column:
        cleared_fields = F.col(f"{name}_cleared_measured_at").alias(
            "cleared_at"
        ), F.col(f"{name}_cleared_id").alias("run")
        return _measure_levels_struct(name, levels, *cleared_fields)

    unpivoted = backward_filled.select(
        *READING_KEY, "id", F.inline(F.array(*map(build_measure_struct, MEASURES)))
    )
    runs = unpivoted.where(F.col("value") >= F.col("warning")).groupBy(
        "station_id", "measure", "run"
    )
    return runs.agg(
        F.min_by("id", F.struct(*order_columns)).alias("first_id"),
        F.min("measured_at").alias("started_at"),
        F.max("measured_at").alias("ended_at"),
        F.max("cleared_at").alias("cleared_at"),
        F.count("*").alias("readings"),
        F.max("value").alias("peak_value"),
        severity(F.max("value"), F.max("warning"), F.max("danger")).alias("severity"),
    ).drop("run")


def seed_thresholds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Seed the thresholds table with the configured alert levels, adding a default for each measure that has none."""
    table = Store(spark, out_dir)[THRESHOLDS]
    configured = read_input(spark, data_dir, "thresholds").withColumn(
        "inserted", F.lit(False)
    )
    default_rows = [
        (measure, *levels, True) for measure, levels in DEFAULT_LEVELS.items()
    ]
    defaults = create_local_dataframe(spark, default_rows, THRESHOLDS.columns)
    table.insert_absent(
        configured.union(defaults.join(configured, "parameter", "left_anti"))
    )
    return table.read()


def anomaly_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each measure of an incoming reading that reaches a warning or danger level, with its severity."""
    return find_level_breaches(
        routed_readings(read_decoded(spark, data_dir)),
        read_alert_levels(spark, data_dir),
    )


def warning_episodes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find the periods in which a measure stayed at or above its warning level, with their peaks."""
    return find_warning_periods(
        read_readings(spark, data_dir, out_dir), read_alert_levels(spark, data_dir)
    )


def _measure_levels_struct(
    measure: str, levels: LevelsByMeasure, *extra_fields: Column
) -> Column:
    constants = {
        "measure": measure,
        "warning": levels[measure].warning,
        "danger": levels[measure].danger,
    }
    fields = [F.lit(constant).alias(name) for name, constant in constants.items()]
    return F.struct(F.col(measure).alias("value"), *fields, *extra_fields)
