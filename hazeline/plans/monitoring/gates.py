"""Pre-training data quality gates. Each is evaluated per station, so one failing station never blocks the others."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.measures import is_complete
from hazeline.functions.numbers import finite_or_null, rounded_percent
from hazeline.functions.times import is_in_date_range
from hazeline.operators.skew import lookup_join
from hazeline.plans.ingest.readings import read_readings
from hazeline.sources.inputs import read_input
from hazeline.sources.store import Store, TableSpec

MAX_NULL_PERCENT = 50
MIN_TRAINING_ROWS = 100
MIN_NEW_ROWS = 2
READY = "ready"

TRAINING_LOG = TableSpec(
    "training_log",
    "training_id bigint, station_id bigint, trained_at timestamp_ntz, rows_used bigint",
    key=("training_id", "station_id"),
)


def check_quality(readings: DataFrame) -> DataFrame:
    """Compute null rates and the number of complete rows per station, with a ``reason`` for stations that fail."""
    station_stats = readings.groupBy("station_id").agg(
        F.count("*").alias("total_rows"),
        *_null_rate_columns(F.lit(True)),
        F.max("measured_at").alias("last_reading"),
        F.count_if(is_complete()).alias("complete_rows"),
    )
    return station_stats.withColumns(
        {
            "passed": _null_rate_failure_reason().isNull(),
            "reason": _null_rate_failure_reason(),
        }
    )


def check_date_range(
    readings: DataFrame, start: date, end: date, min_rows: int = MIN_TRAINING_ROWS
) -> DataFrame:
    """Return a ``verdict`` per station for the readings from ``start`` to ``end``. Both dates are required."""
    in_range = is_in_date_range("measured_at", start, end)
    station_stats = readings.groupBy("station_id").agg(
        F.count_if(in_range).alias("rows_in_range"),
        *_null_rate_columns(in_range),
        F.count_if(in_range & is_complete()).alias("complete_rows"),
    )
    no_data_reason = F.when(F.col("rows_in_range") == 0, "no_data")
    return station_stats.withColumn(
        "verdict",
        F.coalesce(
            no_data_reason,
            _null_rate_failure_reason(),
            too_few_rows(min_rows),
            F.lit(READY),
        ),
    )


def too_few_rows(min_rows: int) -> Column:
    return F.when(F.col("complete_rows") < min_rows, "too_few_rows")


def union_training_logs(input_log: DataFrame, store: Store) -> DataFrame:
    return input_log.unionByName(store[TRAINING_LOG].read(), allowMissingColumns=True)


def read_training_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the completed training runs, including those logged in ``out_dir``."""
    input_log = read_input(spark, data_dir, "training_log")
    return (
        union_training_logs(input_log, Store(spark, out_dir)) if out_dir else input_log
    )


def get_last_training_times(training_log: DataFrame) -> DataFrame:
    return training_log.groupBy("station_id").agg(
        F.max("trained_at").alias("last_trained_at")
    )


def is_new_reading() -> Column:
    """Return whether a reading was measured after ``last_trained_at``; always true for untrained stations."""
    return F.col("last_trained_at").isNull() | (
        F.col("measured_at") > F.col("last_trained_at")
    )


def check_new_rows(
    readings: DataFrame, training_log: DataFrame, min_new_rows: int = MIN_NEW_ROWS
) -> DataFrame:
    """Count the readings since the last training run for every station in either table, and flag those due."""
    last_trained = get_last_training_times(training_log)
    joined = lookup_join(
        readings.select("id", "station_id", "measured_at"),
        last_trained,
        ["station_id"],
        "left",
    )
    flagged = joined.select(
        "station_id", "last_trained_at", is_new_reading().alias("new")
    )
    by_station = flagged.unionByName(last_trained, allowMissingColumns=True).groupBy(
        "station_id", "last_trained_at"
    )
    return by_station.agg(F.count_if("new").alias("new_rows")).withColumn(
        "due", F.col("new_rows") >= min_new_rows
    )


def quality_gate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Pass or fail each station for training, based on its pm25 and pm10 null rates."""
    return check_quality(read_readings(spark, data_dir, out_dir)).drop("complete_rows")


def backfill_gate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    start: date,
    end: date,
) -> DataFrame:
    """Report which stations have enough valid readings in a date range to be retrained on it."""
    return check_date_range(read_readings(spark, data_dir, out_dir), start, end)


def retrain_due(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_new_rows: int = MIN_NEW_ROWS,
) -> DataFrame:
    """Report which stations have enough new readings since their last training run to be retrained."""
    readings = read_readings(spark, data_dir, out_dir)
    training_log = read_training_log(spark, data_dir, out_dir)
    return check_new_rows(readings, training_log, min_new_rows)


def _null_rate_columns(row_filter: Column) -> list[Column]:
    return [
        rounded_percent(
            F.count_if(row_filter & finite_or_null(name).isNull()),
            F.count_if(row_filter),
        ).alias(f"{name}_null_pct")
        for name in ("pm25", "pm10", "pm1")
    ]


def _null_rate_failure_reason() -> Column:
    return F.coalesce(
        *[
            F.when(F.col(f"{name}_null_pct") > MAX_NULL_PERCENT, f"{name}_nulls")
            for name in ("pm25", "pm10")
        ]
    )
