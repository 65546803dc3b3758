"""Completeness and latency metrics for station data."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.numbers import is_finite
from hazeline.functions.times import day_start, total_seconds, time_bucket_of_day
from hazeline.operators.series import MAX, OrderedSeries
from hazeline.operators.slices import SliceOverlap
from hazeline.plans.ingest.readings import read_readings
from hazeline.plans.summaries.daily import (
    DAY_KEY,
    with_measurement_date,
    is_late_arrival,
)
from hazeline.sources.inputs import read_input

READING_INTERVAL = timedelta(minutes=2)
DAY = timedelta(days=1)

# A theta sketch keeps the 2**14 lowest hashes regardless of row order, giving a standard error below 1%.
_HLL_LG_CONFIG_K = 14


def compute_daily_coverage(readings: DataFrame) -> DataFrame:
    reading_times = with_measurement_date(
        readings.select("id", "station_id", "measured_at")
    )
    measured_at = F.col("measured_at")
    previous_at = F.col("previous_at")
    midnight = day_start("date")
    series = OrderedSeries.of(
        reading_times, DAY_KEY, ["measured_at", "id"], SliceOverlap(before=1)
    )
    lagged = series.with_columns({"previous_at": series.shifted(measured_at, -1)}).rows
    slots_filled = F.count_if(
        ~time_bucket_of_day(measured_at, READING_INTERVAL).eqNullSafe(
            time_bucket_of_day(previous_at, READING_INTERVAL)
        )
    )
    longest_gap = F.greatest(
        F.max(measured_at - F.coalesce(previous_at, midnight)),
        midnight + DAY - F.max(measured_at),
    )
    return lagged.groupBy(*DAY_KEY).agg(
        F.count("*").alias("readings"),
        slots_filled.cast("int").alias("slots_filled"),
        (slots_filled * 100 / (DAY / READING_INTERVAL)).alias("coverage_pct"),
        total_seconds(longest_gap).alias("longest_gap_seconds"),
    )


def compute_arrival_latency(observations: DataFrame) -> DataFrame:
    """Compute load latency and the number of out-of-order observations per station."""
    timestamped = observations.select(
        "id", "station_id", "measured_at", "loaded_at"
    ).dropna(subset="measured_at")
    # Break load-time ties by measurement time, so rows loaded together are never out of order relative to each other.
    arrivals = OrderedSeries.of(
        timestamped, ["station_id"], ["loaded_at", "measured_at", "id"]
    )
    with_running_max = arrivals.running(MAX, {"newest_seen": F.col("measured_at")}).rows
    delay = F.col("loaded_at") - F.col("measured_at")
    return with_running_max.groupBy("station_id").agg(
        F.count("*").alias("observations"),
        F.count_if(delay > timedelta(hours=1)).alias("over_one_hour"),
        F.count_if(delay > DAY).alias("over_one_day"),
        F.count_if(is_late_arrival()).alias("missed_nightly"),
        F.count_if(F.col("newest_seen") > F.col("measured_at")).alias("out_of_order"),
        total_seconds(F.max(delay)).alias("max_delay_seconds"),
    )


def estimate_network_activity(observations: DataFrame) -> DataFrame:
    """Estimate daily distinct counts with theta sketches. The 7-day count merges daily sketches to avoid a rescan."""
    by_date = with_measurement_date(observations.where(is_finite("value"))).groupBy(
        "date"
    )
    daily_sketches = by_date.agg(
        F.count("*").alias("observations"),
        F.theta_sketch_agg("station_id", _HLL_LG_CONFIG_K).alias("stations"),
        F.theta_sketch_agg(
            F.xxhash64("station_id", "measured_at"), _HLL_LG_CONFIG_K
        ).alias("readings"),
    )
    windowed_sketches = daily_sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(6)))
    )

    def current_day_value(count: Column) -> Column:
        return F.max(F.when(F.col("age") == 0, count))

    counts = windowed_sketches.groupBy(F.date_add("date", "age").alias("date")).agg(
        current_day_value(F.col("observations")).alias("observations"),
        current_day_value(F.theta_sketch_estimate("stations")).alias("stations"),
        current_day_value(F.theta_sketch_estimate("readings")).alias("readings"),
        F.theta_sketch_estimate(F.theta_union_agg("stations")).alias("stations_7d"),
    )
    return counts.dropna(subset="observations")


def reading_coverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the percentage of two-minute slots with a reading, and the longest gap, per station and day."""
    return compute_daily_coverage(read_readings(spark, data_dir, out_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late and out-of-order observations per station, to help decide when a day's data is final."""
    return compute_arrival_latency(read_input(spark, data_dir, "raw_readings"))


def approx_reporting_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active stations and distinct readings per day, and of stations over the past week."""
    return estimate_network_activity(read_input(spark, data_dir, "raw_readings"))
