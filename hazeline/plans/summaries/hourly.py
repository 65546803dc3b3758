"""Hourly summaries. Readings are pre-aggregated to station-hours, which bounds the size of window partitions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazeline.functions.numbers import is_finite, tally, exact_mean, exact_sum_over
from hazeline.functions.times import date_of, hour_start, hours_interval
from hazeline.operators.median import histogram_median
from hazeline.operators.reuse import materialize_parquet
from hazeline.plans.ingest.readings import read_readings
from hazeline.plans.summaries.indices import with_aqi
from hazeline.schemas import POLLUTANTS

TRAILING_HOURS = 24
MAX_INTERPOLATION_HOURS = 6


def compute_trailing_aqi(
    readings: DataFrame, window_hours: int = TRAILING_HOURS
) -> DataFrame:
    """For each hour with readings, compute the AQI from the means of all readings in the window ending with it."""
    hourly = _aggregate_hourly(
        readings, *[tally(name).alias(name) for name in POLLUTANTS]
    )
    window = (
        Window.partitionBy("station_id")
        .orderBy("hour_no")
        .rangeBetween(1 - window_hours, 0)
    )
    totals = hourly.withColumns(
        {
            "readings": F.sum("readings").over(window),
            **{name: exact_sum_over(name, window) for name in POLLUTANTS},
        }
    )
    means = totals.withColumns(
        {f"mean_{name}": exact_mean(name) for name in POLLUTANTS}
    )
    return with_aqi(means, "mean_pm25", "mean_pm10").select(
        "station_id",
        "hour_start",
        "readings",
        "mean_pm25",
        "mean_pm10",
        "aqi",
        "aqi_category",
    )


def resample_hourly(
    readings: DataFrame,
    measure: str = "pm25",
    max_bridged_hours: int = MAX_INTERPOLATION_HOURS,
) -> DataFrame:
    """Resample a measure to hourly means. Short gaps are linearly interpolated; longer gaps produce no rows."""
    hourly = _aggregate_hourly(
        readings.where(is_finite(measure)), F.avg(measure).alias("mean")
    )
    window = Window.partitionBy("station_id").orderBy("hour_no")
    mean = F.col("mean")
    distance = F.col("distance")
    step = F.col("step")
    with_next = hourly.withColumns(
        {
            "distance": F.lead("hour_no").over(window) - F.col("hour_no"),
            "next_mean": F.lead("mean").over(window),
        }
    )
    hours_to_fill = F.when(distance - 1 <= max_bridged_hours, distance - 1).otherwise(0)
    return with_next.withColumn(
        "step", F.explode(F.sequence(F.lit(0), hours_to_fill))
    ).select(
        "station_id",
        (F.col("hour_start") + hours_interval(step)).alias("hour_start"),
        F.when(step == 0, F.col("readings")).otherwise(0).alias("readings"),
        F.when(step == 0, mean)
        .otherwise(mean + (F.col("next_mean") - mean) * step / distance)
        .alias(measure),
        (step > 0).alias("interpolated"),
    )


def profile_by_hour(readings: DataFrame, measure: str = "pm25") -> DataFrame:
    """Summarize a measure per station and hour of day, using value and date counts from a single scan."""
    keys = ["station_id", "hour_of_day"]
    time_cols = {"hour_of_day": F.hour("measured_at"), "date": date_of("measured_at")}
    values = readings.where(is_finite(measure)).withColumns(time_cols)
    counts = materialize_parquet(
        values.groupingSets(
            [[*keys, measure], [*keys, "date"]], *keys, measure, "date"
        ).count()
    )
    has_value = F.col(measure).isNotNull()
    reading_count = F.sum(F.when(has_value, F.col("count")))
    summary = counts.groupBy(*keys).agg(
        reading_count.alias("readings"),
        F.count("date").alias("day_count"),
        (F.sum(F.col(measure) * F.col("count")) / reading_count).alias(
            f"mean_{measure}"
        ),
        F.max(measure).alias(f"max_{measure}"),
    )
    histogram = counts.where(has_value).drop("date")
    profile = summary.join(
        histogram_median(histogram, keys, measure, "count", f"median_{measure}"), keys
    )
    return profile.select(
        *keys,
        "readings",
        "day_count",
        f"mean_{measure}",
        f"median_{measure}",
        f"max_{measure}",
    )


def rolling_24h_aqi(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each station's rolling 24-hour AQI every hour, without waiting for the day to end."""
    return compute_trailing_aqi(read_readings(spark, data_dir, out_dir))


def hourly_resample(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_bridged_hours: int = MAX_INTERPOLATION_HOURS,
) -> DataFrame:
    """Resample pm25 to the hourly grid of the CSV history, interpolating gaps of up to six hours by default."""
    return resample_hourly(
        read_readings(spark, data_dir, out_dir), max_bridged_hours=max_bridged_hours
    )


def diurnal_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarize each station's pm25 by hour of day to reveal patterns such as rush hours and evening smoke."""
    return profile_by_hour(read_readings(spark, data_dir, out_dir))


def _aggregate_hourly(readings: DataFrame, *aggregates: Column) -> DataFrame:
    grouped = readings.groupBy(
        "station_id", hour_start("measured_at").alias("hour_start")
    )
    epoch_hour = F.unix_date(date_of("hour_start")) * 24 + F.hour("hour_start")
    return grouped.agg(F.count("*").alias("readings"), *aggregates).withColumn(
        "hour_no", epoch_hour
    )
