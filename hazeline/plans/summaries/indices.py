"""Per-reading AQI and a comparison of the breakpoint and ratio scales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.aqi import (
    UNKNOWN_CATEGORY,
    breakpoint_aqi,
    aqi_category,
    is_outside_bands,
    ratio_aqi,
    sub_indices,
)
from hazeline.functions.columns import optimization_barrier
from hazeline.plans.ingest.readings import read_readings
from hazeline.schemas import POLLUTANTS


def with_aqi(df: DataFrame, pm25: str = "pm25", pm10: str = "pm10") -> DataFrame:
    """Add ``pm25_index``, ``pm10_index``, ``aqi``, ``aqi_category`` and ``aqi_partial`` from two concentration columns."""
    pm25_index, pm10_index = sub_indices(pm25, pm10)
    is_partial = is_outside_bands(pm25, "pm25_index") | is_outside_bands(
        pm10, "pm10_index"
    )
    return (
        df.withColumns({"pm25_index": pm25_index, "pm10_index": pm10_index})
        .withColumn("aqi", optimization_barrier(F.greatest("pm25_index", "pm10_index")))
        .withColumns({"aqi_category": aqi_category("aqi"), "aqi_partial": is_partial})
    )


def compare_aqi_scales(readings: DataFrame) -> DataFrame:
    aqi_df = readings.select(
        breakpoint_aqi(*POLLUTANTS).alias("banded"),
        ratio_aqi(*POLLUTANTS).alias("serving"),
    )
    category_cols = [
        aqi_category(scale, UNKNOWN_CATEGORY).alias(f"{scale}_category")
        for scale in aqi_df.columns
    ]
    abs_diff = F.abs(F.col("banded").cast("bigint") - F.col("serving"))
    return aqi_df.groupBy(*category_cols).agg(
        F.count("*").alias("readings"),
        F.avg(abs_diff).alias("mean_gap"),
        F.max(abs_diff).alias("max_gap"),
    )


def reading_aqi(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the breakpoint AQI of every stored reading, flagging those with a value outside all bands."""
    readings = read_readings(spark, data_dir, out_dir)
    return with_aqi(
        readings.select("id", "station_id", "measured_at", "pm25", "pm10")
    ).drop("pm25", "pm10")


def aqi_scale_comparison(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cross-tabulate breakpoint and ratio AQI categories to show where reports and forecasts would differ."""
    return compare_aqi_scales(read_readings(spark, data_dir, out_dir))
