"""Daily AQI reports: category counts, most polluted stations and streaks of unhealthy days."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazeline.functions.aqi import UNKNOWN_CATEGORY
from hazeline.operators.ranking import top_n_per_key
from hazeline.operators.reuse import checkpointed
from hazeline.plans.summaries.daily import aggregate_daily_metrics
from hazeline.sources.inputs import read_input

MAX_MODERATE_AQI = 100
TOP_N_STATIONS = 10


def count_days_per_category(daily_metrics: DataFrame) -> DataFrame:
    """Count station-days by AQI category, per station and network-wide (null ``station_id``)."""
    categorized = daily_metrics.fillna({"aqi_category": UNKNOWN_CATEGORY})
    grouped = categorized.groupingSets(
        [["station_id", "aqi_category"], ["aqi_category"]], "station_id", "aqi_category"
    )
    counts = grouped.agg(
        F.count("*").alias("station_days"), F.max("aqi").alias("max_aqi")
    )
    share = F.col("station_days") / F.sum("station_days").over(
        Window.partitionBy("station_id")
    )
    return counts.select(
        "station_id", "aqi_category", "station_days", share.alias("share"), "max_aqi"
    )


def rank_stations(daily_metrics: DataFrame, top_n: int = TOP_N_STATIONS) -> DataFrame:
    aqi_df = checkpointed(
        daily_metrics.select("date", "station_id", "aqi", "aqi_category")
    ).dropna(subset="aqi")
    ranked = top_n_per_key(
        aqi_df, ["date"], [F.desc("aqi"), "station_id"], top_n, "place"
    )
    # An exact median is cheap here: it keeps one counter per distinct value, and the AQI has only 501 values.
    network_stats = aqi_df.groupBy("date").agg(
        F.count("*").alias("stations_ranked"), F.median("aqi").alias("median_aqi")
    )
    return ranked.select("date", "place", "station_id", "aqi", "aqi_category").join(
        network_stats, "date"
    )


def find_unhealthy_streaks(daily_metrics: DataFrame) -> DataFrame:
    unhealthy_days = daily_metrics.where(F.col("aqi") > MAX_MODERATE_AQI)
    # Each station has one row per date, so the window partition size is bounded by the number of days.
    streak_id = F.unix_date("date") - F.row_number().over(
        Window.partitionBy("station_id").orderBy("date")
    )
    by_streak = unhealthy_days.withColumn("streak", streak_id).groupBy(
        "station_id", "streak"
    )
    return by_streak.agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("*").cast("int").alias("day_count"),
        F.max("aqi").alias("peak_aqi"),
        F.min_by("date", F.struct(-F.col("aqi"), "date")).alias("peak_date"),
    ).drop("streak")


def aqi_category_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days in each AQI category, per station and network-wide."""
    return count_days_per_category(_load_daily_metrics(spark, data_dir))


def worst_stations(
    spark: SparkSession, data_dir: str, top_n: int = TOP_N_STATIONS
) -> DataFrame:
    """Rank each day's most polluted stations (top 10 by default) and include the network-wide median AQI."""
    return rank_stations(_load_daily_metrics(spark, data_dir), top_n)


def unhealthy_day_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive days on which a station's AQI was above the Moderate range."""
    return find_unhealthy_streaks(_load_daily_metrics(spark, data_dir))


def _load_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_daily_metrics(read_input(spark, data_dir, "raw_readings"))
