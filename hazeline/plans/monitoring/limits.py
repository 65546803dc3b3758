"""Reports on how the routing limits affect the data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.aqi import breakpoint_aqi
from hazeline.functions.columns import sum_of
from hazeline.functions.measures import CLEAN, ROUTING_LIMITS, breaches
from hazeline.functions.numbers import tally, exact_mean
from hazeline.functions.times import date_of
from hazeline.plans.ingest.messages import read_decoded, routed_readings
from hazeline.plans.monitoring.alerts import LevelsByMeasure, read_alert_levels
from hazeline.schemas import MEASURES, POLLUTANTS


def compare_limits(readings: DataFrame, levels: LevelsByMeasure) -> DataFrame:
    at_limit = breaches()

    def build_comparison_struct(measure: str) -> Column:
        at_danger = F.col(measure) >= levels[measure].danger
        return F.struct(
            F.lit(measure).alias("measure"),
            F.lit(ROUTING_LIMITS[measure]).alias("routing_limit"),
            F.lit(levels[measure].danger).alias("danger_level"),
            F.count(measure).alias("readings"),
            F.count_if(at_limit[measure] & at_danger).alias("at_both"),
            F.count_if(at_limit[measure] & ~at_danger).alias("limit_only"),
            F.count_if(~at_limit[measure] & at_danger).alias("danger_only"),
            F.count_if(at_limit[measure] & (F.col("breaches") == 1)).alias(
                "sole_cause"
            ),
        )

    with_breach_count = readings.withColumn(
        "breaches", sum_of(breach.cast("int") for breach in at_limit.values())
    )
    return with_breach_count.agg(
        F.array(*map(build_comparison_struct, MEASURES)).alias("all")
    ).select(F.inline("all"))


def compare_clean_with_all(readings: DataFrame) -> DataFrame:
    """Compare daily pollutant means and AQI over all readings with those over clean readings only."""
    scope_filters = {"all": F.lit(True), "clean": F.col("route") == CLEAN}
    scoped_columns = {
        f"{scope}_{name}": F.when(row_filter, F.col(name))
        for scope, row_filter in scope_filters.items()
        for name in POLLUTANTS
    }
    scoped_readings = readings.withColumns(
        {"date": date_of("measured_at"), **scoped_columns}
    )
    daily_stats = scoped_readings.groupBy("station_id", "date").agg(
        *[
            F.count_if(row_filter).alias(f"{scope}_rows")
            for scope, row_filter in scope_filters.items()
        ],
        *[tally(name).alias(name) for name in scoped_columns],
    )
    return (
        daily_stats.withColumns({name: exact_mean(name) for name in scoped_columns})
        .withColumns(
            {
                f"{scope}_aqi": breakpoint_aqi(f"{scope}_pm25", f"{scope}_pm10")
                for scope in scope_filters
            }
        )
        .withColumn("understated_by", F.col("all_aqi") - F.col("clean_aqi"))
    )


def limit_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings that would be routed differently if the danger levels replaced the routing limits."""
    return compare_limits(
        routed_readings(read_decoded(spark, data_dir)),
        read_alert_levels(spark, data_dir),
    )


def filtering_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much daily pollution is understated when only clean readings are kept."""
    return compare_clean_with_all(routed_readings(read_decoded(spark, data_dir)))
