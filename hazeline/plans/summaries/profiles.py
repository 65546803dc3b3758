"""Descriptive statistics, percentiles and correlations of the measures over the full history."""

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.numbers import is_finite, population_std, approx_quantiles
from hazeline.plans.ingest.readings import read_readings, with_finite_measures
from hazeline.schemas import MEASURES

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p98": 0.98}


def describe_measures(readings: DataFrame) -> DataFrame:
    """Compute descriptive statistics for each measure, per station and network-wide (null ``station_id``)."""

    def build_summary_aggs(measure: str) -> list[Column]:
        return [
            F.count("is_reading").alias("row_count"),
            F.count(measure).alias("value_count"),
            F.min(measure).alias("min_value"),
            F.max(measure).alias("max_value"),
            F.avg(measure).alias("mean_value"),
            population_std(measure).alias("std_value"),
        ]

    return _aggregate_by_station_and_network(readings, build_summary_aggs)


def estimate_percentiles(readings: DataFrame) -> DataFrame:
    """Compute approximate percentiles for each measure, per station and network-wide (null ``station_id``)."""

    def build_percentile_aggs(measure: str) -> list[Column]:
        return [
            F.count(measure).alias("value_count"),
            *approx_quantiles(measure, PERCENTILES),
        ]

    return _aggregate_by_station_and_network(readings, build_percentile_aggs).where(
        F.col("value_count") > 0
    )


def correlate_measures(readings: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each pair of measures per station, using rows where both are finite."""
    pairs = list(combinations(MEASURES, 2))
    stacked = F.stack(
        F.lit(len(pairs)),
        *[arg for i, pair in enumerate(pairs) for arg in (F.lit(i), *pair)]
    )
    both_finite = is_finite("a") & is_finite("b")
    pair_values = readings.select(
        "station_id", stacked.alias("pair_no", "a", "b")
    ).withColumns({name: F.when(both_finite, F.col(name)) for name in "ab"})
    correlations = pair_values.groupBy("station_id", "pair_no").agg(
        F.count("a").alias("pair_rows"),
        F.try_divide(
            F.covar_pop("a", "b"), population_std("a") * population_std("b")
        ).alias("correlation"),
    )
    pair_names = F.get(F.lit([list(pair) for pair in pairs]), "pair_no")
    clamped = F.when(
        is_finite("correlation"),
        F.least(F.greatest("correlation", F.lit(-1.0)), F.lit(1.0)),
    )
    name_cols = pair_names[0].alias("measure_a"), pair_names[1].alias("measure_b")
    return correlations.select(
        "station_id", *name_cols, "pair_rows", clamped.alias("correlation")
    )


def measure_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the count, range, mean and standard deviation of every measure, per station and network-wide."""
    return describe_measures(read_readings(spark, data_dir, out_dir))


def approx_measure_percentiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the median and upper percentiles of every measure, as a guide for setting thresholds."""
    return estimate_percentiles(read_readings(spark, data_dir, out_dir))


def measure_correlations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Correlate each station's measures to detect sensors that disagree or only track humidity."""
    return correlate_measures(read_readings(spark, data_dir, out_dir))


def _aggregate_by_station_and_network(
    readings: DataFrame, build_aggs: Callable[[str], list[Column]]
) -> DataFrame:
    """Aggregate the finite values of all measures in a single scan, then unpivot to one row per measure."""
    measure_aggs = F.array(
        *[
            F.struct(F.lit(name).alias("measure"), *build_aggs(name))
            for name in MEASURES
        ]
    ).alias("all")
    group_key = F.explode(F.array("station_id", F.lit(None))).alias("station_id")
    values = with_finite_measures(readings).select(
        group_key, *MEASURES, F.lit(True).alias("is_reading")
    )
    # Append an all-null row so that empty input still yields the network-wide result, which a rollup would omit.
    padded = values.unionByName(
        readings.sparkSession.range(1, numPartitions=1).select(),
        allowMissingColumns=True,
    )
    return (
        padded.groupBy("station_id")
        .agg(measure_aggs)
        .select("station_id", F.inline("all"))
    )
