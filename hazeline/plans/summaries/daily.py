"""Daily means and AQI per station, computed from the unfiltered observations."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.measures import measure_value
from hazeline.functions.numbers import tally, exact_mean
from hazeline.functions.times import date_of, utc_now, is_in_date_range
from hazeline.operators.reuse import checkpointed, run_concurrently
from hazeline.plans.summaries.indices import with_aqi
from hazeline.sources.inputs import read_input
from hazeline.sources.store import Store, TableSpec

DAY_KEY = ("station_id", "date")

# Maps each mean column of the daily table to its source measure.
DAILY_MEANS = {
    "avg_pm25": "pm25",
    "avg_pm10": "pm10",
    "avg_pm1": "pm1",
    "avg_pm03": "pm003",
    "avg_temp": "temperature",
    "avg_rh": "rh",
}

DAILY_METRICS = TableSpec(
    "daily_metrics",
    f"""station_id bigint, date date, {", ".join(f"{name} double" for name in DAILY_MEANS)}, aqi int,
    aqi_category string, aqi_partial boolean""",
    key=DAY_KEY,
    dated_by="date",
    stamp="computed_at",
    mutable=True,
)


def is_late_arrival() -> Column:
    """Return whether an observation was loaded on a later date than it was measured."""
    return date_of("loaded_at") > date_of("measured_at")


def with_measurement_date(observations: DataFrame) -> DataFrame:
    return observations.where(F.col("measured_at").isNotNull()).withColumn(
        "date", date_of("measured_at")
    )


def aggregate_daily_metrics(observations: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute daily metrics and ``extra_aggs`` per station. Uses a single aggregation to support streaming."""
    values = with_measurement_date(observations).withColumns(
        {name: measure_value(measure) for name, measure in DAILY_MEANS.items()}
    )
    totals = values.groupBy(*DAY_KEY).agg(
        *[tally(name).alias(name) for name in DAILY_MEANS], *extra_aggs
    )
    means = totals.withColumns({name: exact_mean(name) for name in DAILY_MEANS})
    return with_aqi(means, "avg_pm25", "avg_pm10").drop("pm25_index", "pm10_index")


def daily_aqi(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute and upsert the daily means, AQI and category for every station and date."""
    metrics_table = Store(spark, out_dir)[DAILY_METRICS]
    metrics_table.upsert(
        aggregate_daily_metrics(read_input(spark, data_dir, "raw_readings"))
    )
    metrics_table.compact()
    return metrics_table.read()


def nightly_aqi(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Compute and upsert the daily metrics for one date, yesterday by default. Other dates are not read."""
    day = day or utc_now().date() - timedelta(days=1)
    observations = read_input(spark, data_dir, "raw_readings").where(
        is_in_date_range("measured_at", day, day)
    )
    metrics_table = Store(spark, out_dir)[DAILY_METRICS]
    if not observations.isEmpty():
        metrics_table.upsert(aggregate_daily_metrics(observations))
    return metrics_table.read([day])


def daily_metrics_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recompute and upsert station-days with late-arriving observations, and report what changed.

    Days missing from the table are first inserted from on-time observations only, as in their nightly run.
    """
    observations = read_input(spark, data_dir, "raw_readings")
    is_late = is_late_arrival()
    metrics_table = Store(spark, out_dir)[DAILY_METRICS]

    def insert_nightly_metrics() -> DataFrame:
        daily_metrics = checkpointed(
            aggregate_daily_metrics(observations.where(~is_late))
        )
        metrics_table.insert_absent(daily_metrics)
        return daily_metrics.select(
            *DAY_KEY,
            F.col("aqi").alias("aqi_before"),
            F.lit(True).alias("seen_nightly"),
        )

    def recompute_late_days() -> DataFrame:
        daily_metrics = aggregate_daily_metrics(
            observations, F.count_if(is_late).alias("late_rows")
        )
        return checkpointed(daily_metrics.where(F.col("late_rows") > 0))

    nightly, recomputed = run_concurrently(
        spark, insert_nightly_metrics, recompute_late_days
    )
    metrics_table.upsert(recomputed)

    join_keys = list(DAY_KEY)
    joined = (
        metrics_table.read()
        .join(nightly, join_keys, "left")
        .join(recomputed.select(*join_keys, "late_rows"), join_keys, "left")
    )
    outcome = (
        F.when(F.col("late_rows").isNull(), "kept")
        .when(F.col("seen_nightly"), "replaced")
        .otherwise("inserted")
    )
    audit_cols = (
        outcome.alias("outcome"),
        "aqi_before",
        F.zeroifnull("late_rows").alias("late_rows"),
    )
    return joined.select(*join_keys, *DAILY_MEANS, "aqi", "aqi_category", *audit_cols)


def daily_parameter_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean per station, date and raw parameter name, including unrecognized parameters."""
    grouped = with_measurement_date(
        read_input(spark, data_dir, "raw_readings")
    ).groupBy(*DAY_KEY, "parameter")
    totals = grouped.agg(
        F.count("*").alias("observations"), tally("value").alias("mean_value")
    )
    return totals.withColumn("mean_value", exact_mean("mean_value"))
