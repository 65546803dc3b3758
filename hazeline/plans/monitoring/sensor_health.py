"""Sensor health checks: flatline detection and feature drift."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.measures import is_complete
from hazeline.functions.numbers import population_std
from hazeline.operators.reuse import checkpointed
from hazeline.operators.series import MAX
from hazeline.operators.skew import lookup_join
from hazeline.operators.slices import SliceOverlap
from hazeline.plans.ingest.readings import (
    read_readings,
    build_station_series,
    with_finite_measures,
)
from hazeline.plans.monitoring.gates import (
    is_new_reading,
    get_last_training_times,
    read_training_log,
)
from hazeline.schemas import MEASURES, PARTICLE_MASSES

MIN_FLATLINE_ROWS = 6


def find_flatline_runs(
    readings: DataFrame, min_rows: int = MIN_FLATLINE_ROWS
) -> DataFrame:
    """Find runs of complete readings with identical particle masses. Duplicate timestamps count once."""
    measured_at = F.col("measured_at")
    masses = F.struct(*PARTICLE_MASSES)
    starts_run = F.col("starts_run")
    series = build_station_series(readings.where(is_complete()), SliceOverlap(before=1))
    runs = (
        series.with_columns({"previous_at": series.shifted(measured_at, -1)})
        .where(~F.col("previous_at").eqNullSafe(measured_at))
        .neighbours(masses, ["previous_masses"])
        .with_columns({"starts_run": ~masses.eqNullSafe(F.col("previous_masses"))})
        .running(MAX, {"started_at": F.when(starts_run, measured_at)})
    )
    # Most runs have a single row. Longer runs can be summarized without their first row, so filter before aggregating.
    run_rows = runs.rows.where(~starts_run) if min_rows > 1 else runs.rows
    summary = run_rows.groupBy("station_id", "started_at").agg(
        F.max(measured_at).alias("ended_at"),
        (F.count_if(~starts_run) + 1).alias("readings"),
        *[F.min(mass).alias(mass) for mass in PARTICLE_MASSES],
    )
    return summary.where(F.col("readings") >= min_rows)


def compute_drift_since_training(
    readings: DataFrame, training_log: DataFrame
) -> DataFrame:
    """Compare values after the last training run with the baseline up to that run, per station and measure."""
    joined = lookup_join(
        with_finite_measures(readings),
        get_last_training_times(training_log).dropna(),
        ["station_id"],
    )
    baseline = checkpointed(
        joined.where(~is_new_reading())
        .groupBy("station_id")
        .agg(*map(_baseline_stats, MEASURES))
    )
    new_by_station = lookup_join(
        joined.where(is_new_reading()), baseline, ["station_id"]
    ).groupBy("station_id")
    stats = new_by_station.agg(*map(_stats_vs_baseline, MEASURES)).join(
        baseline, "station_id"
    )
    measure_structs = [
        F.struct(
            F.lit(name).alias("measure"),
            F.col(f"old_{name}").alias("old"),
            F.col(f"new_{name}").alias("new"),
        )
        for name in MEASURES
    ]
    per_measure = stats.select("station_id", F.inline(F.array(*measure_structs)))
    return per_measure.where(
        (F.col("old.count") > 0) & (F.col("new.count") > 0)
    ).select(
        "station_id",
        "measure",
        *[
            F.col(f"{period}.{stat}").alias(f"{period}_{stat}")
            for stat in ("count", "mean")
            for period in ("old", "new")
        ],
        F.col("old.std").alias("old_std"),
        F.try_divide(F.col("new.mean") - F.col("old.mean"), F.col("old.std")).alias(
            "shift"
        ),
        "new.outside_range",
    )


def stuck_sensor_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_rows: int = MIN_FLATLINE_ROWS,
) -> DataFrame:
    """Find runs of identical particle values that are long enough to fill a forecast's lookback window."""
    return find_flatline_runs(read_readings(spark, data_dir, out_dir), min_rows)


def feature_drift(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the drift of each measure from the training data of the station's model."""
    return compute_drift_since_training(
        read_readings(spark, data_dir, out_dir),
        read_training_log(spark, data_dir, out_dir),
    )


def _baseline_stats(measure: str) -> Column:
    agg_funcs = {
        "count": F.count,
        "mean": F.avg,
        "std": population_std,
        "min": F.min,
        "max": F.max,
    }
    return F.struct(
        *[agg_func(measure).alias(stat) for stat, agg_func in agg_funcs.items()]
    ).alias(f"old_{measure}")


def _stats_vs_baseline(measure: str) -> Column:
    in_range = F.col(measure).between(
        F.col(f"old_{measure}.min"), F.col(f"old_{measure}.max")
    )
    stats = (
        F.count(measure).alias("count"),
        F.avg(measure).alias("mean"),
        F.count_if(~in_range).alias("outside_range"),
    )
    return F.struct(*stats).alias(f"new_{measure}")
