"""Pivot long-format observations, from the observations table or from CSV exports, into wide readings."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.measures import FEED_NAMES, STORED_NAMES, measure_value
from hazeline.functions.numbers import finite_or_null, is_finite
from hazeline.functions.times import parse_iso_timestamp
from hazeline.operators.reuse import cached, checkpointed, run_concurrently
from hazeline.schemas import MEASURES, READING_KEY
from hazeline.sources.exports import CsvExports
from hazeline.sources.inputs import read_input
from hazeline.sources.store import Store, TableSpec

EXPORT_PROBLEMS = TableSpec(
    "export_problems",
    "station_id bigint, file string, problem string, lines bigint, example string",
    stamp="read_at",
)

_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def pivot_observations(
    observations: DataFrame, name_mapping: Mapping[str, str] = STORED_NAMES
) -> DataFrame:
    """Pivot to one row per station and timestamp, with each measure's mean and the count of valid observations."""
    is_valid = (
        F.col("measured_at").isNotNull()
        & is_finite("value")
        & F.col("parameter").isin(*name_mapping)
    )
    means = [
        F.avg(measure_value(measure, name_mapping)).alias(measure)
        for measure in MEASURES
    ]
    return (
        observations.where(is_valid)
        .groupBy(*READING_KEY)
        .agg(*means, F.count("*").alias("observations"))
    )


def parse_exports(exports: CsvExports) -> DataFrame:
    """Parse CSV data lines into typed observations. Invalid lines get a ``problem`` and keep their raw text."""
    raw_value = F.col("value")
    parsed_value = F.when(
        raw_value.rlike(_DECIMAL_PATTERN), raw_value.try_cast("double")
    )
    problem = (
        F.when(F.col("measured_at").isNull(), "bad_time")
        .when(
            ~F.col("parameter").isin(*FEED_NAMES).eqNullSafe(True), "unknown_parameter"
        )
        .when(finite_or_null("value").isNull(), "bad_value")
    )
    raw_time = F.col("time")
    truncated_time = F.when(
        raw_time.contains("."), F.regexp_replace(raw_time, r"(\.\d{6})\d+", "$1")
    ).otherwise(raw_time)
    typed = exports.lines.withColumns(
        {"measured_at": parse_iso_timestamp(truncated_time), "value": parsed_value}
    )
    validated = typed.withColumn("problem", problem).drop("time")
    return validated.withColumn(
        "line", F.when(F.col("problem").isNotNull(), F.col("line"))
    )


def pivot_history(observations: DataFrame) -> DataFrame:
    return pivot_observations(observations, FEED_NAMES).drop("observations")


def export_problems(exports: CsvExports, observations: DataFrame) -> DataFrame:
    """List unreadable files, and count skipped lines per file and problem with an example of each."""
    skipped_lines = observations.where(F.col("problem").isNotNull()).groupBy(
        "station_id", "file", "problem"
    )
    unreadable_files = exports.files.where(F.col("places").isNull()).select(
        "station_id", "file", F.lit("unreadable_file").alias("problem")
    )
    skipped_counts = skipped_lines.agg(
        F.count("*").alias("lines"), F.min("line").alias("example")
    )
    return skipped_counts.unionByName(unreadable_files, allowMissingColumns=True)


def load_history(exports: CsvExports, store: Store) -> DataFrame:
    """Load exports as wide readings, and record skipped files and lines in ``export_problems``."""
    with cached(parse_exports(exports)) as observations:
        history, _ = run_concurrently(
            store.spark,
            lambda: checkpointed(pivot_history(observations)),
            lambda: store[EXPORT_PROBLEMS].rewrite(
                export_problems(exports, observations)
            ),
        )
    return history


def read_csv_exports(
    spark: SparkSession, data_dir: str, exports_dir: str | None = None
) -> CsvExports:
    """Read the CSV files under ``exports_dir`` if given, otherwise those archived in the ``history_files`` table."""
    if exports_dir:
        return CsvExports.in_folder(spark, exports_dir)
    return CsvExports.in_table(read_input(spark, data_dir, "history_files"))


def load_history_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    exports_dir: str | None = None,
) -> DataFrame:
    """Combine CSV exports of any layout into one wide history, averaging duplicate observations."""
    return load_history(
        read_csv_exports(spark, data_dir, exports_dir), Store(spark, out_dir)
    )


def pivot_raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the stored observations into wide readings, accepting both spellings of the measure names."""
    return pivot_observations(read_input(spark, data_dir, "raw_readings"))
