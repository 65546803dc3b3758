"""Sensor metadata per station, parsed from the responses of the feed's location endpoint."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.columns import optimization_barrier, translate
from hazeline.functions.documents import (
    json_integer,
    parse_json_elements,
    parse_json_object,
)
from hazeline.functions.measures import FEED_NAMES
from hazeline.operators.ranking import first_per_key
from hazeline.operators.reuse import checkpointed
from hazeline.operators.series import SUM, RunningAggregate, OrderedSeries
from hazeline.operators.skew import ensure_parallelism
from hazeline.operators.slices import SliceOverlap
from hazeline.sources.inputs import read_input

SENSOR_FIELDS = "id variant, parameter struct<name string>"


def parse_response_results(body: Column, element_type: str = "string") -> Column:
    """Parse the ``results`` array of a feed response, as JSON strings by default; null on a schema mismatch."""
    return parse_json_object(body, f"results array<{element_type}>")["results"]


def sensor_lists(location_payloads: DataFrame) -> DataFrame:
    """Parse the sensor array of each response's first result into ``sensors``, a map of sensor id to parameter name.

    Responses without that array and entries without an integer id are skipped. For duplicate ids, the last entry wins.
    """
    entries = F.col("entries")
    return (
        ensure_parallelism(location_payloads)
        .withColumn(
            "entries",
            optimization_barrier(
                _filter_entries_with_id(_parse_sensor_entries(F.col("body")))
            ),
        )
        .where(entries.isNotNull())
        .select(
            "fetch_id",
            "station_id",
            "fetched_at",
            _map_id_to_last_name(entries).alias("sensors"),
        )
    )


def get_current_sensors(location_payloads: DataFrame) -> DataFrame:
    """Return one row per sensor in each station's latest valid sensor list, ignoring newer malformed responses."""
    latest_snapshots = first_per_key(
        sensor_lists(location_payloads),
        ["station_id"],
        [F.desc("fetched_at"), F.desc("fetch_id")],
    )
    exploded = latest_snapshots.select(
        "*", F.explode("sensors").alias("sensor_id", "parameter_name")
    )
    measure = translate(F.col("parameter_name"), FEED_NAMES)
    return exploded.select(
        "station_id",
        "sensor_id",
        "parameter_name",
        measure.alias("measure"),
        "fetched_at",
    )


def build_sensor_periods(location_payloads: DataFrame) -> DataFrame:
    """Build one validity period per run of consecutive sensor lists in which a sensor has the same parameter name."""
    snapshots = first_per_key(
        sensor_lists(location_payloads),
        ["station_id", "fetched_at"],
        [F.desc("fetch_id")],
    )
    series = OrderedSeries.of(
        checkpointed(snapshots), ["station_id"], ["fetched_at"], SliceOverlap(after=1)
    )
    window_columns = {
        "list_no": RunningAggregate(SUM, F.lit(1)),
        "next_at": series.shifted(F.col("fetched_at"), 1),
    }
    exploded = series.with_columns(window_columns).rows.select(
        "station_id",
        "fetched_at",
        "list_no",
        "next_at",
        F.explode("sensors").alias("sensor_id", "parameter_name"),
    )
    periods = (
        OrderedSeries.of(exploded, ["station_id", "sensor_id"], ["list_no"])
        .numbered("appearance")
        .with_columns({"lists_missed": F.col("list_no") - F.col("appearance")})
        .runs("period", ["lists_missed", "parameter_name"])
    )
    summary = periods.rows.groupBy(
        "station_id", "sensor_id", "period", "parameter_name"
    ).agg(
        F.min("fetched_at").alias("valid_from"),
        F.max_by("next_at", "list_no").alias("valid_to"),
        F.count("*").alias("fetches"),
    )
    return summary.select(
        "station_id", "sensor_id", "valid_from", "valid_to", "parameter_name", "fetches"
    )


def sensor_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sensors in each station's latest valid response, with the measure column that each one populates."""
    return get_current_sensors(read_input(spark, data_dir, "location_payloads"))


def sensor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the validity periods of each sensor and parameter, so that sensor replacements can be traced."""
    return build_sensor_periods(read_input(spark, data_dir, "location_payloads"))


def _parse_sensor_entries(body: Column) -> Column:
    """Parse a response in one pass, falling back to level-by-level parsing only if it does not match the schema."""
    typed_result = F.get(
        parse_response_results(body, f"struct<sensors array<struct<{SENSOR_FIELDS}>>>"),
        0,
    )
    fallback_result = F.get(
        parse_json_elements(parse_response_results(body), "sensors array<string>"), 0
    )
    return F.coalesce(
        typed_result["sensors"],
        parse_json_elements(fallback_result["sensors"], SENSOR_FIELDS),
    )


def _filter_entries_with_id(entries: Column) -> Column:
    def extract_id_and_name(entry: Column) -> Column:
        return F.struct(
            json_integer(entry["id"]).alias("id"),
            entry["parameter"]["name"].alias("name"),
        )

    return F.filter(
        F.transform(entries, extract_id_and_name), lambda entry: entry["id"].isNotNull()
    )


def _map_id_to_last_name(entries: Column) -> Column:
    reversed_entries = F.reverse(entries)
    deduplicated = F.filter(
        reversed_entries,
        lambda entry, index: F.array_position(reversed_entries["id"], entry["id"])
        == index + 1,
    )
    return F.map_from_entries(deduplicated)
