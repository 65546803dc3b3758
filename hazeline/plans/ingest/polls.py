"""Parse the feed's per-sensor responses into one wide reading per poll."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazeline.functions.columns import optimization_barrier, translate
from hazeline.functions.documents import (
    in_range,
    has_json_value,
    json_integer,
    json_number,
    parse_json_elements,
    parse_json_object,
)
from hazeline.functions.measures import FEED_NAMES
from hazeline.operators.asof import asof_join
from hazeline.operators.reuse import checkpointed, run_concurrently
from hazeline.operators.skew import ensure_parallelism
from hazeline.plans.ingest.sensors import parse_response_results, sensor_lists
from hazeline.schemas import MEASURES, MEASURE_COLUMNS
from hazeline.sources.inputs import read_input
from hazeline.sources.store import Store, TableSpec

RESULT_FIELDS = "sensorsId bigint, sensorId bigint, value double"
UNTYPED_RESULT_FIELDS = "sensorsId variant, sensorId variant, value variant"

POLLED_READINGS = TableSpec(
    "polled_messages",
    f"poll_id bigint, station_id bigint, measured_at timestamp_ntz, {MEASURE_COLUMNS}",
    key=("poll_id",),
    dated_by="measured_at",
    format="json",
)
REJECTED_POLLS = TableSpec(
    "rejected_polls",
    "poll_id bigint, station_id bigint, polled_at timestamp_ntz, reason string, body string",
    key=("poll_id",),
    dated_by="polled_at",
)

_POLL_KEY = ["station_id", "measured_at", "poll_id"]


def parse_polls(latest_payloads: DataFrame) -> DataFrame:
    """Parse and deduplicate polls. A poll with no ``entries`` gets a rejection ``reason`` and keeps its ``body``."""
    body, entries = F.col("body"), F.col("entries")
    parse_error = F.when(
        parse_json_object(body, "results string").isNull(), "malformed"
    ).otherwise("no_results")
    reason = F.when(entries.isNull(), parse_error).when(F.size(entries) == 0, "empty")
    return (
        ensure_parallelism(latest_payloads)
        .withColumn("entries", optimization_barrier(_parse_entries(body)))
        .withColumn("reason", reason)
        .withColumn("body", F.when(F.col("reason").isNotNull(), body))
        .distinct()
    )


def parse_payloads(
    latest_payloads: DataFrame, location_payloads: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the parsed polls and sensor lists, checkpointed so that downstream steps never reparse a payload."""
    polls, sensor_snapshots = run_concurrently(
        latest_payloads.sparkSession,
        lambda: checkpointed(parse_polls(latest_payloads)),
        lambda: checkpointed(sensor_lists(location_payloads)),
    )
    return polls, sensor_snapshots


def resolve_poll_entries(polls: DataFrame, sensor_snapshots: DataFrame) -> DataFrame:
    """Explode accepted polls to one row per entry, resolved against the station's sensor list as of the poll time.

    ``problem`` gives the reason an entry cannot populate a measure column; it is null for valid entries.
    """
    accepted = polls.where(F.col("reason").isNull()).select(
        "station_id",
        F.col("polled_at").alias("measured_at"),
        F.col("poll_id").alias("id"),
        "entries",
    )
    renamed_snapshots = sensor_snapshots.withColumnsRenamed(
        {"fetched_at": "measured_at", "fetch_id": "id"}
    )
    joined = asof_join(
        accepted, renamed_snapshots, ["station_id"], "measured_at", "id", "sensors"
    )
    sensors = F.col("sensors")
    sensor_id = F.col("entry.sensor_id")
    value = F.col("entry.value")
    problem = (
        F.when(~F.col("entry.names_sensor"), "no_sensor_id")
        .when(sensors.isNull(), "no_sensor_list")
        .when(
            sensor_id.isNull() | ~F.map_contains_key(sensors, sensor_id),
            "unlisted_sensor",
        )
        .when(F.col("measure").isNull(), "unknown_parameter")
        .when(value.isNull(), "no_value")
    )
    return (
        joined.withColumnRenamed("id", "poll_id")
        .select(
            *_POLL_KEY, "sensors", F.posexplode("entries").alias("position", "entry")
        )
        .withColumn("parameter_name", F.try_element_at(sensors, sensor_id))
        .withColumn("measure", translate(F.col("parameter_name"), FEED_NAMES))
        .select(
            *_POLL_KEY,
            "position",
            sensor_id,
            "parameter_name",
            "measure",
            value,
            problem.alias("problem"),
        )
    )


def build_poll_readings(polls: DataFrame, sensor_snapshots: DataFrame) -> DataFrame:
    """Build one reading per accepted poll, timestamped at the poll, with the last non-null value of each measure."""

    def last_value(measure: str) -> Column:
        has_value = (F.col("measure") == measure) & F.col("value").isNotNull()
        return F.max_by("value", F.when(has_value, F.col("position"))).alias(measure)

    return (
        resolve_poll_entries(polls, sensor_snapshots)
        .groupBy(*_POLL_KEY)
        .agg(*map(last_value, MEASURES))
    )


def classify_entry_outcomes(polls: DataFrame, sensor_snapshots: DataFrame) -> DataFrame:
    """Label each resolved entry with an ``outcome``: its problem if any, otherwise ``used`` or ``overwritten``."""
    measure_window = Window.partitionBy(*_POLL_KEY, "measure", "problem")
    valid_outcome = F.when(
        F.col("position") == F.max("position").over(measure_window), "used"
    ).otherwise("overwritten")
    return (
        resolve_poll_entries(polls, sensor_snapshots)
        .withColumn("outcome", F.coalesce("problem", valid_outcome))
        .drop("problem")
    )


def publish_polls(polls: DataFrame, readings: DataFrame, store: Store) -> None:
    """Publish the readings and record the rejected polls, skipping polls that were already processed."""
    run_concurrently(
        store.spark,
        lambda: store[POLLED_READINGS].insert_absent(readings),
        lambda: store[REJECTED_POLLS].insert_absent(
            polls.where(F.col("reason").isNotNull())
        ),
    )


def read_payloads(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return parse_payloads(
        *(
            read_input(spark, data_dir, name)
            for name in ("latest_payloads", "location_payloads")
        )
    )


def fetch_and_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Pivot each landed poll into one wide reading and publish it idempotently as a JSON message."""
    store = Store(spark, out_dir)
    polls, sensor_snapshots = read_payloads(spark, data_dir)
    publish_polls(polls, build_poll_readings(polls, sensor_snapshots), store)
    return store[POLLED_READINGS].read()


def polled_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every polled value with its sensor, parameter and outcome."""
    return classify_entry_outcomes(*read_payloads(spark, data_dir))


def dropped_sensor_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count polled values per station and outcome, showing how many were used and why the rest were dropped."""
    outcomes = polled_values(spark, data_dir).groupBy("station_id", "outcome")
    return outcomes.agg(
        F.count("*").alias("entries"), F.count_distinct("poll_id").alias("polls")
    )


def _parse_entries(body: Column) -> Column:
    """Parse a response in one pass, falling back to per-entry parsing only if it does not match the schema."""
    typed_entries = F.transform(
        parse_response_results(body, f"struct<{RESULT_FIELDS}>"), _parse_typed_entry
    )
    return F.coalesce(
        typed_entries,
        F.transform(
            parse_json_elements(parse_response_results(body), UNTYPED_RESULT_FIELDS),
            _parse_variant_entry,
        ),
    )


def _parse_typed_entry(result: Column) -> Column:
    """Parse an entry, taking the sensor id from ``sensorsId``, or from ``sensorId`` if that is missing or 0."""
    sensor_id = F.when(result["sensorsId"] != 0, result["sensorsId"]).otherwise(
        result["sensorId"]
    )
    return _entry_struct(sensor_id.isNotNull(), sensor_id, in_range(result["value"]))


def _parse_variant_entry(result: Column) -> Column:
    """Like :func:`_parse_typed_entry`, but for variant fields that may hold any JSON value."""
    preferred_id = result["sensorsId"]
    fallback_id = result["sensorId"]
    sensor_id = F.when(
        has_json_value(preferred_id) & ~json_number(preferred_id).eqNullSafe(0),
        preferred_id,
    ).otherwise(fallback_id)
    return _entry_struct(
        has_json_value(sensor_id), json_integer(sensor_id), json_number(result["value"])
    )


def _entry_struct(has_sensor_id: Column, sensor_id: Column, value: Column) -> Column:
    return F.struct(
        has_sensor_id.alias("names_sensor"),
        sensor_id.alias("sensor_id"),
        value.alias("value"),
    )
