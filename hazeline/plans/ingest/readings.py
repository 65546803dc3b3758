"""Appends, compaction and incremental reads for the readings and anomalies tables."""

from collections.abc import Callable
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.measures import ANOMALOUS, CLEAN, is_complete
from hazeline.functions.numbers import finite_columns
from hazeline.functions.times import date_literal, date_of, day_start, timestamp_literal
from hazeline.operators.reuse import checkpointed, run_concurrently
from hazeline.operators.series import OrderedSeries
from hazeline.operators.skew import lookup_join
from hazeline.operators.slices import NO_OVERLAP, SliceOverlap
from hazeline.plans.ingest.messages import decode, routed_readings
from hazeline.plans.ingest.routing import ROUTE_LOGS
from hazeline.schemas import INPUT_SCHEMAS, MEASURES, MEASURE_COLUMNS, READING_KEY
from hazeline.sources.inputs import read_input
from hazeline.sources.progress import unhandled
from hazeline.sources.shared_tables import (
    get_added_rows,
    backfill_missing_rows,
    union_added_rows,
)
from hazeline.sources.store import Store, Table, TableSpec

READINGS = TableSpec(
    "processed_readings",
    INPUT_SCHEMAS["processed_readings"],
    READING_KEY,
    dated_by="measured_at",
)
ANOMALIES = TableSpec(
    "anomalies",
    f"{READINGS.columns}, failed_parameter string, value double, threshold double, severity string",
    READING_KEY,
    dated_by="measured_at",
)
COMPACTED_READINGS = TableSpec(
    "compacted_readings",
    f"""station_id bigint, measured_at timestamp_ntz, id bigint, {MEASURE_COLUMNS}, copies bigint,
    conflicting boolean, reading_no bigint""",
    READING_KEY,
    dated_by="measured_at",
)
READING_DAYS = TableSpec(
    "reading_days",
    "station_id bigint, date date, complete boolean",
    ("station_id", "date", "complete"),
    "date",
)
# Keys of the readings seen on any route, so that a duplicate with different values is not routed again.
ROUTED_KEYS = TableSpec(
    "routed_keys",
    "station_id bigint, measured_at timestamp_ntz",
    READING_KEY,
    "measured_at",
)

_TABLES_BY_ROUTE = {CLEAN: READINGS, ANOMALOUS: ANOMALIES}
_END_OF_DAY_OFFSET = timedelta(days=1, microseconds=-1)


def read_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the input readings, plus any that ingestion has added in ``out_dir``."""
    input_readings = read_input(spark, data_dir, "processed_readings")
    return (
        union_added_rows(input_readings, Store(spark, out_dir)[READINGS])
        if out_dir
        else input_readings
    )


def build_station_series(
    readings: DataFrame, overlap: SliceOverlap = NO_OVERLAP, scaled: bool = False
) -> OrderedSeries:
    """Build a per-station series ordered by measurement time, with ``id`` as the tiebreaker."""
    return OrderedSeries.of(
        readings, ["station_id"], ["measured_at", "id"], overlap, scaled
    )


def with_finite_measures(readings: DataFrame) -> DataFrame:
    return readings.withColumns(finite_columns(MEASURES))


def append_routed_readings(readings: DataFrame, store: Store) -> None:
    """Append clean readings to the readings table and anomalous ones to the anomalies table, skipping existing keys."""
    writes = [
        partial(_append_readings, store[spec], readings.where(F.col("route") == route))
        for route, spec in _TABLES_BY_ROUTE.items()
    ]
    run_concurrently(store.spark, *writes)


def append_published_readings(store: Store) -> None:
    """Like :func:`append_routed_readings`, for rows added to the clean and anomalous logs since the last call."""
    table_log_pairs = [
        (store[spec], store[ROUTE_LOGS[route]])
        for route, spec in _TABLES_BY_ROUTE.items()
    ]
    run_concurrently(
        store.spark,
        *[
            partial(table.follow, log, partial(_append_readings, table))
            for table, log in table_log_pairs
        ],
    )


def get_earliest_change_times(new_readings: DataFrame) -> DataFrame:
    """Return ``changed_from`` per station: the earliest time at which the new readings can affect derived data."""
    return new_readings.groupBy("station_id").agg(
        F.min("measured_at").alias("changed_from")
    )


def update_reading_index(store: Store) -> None:
    """Update the index of dates on which each station has readings. Call this after every write of readings."""
    index = store[READING_DAYS]

    def append_new_days(new_readings: DataFrame, label: str) -> None:
        complete = is_complete().eqNullSafe(True)
        days = new_readings.select(
            "station_id",
            date_of("measured_at").alias("date"),
            complete.alias("complete"),
        )
        index.append(index.absent(days.distinct()), label)

    index.follow(store[READINGS], append_new_days)


def sync_from_readings(
    target_table: Table, update: Callable[[DataFrame, str], None]
) -> None:
    """Incrementally update a table from the readings indexed so far. Safe to run while readings are being appended."""
    readings = target_table.store[READINGS]
    index = target_table.store[READING_DAYS]
    target_table.follow(readings, update, upto=index.followed(readings))


def read_readings_since(start_times: DataFrame, store: Store) -> DataFrame:
    """Read the indexed readings of each station in ``start_times`` from ``since`` onward; null means no lower bound.

    The scan is pruned to dates with matching readings, and within each date to files that extend to the earliest
    requested time or later.
    """
    since = F.coalesce("since", timestamp_literal(datetime.min))
    midnight = day_start("date")
    readings = store[READINGS]
    first_date = start_times.agg(F.min(date_of(since))).first()[0] or date.max
    days = (
        store[READING_DAYS]
        .read(F.col("date") >= date_literal(first_date))
        .join(start_times, "station_id")
    )
    days = days.where(F.col("date") >= date_of(since))
    candidates = readings.read(
        readings.during(
            days, F.greatest(since, midnight), midnight + _END_OF_DAY_OFFSET
        )
    )
    return lookup_join(candidates, start_times, ["station_id"]).where(
        F.col("measured_at") >= since
    )


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep the first stored row per reading key, adding a sequence number, a copy count and a conflict flag."""
    series = build_station_series(
        with_finite_measures(readings), SliceOverlap(before=1)
    )
    measured_at = F.col("measured_at")
    measures = F.struct(*MEASURES)
    is_duplicate = measured_at.eqNullSafe(series.shifted(measured_at, -1))
    flags = {
        "is_first": ~is_duplicate,
        "conflicting": is_duplicate
        & ~measures.eqNullSafe(series.shifted(measures, -1)),
    }
    numbered = (
        series.with_columns(flags)
        .numbered("reading_no", weight=F.col("is_first").cast("int"))
        .rows
    )
    return numbered.groupBy(*READING_KEY, "reading_no").agg(
        *[
            F.max(F.when(F.col("is_first"), F.col(name))).alias(name)
            for name in ("id", *MEASURES)
        ],
        F.count("*").alias("copies"),
        F.bool_or("conflicting").alias("conflicting"),
    )


def store_routed_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Idempotently append the log's clean and anomalous readings to their tables, and return the added rows."""
    store = Store(spark, out_dir)
    existing = read_input(spark, data_dir, "processed_readings")
    with unhandled(
        read_input(spark, data_dir, "raw_messages"), "message_id", store, "storing"
    ) as messages:
        readings, _ = run_concurrently(
            spark,
            lambda: checkpointed(routed_readings(decode(messages))),
            lambda: backfill_missing_rows(existing, store[READINGS]),
        )
        new_readings = store[ROUTED_KEYS].absent(readings)
        append_routed_readings(new_readings, store)
        store[ROUTED_KEYS].append(new_readings)

    def with_target_table(added_rows: DataFrame, spec: TableSpec) -> DataFrame:
        return added_rows.select(
            *READING_KEY, F.lit(spec.name).alias("target_table"), *MEASURES
        )

    return with_target_table(get_added_rows(existing, store[READINGS]), READINGS).union(
        with_target_table(store[ANOMALIES].read(), ANOMALIES)
    )


def compact_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rewrite the stored readings partitioned by date and sorted by time, removing duplicates left by reruns."""
    compacted = Store(spark, out_dir)[COMPACTED_READINGS]
    compacted.rewrite(deduplicate_readings(read_readings(spark, data_dir, out_dir)))
    return compacted.read()


def _append_readings(
    table: Table, readings: DataFrame, label: str | None = None
) -> None:
    """Insert new readings with null anomaly details.

    Routing does not report which measure failed; ``anomaly_details`` lists that.
    """
    null_details = dict.fromkeys(
        ("failed_parameter", "value", "threshold", "severity"), F.lit(None)
    )
    table.insert_absent_with_ids(readings.withColumns(null_details), label)
