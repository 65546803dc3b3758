"""Sessionization for alerts on anomaly episodes and station inactivity.

Spark's session windows require a watermark, which would drop late messages. Instead, sessions are stored as time
spans, and each micro-batch is merged with only the stored spans it can affect.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazeline.functions.measures import ANOMALOUS
from hazeline.functions.times import total_seconds
from hazeline.operators.reuse import cached, checkpointed
from hazeline.operators.series import OrderedSeries
from hazeline.operators.skew import lookup_join
from hazeline.operators.slices import SliceOverlap
from hazeline.operators.spans import merge_spans, preaggregate_spans
from hazeline.plans.ingest.messages import decode, routed_readings
from hazeline.schemas import READING_KEY
from hazeline.sources.inputs import stream_input
from hazeline.sources.store import MutableTable, Store, TableSpec
from hazeline.streaming.runner import start_batches

EPISODE_GAP_MINUTES = 30
INACTIVITY_GAP_SECONDS = 600

_SPAN_FIELDS = "station_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz"
_SPAN_KEY = ("station_id", "started_at")
_EPISODE_AGGREGATES = {"readings": F.sum, "max_pm25": F.max, "max_pm10": F.max}

ANOMALY_EPISODES = TableSpec(
    "anomaly_episodes",
    f"{_SPAN_FIELDS}, readings bigint, max_pm25 double, max_pm10 double",
    key=_SPAN_KEY,
    dated_by="started_at",
    mutable=True,
)
SEEN_READINGS = TableSpec(
    "episode_readings_seen",
    "station_id bigint, measured_at timestamp_ntz",
    READING_KEY,
    dated_by="measured_at",
)
ACTIVE_SPANS = TableSpec(
    "active_spans",
    f"{_SPAN_FIELDS}, resumed_at timestamp_ntz",
    _SPAN_KEY,
    "started_at",
    mutable=True,
)


def start_episode_stream(
    messages: DataFrame, store: Store, gap: timedelta, every: str | None = None
) -> StreamingQuery:
    """Sessionize anomalous readings. Messages must arrive in log order because deduplication keeps the first copy."""
    episodes = store[ANOMALY_EPISODES]
    seen_readings = store[SEEN_READINGS]

    def process_batch(batch_df: DataFrame, label: str) -> None:
        readings = seen_readings.absent(checkpointed(routed_readings(decode(batch_df))))
        anomalies = readings.where(F.col("route") == ANOMALOUS).withColumns(
            {"readings": F.lit(1), "max_pm25": F.col("pm25"), "max_pm10": F.col("pm10")}
        )
        new_spans = checkpointed(
            preaggregate_spans(
                anomalies, ["station_id"], "measured_at", gap, _EPISODE_AGGREGATES
            )
        )
        affected = _find_affected_spans(episodes, new_spans, F.col("ended_at") + gap)
        _replace(
            episodes,
            affected,
            merge_spans(
                new_spans.unionByName(affected),
                ["station_id"],
                gap,
                _EPISODE_AGGREGATES,
            ),
            label,
        )
        # Mark readings as seen last, so that a retried batch still treats the same readings as new.
        seen_readings.append(readings, label)

    return start_batches(messages, store, "anomaly_episodes", process_batch, every)


def start_activity_stream(
    messages: DataFrame, store: Store, gap: timedelta, every: str | None = None
) -> StreamingQuery:
    """Maintain each station's activity spans, with ``resumed_at`` set to the start of the next span."""
    spans_table = store[ACTIVE_SPANS]

    def process_batch(batch_df: DataFrame, label: str) -> None:
        new_spans = checkpointed(
            preaggregate_spans(batch_df, ["station_id"], "appended_at", gap, {})
        )
        affected = _find_affected_spans(spans_table, new_spans, F.col("resumed_at"))
        merged = merge_spans(
            new_spans.unionByName(affected.drop("resumed_at")), ["station_id"], gap, {}
        )
        series = OrderedSeries.of(
            merged, ["station_id"], ["started_at"], SliceOverlap(after=1)
        )
        with_next_start = series.with_columns(
            {"resumed_at": series.shifted(F.col("started_at"), 1)}
        )
        _replace(spans_table, affected, with_next_start.rows, label)

    return start_batches(
        messages.select("station_id", "appended_at"),
        store,
        "silent_stations",
        process_batch,
        every,
    )


def find_inactivity_gaps(store: Store, gap: timedelta) -> DataFrame:
    """Return inactive periods longer than ``gap``. Ongoing ones are measured to the latest message of any station."""
    spans = store[ACTIVE_SPANS].read()
    idle_time = F.coalesce("resumed_at", spans.agg(F.max("ended_at")).scalar()) - F.col(
        "ended_at"
    )
    return spans.where(idle_time > gap).select(
        "station_id",
        F.col("ended_at").alias("silent_from"),
        "resumed_at",
        total_seconds(idle_time).alias("silent_seconds"),
    )


def stream_anomaly_episodes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    gap_minutes: float = EPISODE_GAP_MINUTES,
) -> DataFrame:
    """Group anomalous readings at most ``gap_minutes`` apart into episodes, so one smoke event raises one alert."""
    store = Store(spark, out_dir)
    messages = stream_input(spark, data_dir, "raw_messages")
    start_episode_stream(
        messages, store, timedelta(minutes=gap_minutes), every
    ).awaitTermination()
    return store[ANOMALY_EPISODES].read()


def stream_silent_stations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    silence_seconds: float = INACTIVITY_GAP_SECONDS,
) -> DataFrame:
    """Report each period over ``silence_seconds`` in which a station sent no messages, and when it resumed."""
    store = Store(spark, out_dir)
    gap = timedelta(seconds=silence_seconds)
    start_activity_stream(
        stream_input(spark, data_dir, "raw_messages"), store, gap, every
    ).awaitTermination()
    return find_inactivity_gaps(store, gap)


def _get_last_starts_table(spans_table: MutableTable) -> MutableTable:
    schema = "station_id bigint, last_start timestamp_ntz"
    return spans_table.store[
        TableSpec(
            f"{spans_table.spec.name}_last", schema, key=("station_id",), mutable=True
        )
    ]


def _find_affected_spans(
    table: MutableTable, new_spans: DataFrame, upper_bound: Column
) -> DataFrame:
    """Return the stored spans whose ``upper_bound`` is null or not before their station's earliest new span.

    If all new spans arrive in order, only each station's last span can be affected, so the scan is pruned to those.
    """
    if not table.exists():
        return table.read()
    min_starts = new_spans.groupBy("station_id").agg(
        F.min("started_at").alias("earliest")
    )
    last_start = F.col("last_start")
    station_starts = checkpointed(
        min_starts.join(_get_last_starts_table(table).read(), "station_id", "left")
    )
    in_order = station_starts.where(F.col("earliest") <= last_start).isEmpty()
    candidates = table.read(
        table.during(station_starts, last_start, last_start) if in_order else None
    )
    spans = lookup_join(
        candidates,
        station_starts.drop("last_start"),
        ["station_id"],
        spread_by="started_at",
    )
    return checkpointed(
        spans.where(upper_bound.isNull() | (upper_bound >= F.col("earliest"))).drop(
            "earliest"
        )
    )


def _replace(
    table: MutableTable, affected: DataFrame, merged: DataFrame, label: str
) -> None:
    with cached(merged):
        table.replace(affected, merged, label)
        _get_last_starts_table(table).upsert(
            merged.groupBy("station_id").agg(F.max("started_at").alias("last_start")),
            label,
        )
