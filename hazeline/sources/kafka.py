"""Kafka source for the message log and sink for outputs. Requires Spark's Kafka connector on the classpath."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.times import ISO_FORMAT

MAX_PARTITIONS = 65_536
UNKNOWN_STATION_ID = -1


def read_topic(
    spark: SparkSession, servers: str, topic: str, default_station: int | None = None
) -> DataFrame:
    """Batch-read a topic from the earliest to the latest offset, with the ``raw_messages`` schema."""
    reader = spark.read.format("kafka").options(
        **_subscription_options(servers, topic), endingOffsets="latest"
    )
    return from_kafka_records(reader.load(), default_station)


def stream_topic(
    spark: SparkSession, servers: str, topic: str, default_station: int | None = None
) -> DataFrame:
    """Read a topic as a stream with the ``raw_messages`` schema."""
    reader = spark.readStream.format("kafka").options(
        **_subscription_options(servers, topic)
    )
    return from_kafka_records(reader.load(), default_station)


def publish(df: DataFrame, servers: str, topic: str) -> None:
    """Publish each row as a JSON message. Delivery is at-least-once; the routing jobs deduplicate."""
    to_kafka_records(df).write.format("kafka").option(
        "kafka.bootstrap.servers", servers
    ).option("topic", topic).save()


def from_kafka_records(
    records: DataFrame, default_station: int | None = None
) -> DataFrame:
    """Convert Kafka records to messages. The key is the station ID, and message IDs increase within each partition.

    If the key is not a valid station ID and there is no ``default_station``, the payload is prefixed with an error
    message, which causes the record to be quarantined.
    """
    key = F.col("key").cast("string")
    value = F.col("value").cast("string")
    station_id = F.coalesce(key.try_cast("bigint"), F.lit(default_station))
    error_payload = F.concat_ws(": ", F.lit("no station in key"), key, value)
    since_epoch = F.col("timestamp") - F.timestamp_seconds(F.lit(0))
    return records.select(
        (F.col("offset") * MAX_PARTITIONS + F.col("partition")).alias("message_id"),
        F.coalesce(station_id, F.lit(UNKNOWN_STATION_ID)).alias("station_id"),
        (F.lit("1970-01-01").cast("timestamp_ntz") + since_epoch).alias("appended_at"),
        F.when(station_id.isNull(), error_payload).otherwise(value).alias("payload"),
    )


def to_kafka_records(df: DataFrame) -> DataFrame:
    """Serialize rows as JSON Kafka records keyed by station, with ISO timestamps and null fields omitted."""
    return df.select(
        (F.col("station_id") if "station_id" in df.columns else F.lit(None))
        .cast("string")
        .alias("key"),
        F.to_json(F.struct("*"), {"timestampNTZFormat": ISO_FORMAT}).alias("value"),
    )


def _subscription_options(servers: str, topic: str) -> dict[str, str]:
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
