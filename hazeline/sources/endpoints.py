"""Configurable sources and sinks: any input or output can use a Kafka topic, JDBC table or Parquet directory.

The Spark config ``spark.hazeline.source.<table>`` or ``spark.hazeline.sink.<table>`` specifies the endpoint as
``kafka://<servers>/<topic>``, ``jdbc:<url>#<table>``, or the path of a Parquet directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazeline.sources import jdbc, kafka

SOURCE_SETTING = "spark.hazeline.source.{table}"
SINK_SETTING = "spark.hazeline.sink.{table}"
CONNECTIONS_SETTING = "spark.hazeline.databaseConnections"
DEFAULT_CONNECTIONS = 16
TOPIC, DATABASE = "kafka://", "jdbc:"


def get_source_endpoint(spark: SparkSession, table: str) -> str | None:
    return spark.conf.get(SOURCE_SETTING.format(table=table), None)


def get_sink_endpoint(spark: SparkSession, table: str) -> str | None:
    return spark.conf.get(SINK_SETTING.format(table=table), None)


def fetch(spark: SparkSession, endpoint: str, schema_ddl: str) -> DataFrame:
    """Read all rows of an endpoint with the declared schema. JDBC reads are range-partitioned on the first column."""
    if endpoint.startswith(TOPIC):
        return kafka.read_topic(spark, *parse_kafka_endpoint(endpoint))
    if endpoint.startswith(DATABASE):
        fields = StructType.fromDDL(schema_ddl).fields
        df = jdbc.read_database_table(
            spark,
            *_parse_jdbc_endpoint(endpoint),
            _get_max_connections(spark),
            by=fields[0].name
        )
        return df.select(*[F.col(field.name).cast(field.dataType) for field in fields])
    return spark.read.schema(schema_ddl).parquet(endpoint)


def write_to_endpoint(df: DataFrame, endpoint: str) -> None:
    if endpoint.startswith(TOPIC):
        kafka.publish(df, *parse_kafka_endpoint(endpoint))
    elif endpoint.startswith(DATABASE):
        jdbc.append_database_table(
            df, *_parse_jdbc_endpoint(endpoint), _get_max_connections(df.sparkSession)
        )
    else:
        df.write.parquet(endpoint, mode="append")


def parse_kafka_endpoint(endpoint: str) -> list[str]:
    return endpoint.removeprefix(TOPIC).split("/", 1)


def _parse_jdbc_endpoint(endpoint: str) -> list[str]:
    return endpoint.rsplit("#", 1)


def _get_max_connections(spark: SparkSession) -> int:
    return int(spark.conf.get(CONNECTIONS_SETTING, str(DEFAULT_CONNECTIONS)))
