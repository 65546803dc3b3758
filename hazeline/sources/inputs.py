"""Readers for input tables, stored as Parquet files or directories named ``<table>.parquet`` in the data directory."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazeline.schemas import INPUT_SCHEMAS
from hazeline.sources.endpoints import (
    DATABASE,
    TOPIC,
    fetch,
    parse_kafka_endpoint,
    get_source_endpoint,
)
from hazeline.sources.kafka import stream_topic

# A file backlog is processed in arrival order, in micro-batches of about this size.
BATCH_BYTES_SETTING = "spark.hazeline.maxBatchBytes"
DEFAULT_BATCH_BYTES = 256 << 30


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema, from ``data_dir`` unless another source is configured."""
    return fetch(
        spark,
        get_source_endpoint(spark, table) or f"{data_dir}/{table}.parquet",
        INPUT_SCHEMAS[table],
    )


def stream_input(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream: existing files first, then new files as they arrive."""
    # Use a glob because a plain path must be a directory, whereas a glob can also match a single file.
    source = get_source_endpoint(spark, table) or f"{data_dir}/{{{table}.parquet}}"
    if source.startswith(TOPIC):
        return stream_topic(spark, *parse_kafka_endpoint(source))
    if source.startswith(DATABASE):
        raise ValueError(f"A stream cannot take {table} from a database.")
    byte_limit = {
        "maxBytesPerTrigger": spark.conf.get(
            BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)
        )
    }
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else byte_limit
    )
    return (
        spark.readStream.schema(INPUT_SCHEMAS[table])
        .options(**rate_limit)
        .parquet(source)
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so the optimizer knows its size and scans need no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    if not records:
        return spark.createDataFrame([], schema).limit(0)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
