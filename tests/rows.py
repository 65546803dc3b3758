"""Helpers for building small input tables. Rows are dictionaries; omitted columns default to null."""

import json
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from hazeline.schemas import INPUT_SCHEMAS
from hazeline.sources.inputs import create_local_dataframe

START_TIME = datetime(2025, 3, 22)
NORMAL_MEASURES = {
    "pm1": 4.0,
    "pm10": 12.0,
    "pm25": 8.0,
    "rh": 50.0,
    "temperature": 15.0,
    "pm003": 300.0,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}


def at(minutes: float) -> datetime:
    return START_TIME + timedelta(minutes=minutes)


def reading(
    number: int, minutes: float, station: int = 1, **measures: float | None
) -> dict:
    return {
        "id": number,
        "station_id": station,
        "measured_at": at(minutes),
        **NORMAL_MEASURES,
        **measures,
    }


def observation(
    number: int,
    minutes: float,
    parameter: str,
    value: float | None,
    **overrides: object,
) -> dict:
    timestamps = {"measured_at": at(minutes), "loaded_at": at(minutes)}
    return {
        "id": number,
        "station_id": 1,
        "parameter": parameter,
        "value": value,
        **timestamps,
        **overrides,
    }


def message(number: int, minutes: float, station: int = 1, **measures: object) -> dict:
    payload = json.dumps(
        {"measured_at": at(minutes).isoformat(), **NORMAL_MEASURES, **measures}
    )
    return {
        "message_id": number,
        "station_id": station,
        "appended_at": at(minutes),
        "payload": payload,
    }


def build_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    fields = (column_ddl.split() for column_ddl in INPUT_SCHEMAS[table_name].split(","))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(name, _ARROW_TYPES[sql_type]) for name, sql_type in fields]),
    )


def frame(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(
        build_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def write_input_file(data_dir: str, table_name: str, rows: Iterable[Mapping]) -> None:
    """Append the rows to an input table as a new Parquet file."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    staging_path = table_dir / ".landing"
    pq.write_table(build_arrow_table(table_name, rows), staging_path)
    staging_path.rename(table_dir / f"part-{len(list(table_dir.iterdir())):04}.parquet")


def stored_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def evaluate_expression(
    spark: SparkSession,
    expression: Callable[[Column], Column],
    sql_type: str,
    values: Iterable,
) -> list:
    """Evaluate an expression on each value, supplied in a column named ``input`` of the given SQL type."""
    input_df = create_local_dataframe(
        spark, [(value,) for value in values], f"input {sql_type}"
    )
    return [
        result
        for (result,) in input_df.coalesce(1)
        .select(expression(input_df["input"]))
        .collect()
    ]


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as a sorted list of tuples, nulls first."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]
