"""Reader for CSV exports of observations. Column layouts vary, so each file is parsed using its own header.

Spark's CSV source applies one schema to all files by position. This module reads the files as text lines instead,
which also keeps large files splittable, and parses each line according to its file's header.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.columns import optimization_barrier
from hazeline.operators.reuse import checkpointed
from hazeline.operators.skew import ensure_parallelism, lookup_join
from hazeline.sources.inputs import create_local_dataframe

# Maps each extracted field to its name in the CSV header.
HEADER_NAMES = {"time": "datetimeUtc", "parameter": "parameter", "value": "value"}

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_LISTING_TASKS_PER_CORE = 4
_BYTE_ORDER_MARK = "\ufeff"
_FIELD_AFTER_COMMA = r',((?:"[^"]*+(?:""[^"]*+)*+"?)?[^,]*+)'


@dataclass(frozen=True)
class CsvExports:
    """A set of CSV export files and their data lines.

    ``files`` has ``station_id``, ``file`` and ``places``, the header positions of the three fields (null if the
    file cannot be parsed). ``lines`` has the data lines of the parsable files, with ``station_id``, ``file``, the
    raw ``line``, and its ``time``, ``parameter`` and ``value`` as strings.
    """

    files: DataFrame
    lines: DataFrame

    @classmethod
    def in_folder(cls, spark: SparkSession, directory: str) -> Self:
        """Read exports from a directory partitioned as ``station_id=<n>``."""
        text_df = _read_text_lines(spark, directory)
        lines = text_df.select(
            "station_id",
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.col("value").alias("line"),
        )
        files = checkpointed(
            _parse_file_headers(lines.where(F.col("block_start") == 0))
        )
        lines_with_positions = lookup_join(
            lines.drop("block_start"),
            files.drop("station_id"),
            ["file"],
            spread_by="line",
        )
        return cls(
            files.unionByName(
                _find_empty_files(text_df, files), allowMissingColumns=True
            ),
            _filter_data_lines(lines_with_positions),
        )

    @classmethod
    def in_table(cls, history_files: DataFrame) -> Self:
        """Read exports archived in a table with one file per row."""
        header = F.substring_index("content", "\n", 1)
        files = history_files.select(
            "station_id",
            F.col("file_name").alias("file"),
            _places(header).alias("places"),
            "content",
        )
        lines = ensure_parallelism(files).withColumn(
            "line", F.explode(F.split("content", "\n"))
        )
        return cls(files.drop("content"), _filter_data_lines(lines.drop("content")))


def _read_text_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Read all files as text lines, capping listing parallelism to avoid a task per small station directory."""
    original_parallelism = spark.conf.get(_LISTING_PARALLELISM_SETTING)
    spark.conf.set(
        _LISTING_PARALLELISM_SETTING,
        min(
            int(original_parallelism),
            _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
        ),
    )
    try:
        return spark.read.schema("value string, station_id bigint").text(
            directory, lineSep="\n"
        )
    finally:
        spark.conf.set(_LISTING_PARALLELISM_SETTING, original_parallelism)


def _fields(line: Column) -> Column:
    line = F.rtrim(line, F.lit("\r"))
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA)
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(is_quoted, F.substring(field, 2, F.length(field) - 2)).otherwise(
        field
    )


def _places(header: Column) -> Column:
    names = F.transform(_fields(F.ltrim(header, F.lit(_BYTE_ORDER_MARK))), _unquote)
    positions = {
        field: (F.array_position(names, name) - 1).cast("int")
        for field, name in HEADER_NAMES.items()
    }
    return F.when(
        F.least(*positions.values()) >= 0,
        F.struct(*[position.alias(field) for field, position in positions.items()]),
    )


def _parse_file_headers(first_blocks: DataFrame) -> DataFrame:
    """Return each file with the field positions parsed from its first line.

    A single task reads each block sequentially, so monotonically increasing IDs preserve line order.
    """
    line = F.col("line")
    numbered_lines = first_blocks.withColumn("line_no", F.monotonically_increasing_id())
    # Collapse lines that cannot be a header into one null group, so only a few rows per file are sorted.
    candidate = F.when(line.contains(HEADER_NAMES["time"]), line).alias("line")
    candidates = numbered_lines.groupBy("station_id", "file", candidate).agg(
        F.min("line_no").alias("line_no")
    )
    return candidates.groupBy("station_id", "file").agg(
        _places(F.min_by("line", "line_no")).alias("places")
    )


def _find_empty_files(text_df: DataFrame, files: DataFrame) -> DataFrame:
    """Return the zero-byte files, which Spark lists but produces no rows for."""
    paths = [(path.replace(":///", ":/", 1),) for path in text_df.inputFiles()]
    station_id = (
        F.regexp_extract("file", r".*/station_id=([^/]+)/", 1)
        .try_cast("bigint")
        .alias("station_id")
    )
    listed_files = create_local_dataframe(text_df.sparkSession, paths, "file string")
    return listed_files.join(files, "file", "left_anti").select(station_id, "file")


def _filter_data_lines(lines: DataFrame) -> DataFrame:
    split_lines = lines.where(F.col("places").isNotNull()).withColumn(
        "fields", _fields(F.col("line"))
    )
    selected_fields = F.struct(
        *[
            _unquote(F.get("fields", F.col("places")[field])).alias(field)
            for field in HEADER_NAMES
        ]
    )
    parsed_lines = split_lines.withColumn(
        "picked", optimization_barrier(selected_fields)
    ).select("station_id", "file", "line", "picked.*")
    is_header = F.col("time").eqNullSafe(HEADER_NAMES["time"])
    return parsed_lines.where(~is_header & ~F.col("line").isin("", "\r"))
