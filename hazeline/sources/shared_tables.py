"""Tables that are both an input and an output, combining rows from an upstream source with rows added by jobs."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.times import date_of, is_on_dates
from hazeline.sources.store import FIRST_MINTED_ID, Table

_ROWS_PER_FILE = 10_000


def get_added_rows(source_df: DataFrame, table: Table) -> DataFrame:
    """Return the rows that jobs have added to ``table``, excluding those copied from ``source_df``."""
    return (
        table.read()
        .where(_has_generated_id())
        .join(source_df.where(_has_generated_id()).select("id"), "id", "left_anti")
    )


def union_added_rows(source_df: DataFrame, table: Table) -> DataFrame:
    """Return the union of all source rows, whether or not they have been copied yet, and the rows added by jobs."""
    return (
        source_df.unionByName(get_added_rows(source_df, table))
        if table.exists()
        else source_df
    )


def append_source_rows(source_df: DataFrame, table: Table) -> None:
    """Insert source rows whose ID is not in ``table``, keeping duplicate timestamps but skipping redelivered rows."""
    table.store[replace(table.spec, key=("id",))].insert_absent(source_df)


def backfill_missing_rows(source_df: DataFrame, table: Table) -> None:
    """Copy source rows missing from ``table``. Only dates with mismatched ID checksums are compared row by row."""
    date_col = date_of(table.spec.dated_by)
    if not table.exists():
        table.store[
            replace(table.spec, gathered=_would_write_small_files(source_df, date_col))
        ].append(source_df)
        return

    def compute_daily_checksums(df: DataFrame) -> DataFrame:
        return df.groupBy(date_col).agg(F.count("*"), F.bit_xor(F.xxhash64("id")))

    if (
        mismatches := compute_daily_checksums(source_df)
        .subtract(compute_daily_checksums(table.read().where(~_has_generated_id())))
        .collect()
    ):
        append_source_rows(
            source_df.where(is_on_dates(date_col, (row[0] for row in mismatches))),
            table,
        )


def _would_write_small_files(df: DataFrame, date_col: Column) -> bool:
    """Return whether writing one file per Spark partition and date would produce small files on average."""
    file_row_counts = (
        df.select(F.spark_partition_id().alias("part"), date_col.alias("day"))
        .groupBy("part", "day")
        .count()
    )
    return (file_row_counts.agg(F.avg("count")).first()[0] or 0) < _ROWS_PER_FILE


def _has_generated_id() -> Column:
    return F.col("id") >= FIRST_MINTED_ID
