"""JDBC table reader and writer. Requires the database's JDBC driver on the classpath."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

WRITE_BATCH_ROWS = 10_000


def read_database_table(
    spark: SparkSession,
    url: str,
    table: str,
    connections: int,
    properties: Mapping[str, str] | None = None,
    by: str = "id",
) -> DataFrame:
    """Read a table over parallel connections, range-partitioned on the integer column ``by``."""
    options = {"preferTimestampNTZ": "true", **(properties or {})}
    bounds_query = f"(SELECT min({by}) AS low, max({by}) AS high FROM {table}) bounds"
    lower_bound, upper_bound = spark.read.jdbc(
        url, bounds_query, properties=options
    ).first()
    if lower_bound is None:
        return spark.read.jdbc(url, table, properties=options)
    return spark.read.jdbc(
        url, table, by, lower_bound, upper_bound, connections, properties=options
    )


def append_database_table(
    df: DataFrame,
    url: str,
    table: str,
    connections: int,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Insert rows in batches over at most ``connections`` connections. Task retries may insert duplicates."""
    options = {
        "numPartitions": str(connections),
        "batchsize": str(WRITE_BATCH_ROWS),
        **(properties or {}),
    }
    df.write.jdbc(url, table, "append", options)
