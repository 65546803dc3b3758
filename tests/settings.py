"""Context managers that temporarily override Spark session settings or inject store write failures."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from hazeline.sources.store import TableSpec


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopping_before(spec: TableSpec) -> Iterator[None]:
    """Inject a failure just before a write to the given table and assert that the block raises it."""
    original_save = DataFrameWriter.save

    def save_or_fail(writer: DataFrameWriter, path: str, *args, **kwargs) -> None:
        if f"/{spec.name}/" in path:
            raise RuntimeError("stopped on purpose")
        original_save(writer, path, *args, **kwargs)

    with patch.object(DataFrameWriter, "save", save_or_fail), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
