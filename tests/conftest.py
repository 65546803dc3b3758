"""Shared fixtures. All tests use one local SparkSession, set to a non-UTC time zone to catch time zone dependence."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from hazeline.operators.skew import BROADCAST_BYTES_SETTING, SPLIT_ROWS_SETTING
from hazeline.session import build_session
from hazeline.sources.store import Store
from tests.odd_tables import write_edge_case_tables
from tests.settings import changed_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[4]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.session.timeZone": "Europe/Berlin",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "1m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    path = str(tmp_path_factory.mktemp("odd"))
    write_edge_case_tables(path)
    return path


@pytest.fixture
def data_dir(tmp_path) -> str:
    """Return a per-test input directory for the test to populate."""
    return str(tmp_path / "data")


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def store(spark: SparkSession, out_dir: str) -> Store:
    return Store(spark, out_dir)


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Force the large-data code paths on small inputs: split hot keys and disable broadcast lookups."""
    with changed_settings(
        spark, {SPLIT_ROWS_SETTING: "3", BROADCAST_BYTES_SETTING: "0"}
    ):
        yield


@pytest.fixture(params=["small", "huge"])
def either_size(request: pytest.FixtureRequest) -> None:
    """Parametrize a test over the small-data and large-data code paths."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
