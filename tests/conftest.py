"""Shared pytest fixtures for the Spark session and test data."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from storepulse.session import build_session
from storepulse.sources.warehouse import Warehouse
from storepulse.streaming.runner import RunOptions
from tests.awkward_shop import generate_edge_case_tables
from tests.support import LandingZone, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on the session time zone, so run the tests in an unusual one.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("storepulse tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_folder(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(params=["ordinary", "awkward"])
def folder(request: pytest.FixtureRequest, data_root: Path, awkward_folder: str) -> str:
    return awkward_folder if request.param == "awkward" else str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_folder(data_root: Path) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture
def landing(spark: SparkSession, tmp_path: Path) -> LandingZone:
    return LandingZone(spark, str(tmp_path / "landing"))


@pytest.fixture
def drain(tmp_path: Path) -> RunOptions:
    return RunOptions(str(tmp_path / "checkpoint"), drain=True, state_partitions=2)


@pytest.fixture
def live(spark: SparkSession, tmp_path: Path) -> Iterator[RunOptions]:
    yield RunOptions(
        str(tmp_path / "checkpoint"), interval="100 milliseconds", state_partitions=2
    )
    for query in spark.streams.active:
        query.stop()
