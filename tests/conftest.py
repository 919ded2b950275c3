from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from shoptrail.session import get_session
from shoptrail.sources.tables import DataFolder
from shoptrail.storage.warehouse import Warehouse
from tests import rough_shop

settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = get_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with daylight saving to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Australia/Sydney",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """The folder that holds the sample data folders sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(spark: SparkSession, sample_root: Path) -> DataFolder:
    return DataFolder(spark, sample_root / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(spark: SparkSession, sample_root: Path) -> DataFolder:
    return DataFolder(spark, sample_root / "sf0.1")


@pytest.fixture(scope="session")
def rough(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> DataFolder:
    """A small data folder that covers edge cases."""
    folder = rough_shop.write(tmp_path_factory.mktemp("rough"), rough_shop.tables())
    return DataFolder(spark, folder)


@pytest.fixture(scope="session")
def empty(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> DataFolder:
    """A data folder whose tables have no rows."""
    empty_tables = dict.fromkeys(rough_shop.tables(), [])
    return DataFolder(
        spark, rough_shop.write(tmp_path_factory.mktemp("empty"), empty_tables)
    )


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")
