"""Shared fixtures for the local Spark session and the test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.builders import write_dirty_copy
from tillcast.session import build_session
from tillcast.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ.get("TEST_DATA_DIR") or pytest.fail(
        "set TEST_DATA_DIR to the folder of sf0.001 and sf0.01"
    )


@pytest.fixture(scope="session")
def small_data(data_root: str) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root: str) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def rough_data(small_data: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = str(tmp_path_factory.mktemp("rough"))
    write_dirty_copy(small_data, data_dir)
    return data_dir


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.temporary(spark)
