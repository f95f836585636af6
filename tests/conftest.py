from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from pulselake.session import SHARED_FOLDER_SETTING, build_session
from pulselake.warehouse.layout import Warehouse
from tests import odd_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a session with a large UTC offset to expose time zone dependence. Failed tasks are retried once."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.driver.memory": "4g",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture(scope="session")
def small_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.build(seed=1))


@pytest.fixture(scope="session")
def no_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("empty"), {})
