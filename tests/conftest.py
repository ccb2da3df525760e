"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from loadloom.operators.groups import BLOCK_ROWS_SETTING
from loadloom.session import build_session
from tests.making import EDGE_CASE_BLOCK_ROWS, write_edge_case_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "3g",
        # The test tables are small, so tune the JVM for fast startup rather than peak throughput.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:+UseSerialGC -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # This time zone has a daylight-saving gap within the test data; local timestamps must not depend on it.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[3]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    edge_case_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(edge_case_dir)
    return str(edge_case_dir)


@pytest.fixture
def block_rows(spark):
    """Yield a setter for the block size, above which a series uses the code path for very long series."""
    yield lambda num_rows: spark.conf.set(BLOCK_ROWS_SETTING, str(num_rows))
    spark.conf.unset(BLOCK_ROWS_SETTING)


@pytest.fixture(params=["given", "odd"])
def either_dir(request, block_rows) -> str:
    """Parametrize over the standard dataset and the edge-case dataset, whose skewed station is split into blocks."""
    if request.param == "given":
        return request.getfixturevalue("data_dir")
    block_rows(EDGE_CASE_BLOCK_ROWS)
    return request.getfixturevalue("odd_dir")
