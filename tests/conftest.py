"""Shared fixtures for Spark sessions and test data directories."""

import os
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import SparkSession

from airshed.runtime import BLOCK_ROWS_KEY, BROADCAST_BYTES_KEY
from airshed.session import build_session
from tests.odd_city import build_edge_case_tables
from tests.support import rename_unless_stopped, write_tables

pytest_plugins = ["tests.side_by_side"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Query planning dominates test runtime, so the C1 JIT compiler alone is fastest.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    with mock.patch("airshed.sources.folders.rename_new", rename_unless_stopped):
        yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark) -> SparkSession:
    """Return a session that forces large-data code paths on small inputs and uses a time zone with DST."""
    session = spark.newSession()
    session.conf.set(BLOCK_ROWS_KEY, 4)
    session.conf.set(BROADCAST_BYTES_KEY, 0)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample dataset directory, with about 90,000 measurements and 200 detailed wards."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return a directory of small tables with edge-case rows."""
    return write_tables(tmp_path_factory.mktemp("odd"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a directory in which every table exists but is empty."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(build_edge_case_tables(), [])
    )


@pytest.fixture(params=["spark", "strained"])
def session(request) -> SparkSession:
    """Parametrize a test over both Spark sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request) -> str:
    """Parametrize a test over both non-empty data directories."""
    return request.getfixturevalue(request.param)
