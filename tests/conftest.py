"""Shared pytest fixtures for the Spark session and sample tables."""

import os

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import generate_edge_case_tables
from tests.support import write_tables
from tradeassay.session import (
    BROADCAST_BYTES_KEY,
    ROWS_PER_TASK_KEY,
    SESSION_SETTINGS,
    session_settings,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local Spark session that retries failed tasks once to mimic a cluster.

    The session time zone observes daylight saving time, which must not affect any result.
    """
    session = (
        SparkSession.builder.master("local[*, 2]")
        .config(map=SESSION_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
        )
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data():
    """Return the directory of the smallest sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_data():
    """Return the directory of a sample dataset large enough for model training."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    """Write small tables of edge-case rows and return their directory."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    """Write empty tables and return their directory."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["small_data", "odd_data"])
def any_data(request):
    """Parametrize a test over the smallest sample dataset and the edge-case dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_huge(spark):
    """Simulate large inputs: disable broadcasts and treat keys with a few dozen rows as hot."""
    overrides = {
        BROADCAST_BYTES_KEY: 0,
        ROWS_PER_TASK_KEY: 25,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session_settings(spark, overrides):
        yield
