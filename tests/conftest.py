"""Shared pytest fixtures for the Spark session, data directories and lake."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from hailhouse import Lake
from hailhouse.operators import joins
from tests import odd_rows
from tests.builders import write_data_dir


@pytest.fixture(scope="session")
def spark():
    """Provide a Spark session in a time zone with DST, to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Chicago")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("odd"), **odd_rows.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    """Run a test against both the sample tables and the handcrafted edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark) -> Lake:
    return Lake.scratch(spark)


@pytest.fixture
def set_option(spark):
    """Provide a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_option(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_option
    for name, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(params=["small_lookups", "large_lookups"])
def any_lookup_size(request, monkeypatch, set_option) -> None:
    """Run a test with the default settings and again with broadcast joins disabled."""
    if request.param == "large_lookups":
        monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
        set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
