"""Shared fixtures: one local Spark session, the test table folders and a
DuckDB connection over the same Parquet files."""

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tests.duck import duck


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("trackline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="trackline-test-ckpt-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    """The smallest scale folder; every test query runs over its whole tables."""
    return os.path.join(_data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return os.path.join(_data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_duck(small_dir):
    con = duck(small_dir)
    yield con
    con.close()


@pytest.fixture(scope="session")
def mid_duck(mid_dir):
    con = duck(mid_dir)
    yield con
    con.close()
