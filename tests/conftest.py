"""Shared fixtures: one local Spark session and the test data folders.

The folder holding the sf0.001, sf0.01 and sf0.1 tables (and ``odd``, a small
copy with NULLs, repeated rows and repeated keys) is taken from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import SparkSession
from table_compare import data_root


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="ipwarden-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("ipwarden-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{data_root()}/odd"
