"""Shared fixtures: a local Spark session and the folder of sample tables.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("tallyframe-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        folder = tempfile.mkdtemp(prefix="tallyframe-ckpt-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture
def scratch():
    """A fresh folder for files a test writes."""
    return tempfile.mkdtemp(prefix="tallyframe-test-")
