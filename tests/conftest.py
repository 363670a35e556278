"""Shared fixtures: one local Spark session for the whole run and the
folder of stored test tables (``TEST_DATA_DIR``, which holds sf0.001,
sf0.01, sf0.1 and odd)."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="basketwise-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("basketwise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture()
def scratch_dir(spark) -> str:
    """A fresh folder under the session's shared folder."""
    root = spark.conf.get("spark.checkpoint.dir")
    return tempfile.mkdtemp(dir=os.path.dirname(root) if root else None)
