"""Shared fixtures: one local Spark session and the folder of test tables.

The test tables live under the folder named by ``TEST_DATA_DIR`` (holding
``sf0.001``, ``sf0.01`` and ``sf0.1``); there is no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from compare import data_root

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
_paths = [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p]
if REPO not in _paths:
    os.environ["PYTHONPATH"] = os.pathsep.join([REPO, *_paths])


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    builder = (
        SparkSession.builder.master("local[8]")
        .appName("imageframe-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    # A test session is local and names no shared folder, so it gets its own.
    builder = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="imageframe-tests-"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")
