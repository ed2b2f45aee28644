"""Shared fixtures: one local Spark session and the table folders.

``TEST_DATA_DIR`` names the folder holding the ``sf0.001``, ``sf0.01`` and
``sf0.1`` table folders (and ``odd``, a small copy with nulls and repeats).
"""

from __future__ import annotations

import os
import tempfile
import time

import pytest

from payscope.session import build_session

# Collected timestamps come back as naive local times; pin the local zone to UTC.
os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="payscope-tests-")
    session = build_session(
        "payscope-tests", master="local[4]", shuffle_partitions=4,
        extra_conf={"spark.checkpoint.dir": work, "spark.driver.memory": "4g",
                    "spark.sql.streaming.forceDeleteTempCheckpointLocation": "true"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(f"{work}/rdd")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_small() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def tables_mid() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def tables_odd() -> str:
    return f"{data_root()}/odd"


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
