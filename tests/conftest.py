"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from txnguard.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="txnguard-tests-")
    session = build_session("local[8]", 8, {"spark.checkpoint.dir": checkpoints,
                                            "spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(DATA_ROOT, "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(DATA_ROOT, "sf0.001")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(DATA_ROOT, "odd")
