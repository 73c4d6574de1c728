"""Shared fixtures: one local session and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from remitflow.session import build_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "remitflow-tests", shuffle_partitions=8,
                            **{"spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="run-", dir="/tmp")})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get(
            "spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sf_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return sf_dir("sf0.01")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
