"""Shared fixtures: one local Spark session and the test-table folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from pagepulse.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR", "")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding the sf* test tables")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def small_dir(data_root: str) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def spark():
    session = build_session("pagepulse-tests", master="local[4]",
                            conf={"spark.sql.shuffle.partitions": "8",
                                  "spark.default.parallelism": "8"})
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pagepulse-tests-"))
    yield session
    session.stop()
