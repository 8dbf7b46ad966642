"""Shared fixtures: one local Spark session and the folder of source tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from skyledger.session import get_session


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def odd_root(data_root) -> str:
    """The small copy with nulls, repeated rows and repeated keys; the smallest scale without it."""
    odd = f"{data_root}/odd"
    return odd if os.path.isdir(odd) else f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def spark():
    session = get_session("skyledger-tests", master="local[8]", shuffle_partitions=8)
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="skyledger-tests-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
