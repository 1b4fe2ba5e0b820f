"""Shared fixtures: one local Spark session and the folder of test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from cartlytics.session import build_session


def data_dir(scale: str = "sf0.001") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="cartlytics-tests-")
    session = build_session("local[4]", "cartlytics-tests", shuffle_partitions=8,
                            spark__checkpoint__dir=os.path.join(scratch, "checkpoints"),
                            spark__sql__warehouse__dir=os.path.join(scratch, "warehouse"),
                            spark__driver__memory="4g")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables():
    return data_dir("sf0.001")
