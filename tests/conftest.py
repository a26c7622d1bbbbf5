"""Shared fixtures: one local session for the whole run and the test-table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from playlytics.session import build_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="playlytics-test-")
    extra = {"spark.checkpoint.dir": f"{scratch}/checkpoints",
             "spark.sql.warehouse.dir": f"{scratch}/warehouse",
             "spark.driver.memory": "8g"}
    session = build_session("playlytics-tests", master="local[4]", shuffle_partitions=8,
                            extra=extra)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(_data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return os.path.join(_data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(_data_root(), "odd")
