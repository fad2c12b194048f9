"""Shared fixtures: one local session for the whole test run and the data folders.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets is
named by the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os

import pytest

from ledgerloom.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work = tmp_path_factory.mktemp("spark")
    s = build_session(
        "local[*]",
        app_name="ledgerloom-tests",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(work / "checkpoints"),
            "spark.sql.warehouse.dir": str(work / "warehouse"),
        },
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def small() -> str:
    """The smallest table set."""
    return f"{data_dir()}/sf0.001"


@pytest.fixture(scope="session")
def medium() -> str:
    return f"{data_dir()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    return f"{data_dir()}/odd"
