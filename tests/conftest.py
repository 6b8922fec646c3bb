"""Shared fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from pointcount.session import local_session


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="pointcount-tests-")
    session = local_session(cores=4, shuffle_partitions=4, scratch=scratch)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    return str(data_root() / "odd")
