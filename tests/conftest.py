"""Shared fixtures: one local Spark session per test run, a scratch folder for
the tables it writes, and the test data folder named by TEST_DATA_DIR."""

from __future__ import annotations

import os
import tempfile

import pytest

from staybook.session import local_session


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="staybook-test-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    session = local_session(cores=4, shuffle_partitions=4, scratch=scratch)
    yield session
    session.stop()
