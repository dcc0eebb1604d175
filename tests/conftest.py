"""Shared fixtures: one local Spark session with a fresh scratch checkpoint folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from cabgap.session import local_session


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = local_session(cores=8, checkpoint_dir=folder)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]
