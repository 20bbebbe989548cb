"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from reelcast.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app="reelcast-tests", shuffle_partitions=8)
    yield session
    session.stop()


def data_folder(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def folder(request) -> str:
    """Each table folder the SQL checks run over: the smallest scale and the odd copy."""
    return data_folder(request.param)


@pytest.fixture(scope="session")
def small() -> str:
    return data_folder("sf0.001")
