"""Shared fixtures: one local Spark session and the folder of stored tables.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1``; it has no default.
"""

from __future__ import annotations

import os

import pytest

from depwatch.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("depwatch-tests", cores="*", shuffle_partitions=8)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def mid_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")
