"""Shared fixtures: one local Spark session and the folder of stored tables."""

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from gaugeflow.config import session

    ckpt = tempfile.mkdtemp(prefix="gaugeflow-ckpt-")
    s = session("gaugeflow-tests", cores="*", shuffle_partitions=8, checkpoint_dir=ckpt)
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_dir):
    return os.path.join(data_dir, "odd")
