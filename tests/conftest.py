"""Shared fixtures: one local Spark session and the test table folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1``; it has no default.
"""

from __future__ import annotations

import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from pyspark import SparkConf

    from hoopframe.session import CHECKPOINT_CONF, build_session

    # The installation's own setting counts; a fresh folder stands in for it.
    own = None if SparkConf().get(CHECKPOINT_CONF) else str(tmp_path_factory.mktemp("work"))
    s = build_session("local[4]", app="hoopframe-tests", shuffle_partitions=4, checkpoint_dir=own)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    d = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    d2 = os.path.join(data_root(), "odd")
    for cand in (d2, d):
        if os.path.isdir(cand):
            return cand
    pytest.skip("no odd-row tables next to the test data")
