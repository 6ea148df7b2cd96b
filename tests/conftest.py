"""Shared fixtures: one local Spark session and the test table folders.

``TEST_DATA_DIR`` names the folder that holds the ``sf0.001``, ``sf0.01`` and
``sf0.1`` table folders (and ``odd``, a small copy with nulls and repeats).
"""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))


def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from vitrine.session import build_session
    scratch = tempfile.mkdtemp(prefix="vitrine-test-")
    s = build_session("local[4]", app_name="vitrine-tests", shuffle_partitions=4)
    s.conf.set("vitrine.output.dir", scratch + "/out")
    if s.conf.get("spark.checkpoint.dir", None) is None:
        s.conf.set("spark.checkpoint.dir", scratch + "/checkpoints")
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_dir() / "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return str(data_dir() / "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_dir() / "odd")
