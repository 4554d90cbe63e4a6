"""Shared fixtures: one local session and the folders of test tables.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1`` and the small ``odd`` copy of the tables (nulls, repeated rows and
repeated keys).
"""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from adtrail.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd(data_dir: Path) -> str:
    return str(data_dir / "odd")


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="adtrail-test-checkpoints-")
    session = build_session("local[*]", 8, app_name="adtrail-tests",
                            extra={"spark.checkpoint.dir": checkpoints})
    yield session
    session.stop()


@pytest.fixture()
def scratch() -> str:
    """A fresh folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="adtrail-test-")
