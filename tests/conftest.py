"""Shared fixtures: one local Spark session and the folder of sample tables.

TEST_DATA_DIR names the folder holding the sf0.001, sf0.01 and sf0.1 samples.
"""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

REPO = Path(__file__).resolve().parent.parent
sys.path.insert(0, str(REPO))
sys.path.insert(0, str(REPO / "tests"))
# Python workers start from the environment, so they need the package path too.
os.environ["PYTHONPATH"] = os.pathsep.join(
    [str(REPO), str(REPO / "tests"), os.environ.get("PYTHONPATH", "")])


def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="bodyledger-tests-")
    builder = (
        SparkSession.builder.master("local[*]").appName("bodyledger-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoint")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root() -> str:
    return str(data_dir() / "sf0.001")


@pytest.fixture(scope="session")
def odd_root() -> str:
    odd = data_dir() / "odd"
    if not odd.exists():
        pytest.skip("no odd-row sample tables")
    return str(odd)


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="bodyledger-run-")
