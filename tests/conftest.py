"""Shared fixtures, including the Spark session and the test data directories."""

from __future__ import annotations

import os

import pytest
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import SparkSession


def pytest_addoption(parser):
    parser.addoption(
        "--all-trees",
        action="store_true",
        help="let the training queries grow all their trees instead of a tenth (slow)",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        # Many tests compile the same plans, and the default codegen cache holds only 100 classes.
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # A time zone with daylight saving exposes any step that shifts timezone-naive timestamps.
        .config("spark.sql.session.timeZone", "Europe/Berlin")
        .getOrCreate()
    )
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def trees_grown(monkeypatch) -> list:
    """Return a list that records one entry per call to ``DecisionTreeRegressor.fit``."""
    calls = []
    original_fit = DecisionTreeRegressor.fit
    monkeypatch.setattr(
        DecisionTreeRegressor,
        "fit",
        lambda *args: calls.append(1) or original_fit(*args),
    )
    return calls


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower the size thresholds so that a few hundred rows exercise the large-scale code paths."""
    monkeypatch.setattr("oddsmith.execution.MIN_TASK_ROWS", 10)
    monkeypatch.setattr("oddsmith.execution.MAX_TASK_ROWS", 100)
    monkeypatch.setattr("oddsmith.operators.joins.BROADCAST_BYTES", 0)
