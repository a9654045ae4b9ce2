"""Shared fixtures: a local Spark session and the test exports."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from lakeferry import Export, build_session, scratch_scope
from tests import odd_export


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        {
            # Retry a failed task once, to mimic retries on a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    with scratch_scope(session):
        yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """A realistic export with a few hundred tables."""
    return _get_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_folder() -> str:
    """An export with enough tables to evaluate estimates and models."""
    return _get_data_path("sf0.1")


@pytest.fixture(scope="session")
def patchy_folder() -> str:
    """The realistic export with nulls, duplicate rows and duplicate keys."""
    return _get_data_path("odd")


@pytest.fixture(scope="session")
def odd_folder(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """A small export in which nearly every name, value and row is an edge case."""
    folder = tmp_path_factory.mktemp("odd_export")
    odd_export.write(folder)
    return str(folder)


@pytest.fixture(scope="session", params=["sample_folder", "odd_folder"])
def folder(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the realistic and edge-case exports."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def odd(spark: SparkSession, odd_folder: str) -> Export:
    return Export(spark, odd_folder)


def _get_data_path(name: str) -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root or not os.path.isdir(os.path.join(root, name)):
        pytest.skip(f"TEST_DATA_DIR must name a folder that holds {name}")
    return os.path.join(root, name)
