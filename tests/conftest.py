"""Shared fixtures for the Spark session and test data."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from lowtide.session import SMALL_GROUP_ROWS_SETTING, build_session
from lowtide.sources.workspace import Workspace
from tests import odd_bank
from tests.helpers import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Tests read per-stage shuffle metrics, so Spark must retain every stage.
            "spark.ui.retainedStages": "50000",
            # Tiny tables do not benefit from the optimising JIT compiler or from checksum files.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def source() -> str:
    """Return the path to a bank dataset with 400 accounts."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def small_source() -> str:
    """Return the path to a bank dataset with 40 accounts."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def odd_source(spark, tmp_path_factory) -> str:
    """Write a small, skewed bank dataset of edge cases and return its path."""
    return odd_bank.write_tables(tmp_path_factory.mktemp("odd"), odd_bank.tables())


@pytest.fixture(scope="session")
def empty_source(spark, tmp_path_factory) -> str:
    empty_tables = {name: [] for name in odd_bank.tables()}
    return odd_bank.write_tables(tmp_path_factory.mktemp("empty"), empty_tables)


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def small_groups(spark):
    """Lower the group size threshold so a few hundred rows trigger the large-group code paths."""
    with settings(spark, {SMALL_GROUP_ROWS_SETTING: "200"}):
        yield
