"""Shared fixtures for the Spark session and test archives."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import make_edge_case_tables
from tests.support import write_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone with daylight saving, which must not affect stored timestamps."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=2,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory, small) -> str:
    """Write a synthetic archive that consists mostly of edge cases."""
    return write_archive(
        tmp_path_factory.mktemp("awkward"), models_from=small, **make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory, small) -> str:
    """Write an archive that contains a model but is otherwise empty."""
    return write_archive(tmp_path_factory.mktemp("empty"), models_from=small)


@pytest.fixture(scope="session", params=["medium", "awkward", "empty"])
def archive(request) -> str:
    """Parametrize a test over the archives. Set ``EXTRA_ARCHIVE`` to use another directory in place of ``medium``."""
    if request.param == "medium" and "EXTRA_ARCHIVE" in os.environ:
        return os.environ["EXTRA_ARCHIVE"]
    return request.getfixturevalue(request.param)
