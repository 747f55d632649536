"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from linkloom.runtime.session import (
    SINGLE_MACHINE_SETTINGS,
    build_session,
    scoped_settings,
)
from tests.odd_tables import make_edge_case_tables
from tests.tables import LARGE_SCALE_SETTINGS, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "linkloom tests",
        {
            **SINGLE_MACHINE_SETTINGS,
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # A UTC+05:45 offset exposes results that wrongly depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to the smallest sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_sample() -> str:
    """Path to a sample dataset large enough to measure the accuracy of estimates."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to small, skewed edge-case tables: one source and one target each have 1/3 of rows."""
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a dataset of empty tables."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(make_edge_case_tables(), ())
    )


@pytest.fixture
def hot_keys(spark: SparkSession) -> Iterator[None]:
    """Force hot-key splitting even on tiny tables."""
    with scoped_settings(spark, LARGE_SCALE_SETTINGS):
        yield
