"""Shared fixtures for Spark sessions and input tables."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from feedtide.session import build_session
from tests.messy_tables import generate_messy_tables
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark():
    """Local session whose time zone has a DST change within the data, which must not affect results."""
    session = build_session(
        "feedtide tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.log.level": "ERROR",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark):
    """Session with very low size thresholds, so small tables exercise the large-table code paths."""
    session = spark.newSession()
    session.conf.set("spark.feedtide.maxPackRows", 4)
    session.conf.set("spark.feedtide.maxWindowRows", 6)
    session.conf.set("spark.feedtide.maxBroadcastRows", 3)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Sample dataset with about 80 projects."""
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Sample dataset with about 800 projects, large enough to measure the accuracy of estimates."""
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory) -> str:
    """Small dataset with frequent edge cases and data quality issues."""
    return write_tables(tmp_path_factory.mktemp("messy"), generate_messy_tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Dataset in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def out_dir(tmp_path) -> str:
    """Per-test output directory."""
    return str(tmp_path / "out")
