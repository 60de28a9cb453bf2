"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from tallyhouse.curation.sales import load_sales
from tallyhouse.session import session_builder
from tests.made_up import generate_edge_case_tables, write_tables
from tests.support import like_large_data, setting


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with a half-hour offset to catch accidental reliance on UTC."""
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.buffer.pageSize", "1m")
        .config("spark.default.parallelism", "3")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.stage.maxConsecutiveAttempts", "30")
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .config("spark.sql.ui.retainedExecutions", "3000")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(setting(spark, name, value))


@pytest.fixture
def as_on_a_cluster(spark):
    with like_large_data(spark):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    """Return the directory of the smallest dataset. It is cleaned on the fly; the two larger ones are preloaded."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(spark, data_root) -> str:
    return _preload_data_dir(spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="session")
def large_dir(spark, data_root) -> str:
    return _preload_data_dir(spark, str(data_root / "sf0.1"))


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return _preload_data_dir(
        spark,
        write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()),
    )


def _preload_data_dir(spark, data_dir: str) -> str:
    load_sales(spark, data_dir)
    return data_dir
