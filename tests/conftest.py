"""Shared fixtures for the Spark session and source directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from parcelpace.session import build_session
from tests.marketplace import generate_dirty_marketplace
from tests.support import LARGE_TABLE_SETTINGS, configured, write_sources

# Small buffers and disabling the optimizing JIT compiler speed up thousands of tiny queries.
SMALL_TABLE_SETTINGS = {
    "spark.broadcast.blockSize": "256k",
    "spark.broadcast.compress": "false",
    "spark.buffer.pageSize": "2m",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.driver.memory": "6g",
    "spark.shuffle.compress": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "5",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "4",
        # This zone has midnight DST transitions in the data's date range. Results must not change.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        **SMALL_TABLE_SETTINGS,
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override session settings for one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(configured(spark, settings))


@pytest.fixture
def as_if_large(configure: Callable[[dict[str, str]], None]) -> None:
    configure(LARGE_TABLE_SETTINGS)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("messy"), **generate_dirty_marketplace()
    )
