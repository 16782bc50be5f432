"""Shared fixtures for Spark sessions and input data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from bistrolake.session import build_session
from tests import awkward
from tests.builders import write_tables
from tests.support import LARGE_INPUT_CONF, session_with


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.sql.shuffle.partitions": "8",
            # A large, fractional UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Marquesas",
            "spark.driver.memory": "4g",
            # Let the many test sessions share the codegen cache.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def shuffling_spark(spark: SparkSession) -> SparkSession:
    """Return a session that plans queries on small inputs as if they were large."""
    return session_with(spark, LARGE_INPUT_CONF)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path of the sample dataset, which has about 12,000 snapshots."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_tables() -> dict[str, list[dict]]:
    return awkward.generate_tables()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory, awkward_tables: dict) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
