"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.shops import make_edge_case_tables, write_shop
from tillmark.plans.literal import create_local_df
from tillmark.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.local.dir": str(tmp_path_factory.mktemp("local")),
        # DST skips midnight in this zone; results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    with build_session("local[*]", conf) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture
def session_with(spark: SparkSession) -> Callable[[Mapping[str, object]], SparkSession]:
    """Return a factory for sessions with config overrides, isolated from the shared session."""

    def create_session(overrides: Mapping[str, object]) -> SparkSession:
        session = spark.newSession()
        for key, value in overrides.items():
            session.conf.set(key, value)
        return session

    return create_session


@pytest.fixture
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_local_df(spark, rows, schema)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_shop(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def young_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write data for a shop opened just before the test period, so most histories are too short."""
    return write_shop(
        tmp_path_factory.mktemp("young"), **make_edge_case_tables(seed=2, days_open=375)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_shop(tmp_path_factory.mktemp("empty"))
