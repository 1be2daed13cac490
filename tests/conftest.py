"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest

from playledger.functions.utc import AS_OF_ENV_VAR
from playledger.operators import skew
from playledger.session import build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.builders import write_tables


@pytest.fixture(scope="session", autouse=True)
def sample_time():
    """Pin the reporting as-of time to the end of the sample data."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(AS_OF_ENV_VAR, "2026-07-01")
        yield


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        # Test data is tiny, so the optimizing JIT compiler would cost more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def strained_spark(spark):
    """Yield a session with a non-UTC time zone that plans queries as if inputs were large.

    Automatic broadcast joins are disabled, and skew detection scans all rows because sampling
    tiny tables would find no hot keys.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "SAMPLED_SHARE", 1.0)
        yield session


@pytest.fixture(scope="session")
def small_sample() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_sample() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def place(tmp_path_factory):
    """Return a factory that writes Parquet tables to a new directory; omitted tables are empty."""
    return lambda **table_rows: write_tables(
        tmp_path_factory.mktemp("tables"), **table_rows
    )


@pytest.fixture
def blank(tmp_path_factory):
    """Return a factory for unique temporary paths that do not exist yet."""
    return lambda: str(tmp_path_factory.mktemp("blank") / "location")
