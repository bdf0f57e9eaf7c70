"""Shared fixtures for Spark sessions and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from closebell.session import build_session
from closebell.storage.store import Store
from tests.awkward_market import write_edge_case_market, write_tables

# The tests generate thousands of classes, which would overflow the JVM's default code cache.
_JVM_OPTIONS = "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    scratch_dir = tmp_path_factory.mktemp("spark")
    config = {
        "spark.checkpoint.dir": str(scratch_dir / "shared"),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={scratch_dir} {_JVM_OPTIONS}",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        # Use a zone far from both UTC and the reporting zone to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def cluster_like(spark: SparkSession) -> SparkSession:
    """Return a session that simulates a large cluster by disabling auto broadcast joins and partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> Path:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_market(data_dir)
    return data_dir


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> Path:
    data_dir = tmp_path_factory.mktemp("empty")
    write_tables(data_dir, {})
    return data_dir


@pytest.fixture(scope="module")
def start_cases(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[Callable]:
    """Yield a function that runs ``job(session, **params)`` concurrently for all selected cases of a test.

    A single Spark job over a few rows leaves most cores idle. The function returns futures keyed by parameter values.
    """
    pool = ThreadPoolExecutor(6)

    def submit_cases(test: Callable, job: Callable) -> dict[tuple, Future]:
        cases = [
            item.callspec.params
            for item in request.session.items
            if item.function is test
        ]
        return {
            tuple(case.values()): pool.submit(job, spark.newSession(), **case)
            for case in cases
        }

    yield submit_cases
    pool.shutdown(cancel_futures=True)
