"""Spark session and tokenizer fixtures for the corpus tests."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from closebell.llm.tokenizer import load_tokenizer

settings.register_profile(
    "steady",
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("steady")


@pytest.fixture(scope="package")
def session(spark: SparkSession) -> SparkSession:
    """Return a session that simulates a large cluster: broadcasts must be explicit, and groups span Arrow batches."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "64")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(scope="package")
def tokenizer() -> Tokenizer:
    return load_tokenizer()
