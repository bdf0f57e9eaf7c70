"""Spark session setup and concurrent job execution. The session tuning does not affect results."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default INT96 encoding has no statistics, so date filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording a Python call site for every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One report generates more classes than the default cache of 100 holds, and recompiling is slow.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    # The JVM does not JIT-compile larger methods, which many volatility specs or horizons can produce.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

_SPLIT_SIZE_CONFIG_KEY = "spark.sql.files.maxPartitionBytes"
# Bars take about 15 times as much space in task memory as in a Parquet file.
SMALL_SPLIT_BYTES = 24 << 20


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("closebell").config(
        map={**_DEFAULT_SPARK_CONFIG, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size, for jobs whose tasks sort or hash their entire input."""
    original_size = spark.conf.get(_SPLIT_SIZE_CONFIG_KEY)
    original_bytes = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        original_size
    )
    spark.conf.set(_SPLIT_SIZE_CONFIG_KEY, min(original_bytes, SMALL_SPLIT_BYTES))
    try:
        yield
    finally:
        spark.conf.set(_SPLIT_SIZE_CONFIG_KEY, original_size)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so stragglers do not leave executors idle, and return their results.

    Exceptions are raised only after all steps have finished.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
