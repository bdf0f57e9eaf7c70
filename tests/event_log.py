"""Capture per-stage input and shuffle metrics for a block of code from the Spark event log."""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class Stage:
    """Metrics for one stage: input records, shuffle records written, and shuffle records read per task.

    ``moved_bytes`` is shuffle write plus output bytes. ``most_scanned`` is the maximum input record count of any task.
    """

    scanned: int = 0
    shuffled: int = 0
    moved_bytes: int = 0
    most_scanned: int = 0
    received: list[int] = field(default_factory=list)


@contextmanager
def recorded_stages(spark: SparkSession, folder: Path) -> Iterator[list[Stage]]:
    """Yield a list that is populated on exit with metrics for every stage run in the block, including eager jobs."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark.sparkContext._jvm
    log_name = uuid.uuid4().hex
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name,
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    stages: list[Stage] = []
    try:
        yield stages
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()

    stages_by_id: dict[int, Stage] = defaultdict(Stage)
    for event in map(json.loads, (folder / log_name).read_text().split("\n")[:-1]):
        if metrics := event.get("Task Metrics"):
            stage = stages_by_id[event["Stage ID"]]
            stage.scanned += metrics["Input Metrics"]["Records Read"]
            stage.shuffled += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            stage.moved_bytes += metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            stage.moved_bytes += metrics["Output Metrics"]["Bytes Written"]
            stage.most_scanned = max(
                stage.most_scanned, metrics["Input Metrics"]["Records Read"]
            )
            stage.received.append(metrics["Shuffle Read Metrics"]["Total Records Read"])
    stages += stages_by_id.values()
