"""Tests for shuffle volume per micro-batch in the converted price stream."""

from __future__ import annotations

from pyspark.sql import functions as F

from closebell.settings import PINNED_SETTINGS
from closebell.storage.store import Store
from closebell.streaming.reporting import ConvertedPriceStream
from tests.builders import utc
from tests.event_log import recorded_stages
from tests.scaling.markets import to_raw_bars, generate_noisy_market


def test_shuffles_new_bars_once_and_tombstones_only_redelivered_bars(spark, tmp_path):
    bars, catalog = generate_noisy_market(spark, 20, 1_000)
    stream = ConvertedPriceStream(Store.empty(spark), catalog, PINNED_SETTINGS)
    stream.process(to_raw_bars(bars.filter(F.col("date") <= utc("2023-01-01"))), "one")
    batch = to_raw_bars(bars.filter(F.col("date") >= utc("2023-01-01")))
    with recorded_stages(spark, tmp_path) as stages:
        stream.process(batch, "two")
    assert sum(stage.shuffled for stage in stages) < 1.2 * batch.count()
    assert spark.read.parquet(f"{stream.table.path}/retired_keys").count() == 20
    assert stream.result().count() == 20 * 1_000
