"""Tests for shuffle volume when the volatility table deduplicates bar versions."""

from __future__ import annotations

from pyspark.sql import functions as F

from closebell.reports.rolling import VolatilitySpec, rolling_volatility
from closebell.reports.stored_volatility import VolatilityTable
from closebell.storage.store import Store
from tests.builders import utc
from tests.comparison import assert_same_rows
from tests.event_log import recorded_stages
from tests.scaling.markets import generate_noisy_market


def test_price_columns_other_than_close_are_not_shuffled(spark, tmp_path):
    noisy_bars = generate_noisy_market(spark, 20, 500)[0]
    shuffle_bytes = []
    for bars in (
        noisy_bars,
        noisy_bars.withColumns(dict.fromkeys(("open", "high", "low"), F.lit(1.0))),
    ):
        table = VolatilityTable(Store.empty(spark), [VolatilitySpec("vol", 1, 3)])
        with recorded_stages(spark, tmp_path) as stages:
            assert table.extend(bars).count() == 20 * 498
        shuffle_bytes.append(sum(stage.moved_bytes for stage in stages))
    assert shuffle_bytes[0] < 1.05 * shuffle_bytes[1]


def test_initial_build_shuffles_revised_bars_once_and_can_be_extended(spark, tmp_path):
    noisy_bars = generate_noisy_market(spark, 20, 250)[0]
    specs = [VolatilitySpec("vol", 2, 3)]
    bars = noisy_bars.union(
        noisy_bars.withColumns({"close": F.col("open"), "volume": F.col("volume") + 1})
    )
    table = VolatilityTable(Store.empty(spark), specs)
    with recorded_stages(spark, tmp_path) as stages:
        table.extend(bars.filter(F.col("date") < utc("2025-04-01")))
    assert sum(stage.shuffled for stage in stages) < 1.2 * 10_000
    assert table.extend(bars).count() == 20
    assert_same_rows(table.table.read(), rolling_volatility(bars, specs))
