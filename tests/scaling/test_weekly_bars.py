"""Tests for shuffle volume per micro-batch in the weekly bar stream."""

from __future__ import annotations

from closebell.storage.store import Store
from closebell.streaming.market_data import WeeklyBarStream
from tests.event_log import recorded_stages
from tests.scaling.markets import to_raw_bars, generate_noisy_market


def test_weekly_aggregation_shuffles_daily_bars_once(cluster_like, tmp_path):
    raw_bars = to_raw_bars(generate_noisy_market(cluster_like, 50, 200)[0])
    stream = WeeklyBarStream(Store(cluster_like, str(tmp_path)))
    with recorded_stages(cluster_like, tmp_path) as stages:
        stream.process(raw_bars, "history")
    assert stream.result().selectExpr("sum(bars)").first()[0] == 10_000
    assert sum(stage.shuffled for stage in stages) < 20_000
