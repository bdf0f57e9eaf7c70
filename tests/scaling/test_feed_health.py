"""Tests that the feed health stream does not broadcast a micro-batch's bars."""

from __future__ import annotations

import re

from closebell.storage.store import Store
from closebell.streaming.health import FeedHealthStream
from tests.scaling.markets import to_raw_bars, generate_noisy_market


def test_batch_bars_are_never_broadcast(spark, tmp_path, monkeypatch, capsys):
    raw_bars = to_raw_bars(generate_noisy_market(spark, 20, 50)[0])
    stream = FeedHealthStream(Store(spark, str(tmp_path)))
    original_replace = stream.table.replace
    monkeypatch.setattr(
        stream.table,
        "replace",
        lambda df, label: df.explain() or original_replace(df, label),
    )
    stream.process(raw_bars, "first")
    stream.process(raw_bars, "again")
    assert not re.search(r"BroadcastHashJoin [^\n]*date#", capsys.readouterr().out)
    assert stream.result().selectExpr(
        "sum(first_deliveries)", "sum(redeliveries)"
    ).first() == (1_000, 1_000)
