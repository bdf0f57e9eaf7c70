"""Tests that streams produce the same final table regardless of arrival order or interruptions."""

from __future__ import annotations

from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from closebell.settings import PINNED_SETTINGS
from closebell.sources import schemas
from closebell.sources.feed import rejected_deliveries
from closebell.sources.inputs import Inputs
from closebell.storage.store import Store
from closebell.storage.table import Table
from closebell.streaming.health import FeedHealthStream
from closebell.streaming.loading import AppendStream, RefreshStream
from closebell.streaming.market_data import QuoteBoardStream, WeeklyBarStream
from closebell.streaming.reporting import ConvertedPriceStream, SnapshotStream
from tests.builders import (
    make_raw_bar,
    build_dataframe,
    make_listing,
    collect_records,
    utc,
    values,
)
from tests.comparison import assert_same_rows, get_expected_rows

STREAMS = {
    "stream_append_bars": lambda store, inputs: AppendStream(store),
    "stream_refresh": lambda store, inputs: RefreshStream(
        store, inputs.edited_catalog(PINNED_SETTINGS), PINNED_SETTINGS
    ),
    "stream_performance_snapshot": lambda store, inputs: SnapshotStream(
        store, inputs["ticker_ref"], PINNED_SETTINGS
    ),
    "stream_gbp_prices": lambda store, inputs: ConvertedPriceStream(
        store, inputs["ticker_ref"], PINNED_SETTINGS
    ),
    "stream_weekly_bars": lambda store, inputs: WeeklyBarStream(store),
    "stream_latest_quotes": lambda store, inputs: QuoteBoardStream(store),
    "stream_feed_health": lambda store, inputs: FeedHealthStream(store),
}


class CrashingTable(Table):
    """Table that simulates a crash immediately after each write that modifies it."""

    def _write(self, kind, rows, label, retire=None):
        previous_version = self.version()
        change = super()._write(kind, rows, label, retire)
        if change.number > previous_version and (label or not rows.isEmpty()):
            raise ConnectionError("simulated crash")
        return change


class CrashingStore(Store):
    def table(self, name, schema, **layout):
        return CrashingTable(self.spark, f"{self.root}/{name}", schema, **layout)


@pytest.mark.parametrize("files", [1, 7])
def test_replay_restarts_and_compacts_regardless_of_file_count(
    spark, store, awkward_dir, tmp_path, files
):
    Inputs(spark, str(awkward_dir))["provider_bars"].repartition(files).write.parquet(
        str(tmp_path / "feed")
    )
    stream = FeedHealthStream(store)
    stream.compact_every, stream.start = 2, Mock(wraps=stream.start)
    assert_same_rows(
        stream.replay(str(tmp_path / "feed")),
        get_expected_rows("stream_feed_health", awkward_dir),
    )
    assert (stream.table.version(), stream.start.call_count) == (3 + 1, 3)


def feed(stream, batch_label, *rows):
    stream.process(
        build_dataframe(stream.store.spark, rows, schemas.DELIVERIES), batch_label
    )
    return stream.result()


def test_late_fx_rate_rewrites_only_affected_prices(spark, store):
    stream = ConvertedPriceStream(
        store,
        build_dataframe(
            spark, [make_listing("A", "USD"), make_listing("B")], schemas.CATALOG
        ),
        PINNED_SETTINGS,
    )
    bars = [
        make_raw_bar(symbol, f"2025-01-0{day}")
        for symbol in "AB"
        for day in (1, 2, 3, 4)
    ]
    feed(stream, "one", *bars, make_raw_bar("GBP=X", "2025-01-04", 0.5))
    prices_df = feed(stream, "two", make_raw_bar("GBP=X", "2025-01-02", 0.8))
    assert values(prices_df, "price", "ticker", "date") == [
        100,
        80,
        80,
        50,
        100,
        100,
        100,
        100,
    ]
    assert values(spark.read.parquet(f"{stream.table.path}/*-two"), "price") == [80, 80]


def test_retraction_falls_back_to_earlier_quotes_after_compaction(store):
    stream = QuoteBoardStream(store)
    feed(
        stream,
        "one",
        *(make_raw_bar("A", f"2025-01-0{day}", day) for day in (1, 1, 2, 3, 4)),
    )
    stream.compact()
    retractions = [
        make_raw_bar("A", f"2025-01-0{day}", volume=0, landed_at=utc("2025-02-01"))
        for day in (3, 4)
    ]
    (quote,) = collect_records(feed(stream, "two", *retractions))
    assert (quote["close"], quote["previous_close"], quote["change_pct"]) == (2, 1, 100)


def test_append_stream_also_compacts_price_table(store):
    stream = AppendStream(store)
    for day in (1, 2):
        feed(stream, f"day_{day}", make_raw_bar("A", f"2025-01-0{day}", day))
    stream.compact()
    assert all("-replace-" in path for path in store.prices.read().inputFiles())
    assert values(
        feed(stream, "day_2", make_raw_bar("A", "2025-01-02", 2)), "close"
    ) == [1, 2]
