"""Named queries that replay a directory's deliveries through a stream and return the final table.

Each query uses a store in shared scratch storage. To consume a live landing directory, create the
same stream on a persistent store and call ``start``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closebell.settings import PINNED_SETTINGS, Settings
from closebell.sources.inputs import Inputs
from closebell.storage.store import Store
from closebell.streaming.feed_stream import FeedStream
from closebell.streaming.health import FeedHealthStream
from closebell.streaming.loading import AppendStream, RefreshStream
from closebell.streaming.market_data import QuoteBoardStream, WeeklyBarStream
from closebell.streaming.reporting import ConvertedPriceStream, SnapshotStream


def _replay(stream: FeedStream, data_dir: str) -> DataFrame:
    return stream.replay(Inputs(stream.store.spark, data_dir).path("provider_bars"))


def stream_append_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each delivered bar exactly once and return the price table."""
    return _replay(AppendStream(Store.working_copy(Inputs(spark, data_dir))), data_dir)


def stream_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Append new days and replace restated histories as they arrive, then return the price table."""
    inputs = Inputs(spark, data_dir)
    return _replay(
        RefreshStream(
            Store.working_copy(inputs), inputs.edited_catalog(settings), settings
        ),
        data_dir,
    )


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's latest traded close and its change from the previous traded bar."""
    return _replay(QuoteBoardStream(Store.empty(spark)), data_dir)


def stream_weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily bars into weekly bars, including late and corrected deliveries."""
    return _replay(WeeklyBarStream(Store.empty(spark)), data_dir)


def stream_gbp_prices(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Convert streamed bars to GBP, updating them when an exchange rate arrives late."""
    return _replay(
        ConvertedPriceStream(
            Store.empty(spark), Inputs(spark, data_dir)["ticker_ref"], settings
        ),
        data_dir,
    )


def stream_performance_snapshot(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return the performance snapshot, updated as bars and rates stream in on top of the stored history."""
    inputs = Inputs(spark, data_dir)
    return _replay(
        SnapshotStream(Store.working_copy(inputs), inputs["ticker_ref"], settings),
        data_dir,
    )


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries, rejected rows, redeliveries and late bars per arrival date."""
    return _replay(FeedHealthStream(Store.empty(spark)), data_dir)
