"""Tests for the cost of the snapshot stream when a micro-batch affects many funds."""

from __future__ import annotations

from pyspark.sql import functions as F

from closebell.operators.key_filters import build_key_range_predicate
from closebell.settings import PINNED_SETTINGS
from closebell.sources import schemas
from closebell.storage.store import Store
from closebell.streaming.reporting import SnapshotStream
from tests.builders import make_raw_bar, build_dataframe, values
from tests.event_log import recorded_stages
from tests.scaling.markets import generate_noisy_market


def test_late_exchange_rate_shuffles_and_sorts_only_affected_funds_once(
    cluster_like, tmp_path
):
    bars, catalog = generate_noisy_market(cluster_like, 20, 1_000)
    catalog = catalog.withColumn(
        "currency", F.expr("IF(ticker_full >= 'F00010', 'USD', 'EUR')")
    )
    store = Store.empty(cluster_like)
    store.prices.replace(bars)
    stream = SnapshotStream(store, catalog, PINNED_SETTINGS)
    stream.process(
        build_dataframe(
            cluster_like,
            [make_raw_bar("EURGBP=X", "2020-01-01", 0.9)],
            schemas.DELIVERIES,
        ),
        "one",
    )
    with recorded_stages(cluster_like, tmp_path) as stages:
        stream.process(
            build_dataframe(
                cluster_like,
                [make_raw_bar("GBP=X", "2020-01-01", 0.8)],
                schemas.DELIVERIES,
            ),
            "two",
        )
    assert sum(sum(stage.received) for stage in stages) < 1.2 * 10 * 1_000
    updated_tickers = values(stream.table.keys_changed_since(1).distinct(), "ticker")
    assert updated_tickers == [*(f"F{n:05d}" for n in range(10, 20)), "GBP=X"]


def test_large_ticker_set_collapses_to_single_range_predicate(spark):
    tickers = spark.range(3_000).selectExpr(
        "id", "format_string('F%05d', id) AS ticker"
    )
    predicate = build_key_range_predicate(
        tickers.filter("id % 2 = 0 AND id >= 500"), "ticker"
    )
    assert values(tickers.filter(predicate), "id") == list(range(500, 2_999))
