"""Tests for shuffle volume when updating the snapshot table."""

from __future__ import annotations

from pyspark.sql import functions as F

from closebell.reports.stored_snapshot import SnapshotTable
from closebell.settings import PINNED_SETTINGS
from closebell.sources import schemas
from closebell.storage.store import Store
from tests.builders import make_bar, build_dataframe
from tests.event_log import recorded_stages
from tests.scaling.markets import generate_noisy_market


def test_update_after_exchange_rate_backfill_shuffles_and_sorts_bars_once(
    cluster_like, tmp_path
):
    bars, catalog = generate_noisy_market(cluster_like, 20, 1_000)
    store = Store.empty(cluster_like)
    store.prices.replace(bars)
    catalog_columns = {
        "currency": F.lit("USD"),
        "ticker": F.col("ticker_full"),
        "alt_ticker": F.lit(None),
    }
    store.catalog.replace(catalog.withColumns(catalog_columns))
    snapshot = SnapshotTable(store)
    snapshot.update(PINNED_SETTINGS)
    store.prices.append(
        build_dataframe(
            cluster_like, [make_bar("GBP=X", "2020-01-01", 0.8)], schemas.BARS
        )
    )
    with recorded_stages(cluster_like, tmp_path) as stages:
        assert snapshot.update(PINNED_SETTINGS).count() == 20
    assert 20_000 <= sum(sum(stage.received) for stage in stages) < 1.2 * 20_000
