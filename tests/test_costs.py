"""Tests that job cost scales with the size of the change, measured by rows scanned and shuffled across all stages."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from closebell.models.classifier import classify_fund_types
from closebell.reports import queries as reports
from closebell.reports.prices import build_price_series
from closebell.reports.volatility import trailing_log_returns
from closebell.settings import PINNED_SETTINGS
from closebell.sources import schemas
from closebell.storage import table
from closebell.storage.store import Store
from closebell.streaming.market_data import QuoteBoardStream
from closebell.streaming.reporting import ConvertedPriceStream, SnapshotStream
from tests.builders import make_raw_bar, build_dataframe
from tests.event_log import recorded_stages


def generate_market(
    session, num_listings, num_days, symbol_expr="format_string('F%05d', n)"
):
    """Return synthetic bars for every listing and day up to 1 April 2025, and their catalog."""
    listings = (
        session.range(num_listings, numPartitions=2)
        .selectExpr("id AS n")
        .selectExpr("n", f"{symbol_expr} AS ticker_full")
    )
    bars = listings.selectExpr(
        "*", f"explode(sequence(0, {num_days - 1})) AS age"
    ).selectExpr(
        "substring_index(ticker_full, '.', 1) AS ticker",
        "ticker_full",
        "timestamp_seconds(1743465600 - age * 86400) AS date",
        *(
            f"double(100 + (n + age) % 7) AS {name}"
            for name in ("open", "high", "low", "close")
        ),
        "10L AS volume",
        "0D AS dividends",
        "0D AS stock_splits",
    )
    return bars, listings.selectExpr(
        "ticker_full",
        "'GBP' AS currency",
        "'Fund' AS description",
        "'shares' AS fund_type",
    )


def run(df):
    df.write.format("noop").mode("overwrite").save()


@pytest.mark.parametrize(("broadcast_bytes", "most_shuffled"), [(1 << 20, 0), (0, 50)])
def test_read_after_delete_does_not_shuffle_unaffected_listings(
    cluster_like, tmp_path, monkeypatch, broadcast_bytes, most_shuffled
):
    monkeypatch.setattr(table, "BROADCAST_KEY_BYTES", broadcast_bytes)
    prices, (bars, _) = Store(cluster_like, str(tmp_path)).prices, generate_market(
        cluster_like, 100, 50
    )
    prices.replace(bars)
    prices.delete(build_dataframe(cluster_like, [("F00007",)], "ticker_full STRING"))
    with recorded_stages(cluster_like, tmp_path) as stages:
        assert len(prices.read().collect()) == 99 * 50
    assert max(stage.shuffled for stage in stages) == most_shuffled


def test_exchange_rate_scan_skips_fund_bars(cluster_like, tmp_path):
    bars, _ = generate_market(
        cluster_like, 1_000, 100, "IF(n = 0, 'GBP=X', format_string('F%05d', n))"
    )
    Store(cluster_like, str(tmp_path)).prices.replace(bars)
    (tmp_path / "historical_prices.parquet").symlink_to(
        next((tmp_path / "historical_prices").iterdir())
    )
    with recorded_stages(cluster_like, tmp_path) as stages:
        assert len(reports.exchange_rates(cluster_like, str(tmp_path)).collect()) == 100
    assert sum(stage.scanned for stage in stages) < 10_000


def test_single_day_of_hot_ticker_is_split_across_tasks(cluster_like, tmp_path):
    bars, catalog = generate_market(
        cluster_like, 8_000, 1, "format_string('HOT.%05d', n)"
    )
    with recorded_stages(cluster_like, tmp_path) as stages:
        returns = trailing_log_returns(
            build_price_series(bars, catalog, PINNED_SETTINGS),
            PINNED_SETTINGS.today,
            symbols=bars,
        ).toPandas()
    assert max(max(stage.received) for stage in stages) < 4_500
    assert returns["log_return"].isna().sum() == 1


@pytest.mark.parametrize(
    "kind", [QuoteBoardStream, ConvertedPriceStream, SnapshotStream]
)
def test_single_row_batch_scan_does_not_grow_with_unrelated_history(
    spark, tmp_path, kind
):
    rows_scanned = []
    for num_listings in (20, 400):
        bars, catalog = generate_market(spark, num_listings, 500)
        store = Store(spark, str(tmp_path / str(num_listings)))
        store.prices.replace(bars)
        stream = (
            kind(store)
            if kind is QuoteBoardStream
            else kind(store, catalog, PINNED_SETTINGS)
        )
        date_string = F.expr(
            "concat(date_from_unix_date(int(unix_seconds(date) DIV 86400)), ' 00:00:00+00:00')"
        )
        stream.process(
            bars.withColumns({"landed_at": F.col("date"), "date": date_string}),
            "history",
        )
        with recorded_stages(spark, tmp_path) as stages:
            stream.process(
                build_dataframe(
                    spark,
                    [make_raw_bar("F00005", "2025-03-31", volume=0)],
                    schemas.DELIVERIES,
                ),
                "one_row",
            )
        rows_scanned.append(sum(stage.scanned for stage in stages))
    assert rows_scanned[1] < 2 * rows_scanned[0] < 200_000


def test_classifier_shuffle_does_not_grow_with_label_count(cluster_like, tmp_path):
    bars, _ = generate_market(cluster_like, 600, 130)
    daily_returns = bars.selectExpr(
        "ticker_full",
        "right(ticker, 1) AS fund_type",
        "date(date) AS day",
        "close / 128 - 1 AS ret",
    )
    with recorded_stages(cluster_like, tmp_path) as stages:
        classify_fund_types(daily_returns)
    assert sum(stage.shuffled for stage in stages) < 600 * 130 / 5
