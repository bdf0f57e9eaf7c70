"""Tests for reports, covering hand-calculated cases and code paths specific to large tables."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from closebell.audits.bars import find_invalid_bars
from closebell.reports import rolling
from closebell.reports.performance import performance_history
from closebell.reports.prices import CurrencyConverter, build_price_series
from closebell.reports.rankings import composite_score
from closebell.reports.ratios import risk_adjusted_snapshot
from closebell.reports.rules import ESTABLISHED_RULES
from closebell.reports.stored_volatility import VolatilityTable
from closebell.risk.divergence import listing_divergence
from closebell.settings import PINNED_SETTINGS
from closebell.sources import schemas
from closebell.sources.census import profile_bars
from closebell.storage.table import Table
from tests.builders import (
    make_bar,
    make_daily_bars,
    build_dataframe,
    make_listing,
    collect_records,
    utc,
    values,
)
from tests.comparison import assert_same_rows


def prices_of(spark, bars, currency="GBP", settings=PINNED_SETTINGS):
    catalog = [
        make_listing(symbol, currency)
        for symbol in {row["ticker_full"] for row in bars}
    ]
    return build_price_series(
        build_dataframe(spark, bars, schemas.BARS),
        build_dataframe(spark, catalog, schemas.CATALOG),
        settings,
    )


def test_null_fx_rate_is_not_forward_filled(spark):
    rate_bars = [
        make_bar("GBP=X", "2024-01-02", 0.8, volume=0),
        make_bar("GBP=X", "2024-01-05", None, volume=0),
    ]
    fund_bars = [make_bar("A", f"2024-01-0{day}") for day in (1, 2, 4, 8)]
    assert values(prices_of(spark, rate_bars + fund_bars, "USD"), "price", "date") == [
        100,
        80,
        80,
        100,
    ]


def test_prices_use_configured_base_currency_and_time_zone(spark):
    chf_settings = replace(
        PINNED_SETTINGS,
        zone="Asia/Tokyo",
        base_currency="CHF",
        rate_tickers={"YEN": "JPY"},
    )
    (row,) = collect_records(
        prices_of(
            spark,
            [make_bar("YEN", "2024-01-01", 0.5), make_bar("A", "2024-01-01 15:00")],
            "JPY",
            chf_settings,
        )
    )
    assert (row["price"], row["currency_converted"], row["day"]) == (
        50,
        "CHF",
        date(2024, 1, 2),
    )


def test_window_frame_excludes_bar_21_days_and_one_hour_old(spark):
    prices_df = prices_of(
        spark, [make_bar("A", "2024-03-11", 100), make_bar("A", "2024-04-01", 300)]
    )
    latest_row = collect_records(performance_history(prices_df), "dt")[-1]
    assert (latest_row["px_21_dma"], latest_row["px_63_dma"]) == (0, 50)


def test_ratios_require_risk_free_fund_and_sort_by_date_descending(spark):
    funds = [("SAFE", 1, 4.0, 1.0), ("A", 3, 10.0, 12.0), ("FLAT", 2, 10.0, 0.0)]
    rows = [
        {
            "ticker": ticker,
            "dt": utc(f"2024-01-0{day}").replace(tzinfo=None),
            "r_1y": annual_return,
            "vol_1y": volatility,
        }
        for ticker, day, annual_return, volatility in funds
    ]
    snapshot_df = build_dataframe(spark, rows, ESTABLISHED_RULES.snapshot_schema)
    assert [
        row["r_1y_s"]
        for row in collect_records(risk_adjusted_snapshot(snapshot_df, "SAFE"))
    ] == [0.5, None, 0]
    assert risk_adjusted_snapshot(snapshot_df, "ABSENT").isEmpty()


def test_composite_score_accepts_custom_sql(spark):
    criteria_sql = "SELECT * FROM VALUES ('a', 1), ('b', 7), ('c', 7), ('d', NULL) AS funds(ticker, size_criterion)"
    scores_df = composite_score(spark, PINNED_SETTINGS, criteria_sql)
    assert scores_df.columns == ["ticker", "size_points", "score", "score_rank"]
    assert sorted(map(tuple, scores_df.collect())) == [
        ("a", 0, 0, 3),
        ("b", 1, 0.5, 1),
        ("c", 1, 0.5, 1),
    ]
    with pytest.raises(ValueError, match="_criterion"):
        composite_score(spark, PINNED_SETTINGS, "SELECT 1")


def test_rolling_volatility_of_three_day_series(spark):
    bars_df = build_dataframe(
        spark, make_daily_bars("A", "2024-01-02", [100, 110, 99]), schemas.BARS
    )
    actual = values(
        rolling.rolling_volatility(bars_df, [rolling.VolatilitySpec("vol", 1, 3)]),
        "vol",
    )
    assert actual == [pytest.approx(0.173858, abs=1e-6)]


def test_incremental_volatility_update_recovers_from_failure_and_is_idempotent(
    spark, store, monkeypatch
):
    specs = [rolling.VolatilitySpec("vol", 2, 4)]
    bars_df = build_dataframe(
        spark,
        make_daily_bars("A", "2024-01-01", [5, 6, 4, 7, None, 8, 3, 9, 5, 6]),
        schemas.BARS,
    )
    table = VolatilityTable(store, specs)
    table.rebuild(bars_df.where(F.col("date") < utc("2024-01-05")))
    table.extend(bars_df.where(F.col("date") < utc("2024-01-08")))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "replace", lambda *_: 1 / 0)
        table.extend(bars_df.where(F.col("date") < utc("2024-01-10")))
    assert [table.extend(bars_df).count(), table.extend(bars_df).count()] == [1, 0]

    with_new_ticker_df = bars_df.union(
        build_dataframe(
            spark, make_daily_bars("B", "2023-01-01", [1, 2, 4, 3, 5]), schemas.BARS
        )
    )
    assert values(table.extend(with_new_ticker_df), "ticker") == ["B", "B"]
    assert_same_rows(
        table.table.read(), rolling.rolling_volatility(with_new_ticker_df, specs)
    )


def test_invalid_bars_list_failed_checks(spark):
    bars = [
        make_bar("FINE", "2024-01-01", volume=0),
        make_bar("A", None, 0.0),
        make_bar("B", "2024-01-01", low=101.0),
    ]
    faults = values(
        find_invalid_bars(build_dataframe(spark, bars, schemas.BARS)),
        "faults",
        "ticker",
    )
    assert faults == [["undated", "non_positive_price"], ["broken_range"]]


def test_conversion_uses_all_fx_rates_across_many_listings(spark):
    rate_bars = [
        row | {"ticker_full": f"GBP=X.{row['close']}"}
        for row in make_daily_bars("GBP=X", "2020-01-01", range(1_100))
    ]
    prices_df = prices_of(
        spark, rate_bars + make_daily_bars("A", "2020-01-01", [1] * 1_100), "USD"
    )
    assert values(prices_df, "price", "date") == list(range(1_100))


def test_volatility_by_spec_supports_many_specs(spark):
    closes = np.array([5, 6, 4, 7, 8, 3, 9, 5.0])
    specs = [(f"spec {n}", 1 + n % 3, 2 + n % 5) for n in range(501)]
    bars_df = build_dataframe(
        spark, make_daily_bars("A", "2024-01-01", closes), schemas.BARS
    )
    valid_specs = rolling.read_specs(
        build_dataframe(spark, specs, schemas.VOLATILITY_SPECS)
    )
    result_pdf = rolling.volatility_by_spec(bars_df, valid_specs).toPandas()
    latest_by_spec = (
        result_pdf[result_pdf["date"] == result_pdf["date"].max()]
        .set_index("spec_name")["volatility"]
        .to_dict()
    )
    log_returns = {
        lag: np.r_[np.zeros(lag), np.log(closes[lag:] / closes[:-lag])]
        for lag in (1, 2, 3)
    }
    assert latest_by_spec == pytest.approx(
        {
            name: log_returns[lag][-window_size:].std(ddof=1) * window_size**0.5
            for name, lag, window_size in specs
        }
    )
    assert len(result_pdf) == sum(9 - window_size for _, _, window_size in specs)


def test_many_skewed_tickers_are_all_split_into_blocks(spark):
    bars_df = build_dataframe(
        spark,
        [
            row
            for n in range(1_200)
            for row in make_daily_bars(f"T{n}", "2024-01-01", range(9))
        ],
        schemas.BARS,
    )
    skewed_tickers = profile_bars(bars_df, "ticker", crowded_above=8).crowded
    blocks_df = rolling.split_into_blocks(
        rolling.apply_bloom_filter(bars_df, skewed_tickers, "ticker"),
        "ticker",
        rolling.ORDER_COLUMNS,
        1,
        block_rows=4,
    )
    assert (
        blocks_df.groupBy("ticker")
        .agg(F.count_distinct("block").alias("blocks"))
        .where("blocks > 1")
        .count()
        == 1_200
    )


def test_incremental_volatility_update_matches_full_rebuild(spark, store):
    specs = [rolling.VolatilitySpec("vol", 1, 3)]
    closes = [5, 6, 4, 7, 8, 3]
    symbols = ["LATE.A", "GAP", "RESTATED", "GONE", "GROWS", "SAME"]
    old_bars = {
        symbol: make_daily_bars(symbol, "2024-01-01", closes) for symbol in symbols
    }
    new_bars = old_bars | {
        "LATE.B": [make_bar("LATE.B", "2024-01-05", 20)],
        "RESTATED": make_daily_bars("RESTATED", "2024-01-01", [4.5, *closes[1:], 9]),
        "GONE": [],
        "GROWS": make_daily_bars("GROWS", "2024-01-01", [*closes, 9]),
    }
    old_bars["GAP"] = old_bars["GAP"][:2] + old_bars["GAP"][3:]
    table = VolatilityTable(store, specs)
    old_df, new_df = (
        build_dataframe(spark, sum(bars.values(), []), schemas.BARS)
        for bars in (old_bars, new_bars)
    )
    for initialise_table in (table.extend, table.rebuild):
        initialise_table(old_df)
        assert values(table.extend(new_df), "ticker") == 4 * ["GAP"] + ["GROWS"] + 5 * [
            "LATE"
        ] + 5 * ["RESTATED"]
        assert_same_rows(table.table.read(), rolling.rolling_volatility(new_df, specs))
