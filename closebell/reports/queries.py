"""Named performance reports over a directory of input tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.functions.dates import (
    local_micros_to_timestamp_ntz,
    date_range_pushdown_filter,
)
from closebell.ingest import maintenance
from closebell.ingest.intake import load_catalog
from closebell.operators.union import union_all
from closebell.reports import (
    performance,
    prices,
    rankings,
    ratios,
    rolling,
    trends,
    volatility,
)
from closebell.reports.backtest import quintile_portfolios
from closebell.reports.prices import read_prices
from closebell.reports.rules import CORRECTED_RULES, ESTABLISHED_RULES
from closebell.reports.stored_snapshot import SnapshotTable
from closebell.reports.stored_volatility import VolatilityTable
from closebell.risk.returns import calendar_returns, daily_returns
from closebell.settings import PINNED_SETTINGS, Settings, years_before
from closebell.sources.catalog import get_distinct_listings
from closebell.sources.inputs import Inputs
from closebell.storage.scratch import materialise
from closebell.storage.store import Store
from closebell.storage.table import rebalance

_BACKFILL_CUTOFFS = (datetime(2025, 1, 1, tzinfo=UTC), datetime(2025, 3, 1, tzinfo=UTC))


def _read_last_year(
    spark: SparkSession, data_dir: str, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Return the price series and bars for just over the last year. Only exchange rates are read further back."""
    inputs = Inputs(spark, data_dir)
    bars = inputs["historical_prices"]
    recent_bars = bars.filter(
        date_range_pushdown_filter(
            "date", years_before(settings.today, 1), settings.today
        )
    )
    return (
        prices.CurrencyConverter(bars, settings).convert(
            recent_bars, inputs["ticker_ref"]
        ),
        recent_bars,
    )


def _read_metrics(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return performance.with_metrics(read_prices(spark, data_dir, settings))


def rebased_price_series(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return the price series in USD and EUR, using cross rates through GBP."""
    inputs = Inputs(spark, data_dir)
    bars = inputs["historical_prices"]
    converter = prices.CurrencyConverter(bars, settings)
    return prices.convert_to_all_currencies(
        converter.convert(bars, inputs["ticker_ref"]),
        converter.joinable_rates(),
        settings,
    )


def exchange_rates(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return the conversion rates in GBP per unit of each currency, with their effective timestamps."""
    rates_df = prices.CurrencyConverter(
        Inputs(spark, data_dir)["historical_prices"], settings
    ).rates
    return rates_df.selectExpr(
        "currency AS quoted", "timestamp_micros(rate_instant) AS quoted_at", "rate"
    )


def trailing_log_returns(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return the GBP log returns used for annualised volatility, so a figure can be traced to its source bars."""
    recent_prices, bars = _read_last_year(spark, data_dir, settings)
    returns_df = volatility.trailing_log_returns(
        recent_prices, settings.today, symbols=bars
    )
    return returns_df.select(
        "ticker",
        "ticker_full",
        local_micros_to_timestamp_ntz("clock").alias("dt"),
        "price",
        "log_return",
    )


def horizon_returns(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Compute GBP percentage returns over ten horizons for every traded bar."""
    metrics_df = _read_metrics(spark, data_dir, settings)
    return metrics_df.selectExpr(
        "ticker",
        "ticker_full",
        "date AS dt",
        "price",
        *ESTABLISHED_RULES.return_columns,
    )


def move_zscores(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return each absolute price move divided by its trailing three-week standard deviation."""
    metrics_df = _read_metrics(spark, data_dir, settings)
    return metrics_df.selectExpr(
        "ticker_full", "date AS dt", *ESTABLISHED_RULES.score_columns
    )


def moving_average_distances(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return each price's percentage difference from its three moving averages, without computing other metrics."""
    metrics_df = _read_metrics(spark, data_dir, settings)
    return metrics_df.selectExpr(
        "ticker_full", "date AS dt", *ESTABLISHED_RULES.average_columns
    )


def performance_history(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Compute returns, move z-scores and moving average distances for every traded bar."""
    return performance.performance_history(read_prices(spark, data_dir, settings))


def risk_adjusted_history(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Compute Sharpe-style ratios for every bar, without look-ahead bias."""
    inputs = Inputs(spark, data_dir)
    bars = inputs["historical_prices"]
    catalog = inputs["ticker_ref"]
    risk_free_ticker = settings.risk_free_ticker
    converter = prices.CurrencyConverter(bars, settings)
    risk_free_listings = materialise(
        get_distinct_listings(bars.filter(F.col("ticker") == risk_free_ticker)),
        "symbols",
    )
    risk_free_prices = converter.convert(
        bars.join(risk_free_listings, "ticker_full", "left_semi"), catalog
    )
    return ratios.risk_adjusted_history(
        converter.convert(bars, catalog), risk_free_prices, risk_free_ticker
    )


def unusual_moves(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return the ten listings per day whose daily move was most unusual relative to their own history."""
    return trends.unusual_moves(_read_metrics(spark, data_dir, settings))


def trend_spells(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return the contiguous periods each listing spent above or below its long-term moving average."""
    return trends.trend_spells(_read_metrics(spark, data_dir, settings))


def market_breadth(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return daily advancers, decliners and the advance-decline line for each fund type."""
    return trends.market_breadth(_read_metrics(spark, data_dir, settings))


def rolling_volatility_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully rebuild the table of six rolling volatilities per ticker and bar."""
    return VolatilityTable(Store.empty(spark)).rebuild(
        Inputs(spark, data_dir)["historical_prices"]
    )


def custom_volatility_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling volatilities for a user-defined table of return spans and window lengths."""
    inputs = Inputs(spark, data_dir)
    return rolling.volatility_by_spec(
        inputs["historical_prices"], rolling.read_specs(inputs["volatility_specs"])
    )


def incremental_volatility_update(
    spark: SparkSession, data_dir: str, cuts: Sequence[datetime] = _BACKFILL_CUTOFFS
) -> DataFrame:
    """Build the volatility table up to the first cutoff, extend it incrementally and return each update's new rows."""
    bars = Inputs(spark, data_dir)["historical_prices"]
    table = VolatilityTable(Store.empty(spark))
    initial_snapshot, *later_snapshots = [
        bars.filter(F.col("date") < cutoff) for cutoff in cuts
    ] + [bars]
    table.extend(initial_snapshot)
    updates = [
        table.extend(snapshot, since=cutoff)
        for snapshot, cutoff in zip(later_snapshots, cuts, strict=True)
    ]
    return union_all(
        *(
            added_df.withColumn("update_no", F.lit(update_no))
            for update_no, added_df in enumerate(updates, 1)
        )
    )


def volatility_table_repair(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return the volatility table, repaired after upserting feed corrections and purging uncatalogued listings."""
    inputs = Inputs(spark, data_dir)
    store = Store.working_copy(inputs)
    table = VolatilityTable(store)
    table.extend(store.prices.read())
    maintenance.upsert(store, inputs.feed())
    maintenance.purge_uncatalogued(store, inputs.edited_catalog(settings))
    table.extend(store.prices.read())
    return table.table.read()
