"""Named growth and risk reports over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closebell.reports.prices import read_prices
from closebell.risk import divergence, downside, fund_types, returns
from closebell.settings import PINNED_SETTINGS, Settings
from closebell.sources.inputs import Inputs
from closebell.storage.scratch import keeps_only_result


def _read_daily_returns(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return returns.daily_returns(read_prices(spark, data_dir, settings))


def daily_returns(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Compute one valid GBP price and one return per listing and day."""
    return _read_daily_returns(spark, data_dir, settings).select(returns.DAILY_COLUMNS)


def calendar_returns(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Compute each listing's monthly and year-to-date growth in GBP."""
    return returns.calendar_returns(_read_daily_returns(spark, data_dir, settings))


def growth_panel(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Build a forward-filled weekday series per listing, rebased to 100, for charting across trading calendars."""
    return returns.growth_panel(_read_daily_returns(spark, data_dir, settings))


def fx_return_attribution(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Decompose each listing's yearly growth in GBP into local-currency and FX components."""
    return returns.currency_attribution(_read_daily_returns(spark, data_dir, settings))


def trailing_dividend_yield(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Compute each listing's trailing twelve-month dividends and their yield on the latest close."""
    return returns.trailing_dividend_yield(
        Inputs(spark, data_dir)["historical_prices"], settings
    )


def max_drawdown(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Compute each listing's maximum drawdown in GBP, with its peak, trough and recovery dates."""
    return downside.max_drawdown(_read_daily_returns(spark, data_dir, settings))


def value_at_risk(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Compute rolling one-day value at risk and expected shortfall, and flag VaR breaches."""
    return downside.value_at_risk(_read_daily_returns(spark, data_dir, settings))


def ewma_volatility(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Compute EWMA volatility for each day, which reacts faster than fixed-window volatility."""
    return downside.ewma_volatility(_read_daily_returns(spark, data_dir, settings))


def fund_type_index(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Build an equal-weighted daily index in GBP for each fund type."""
    return fund_types.fund_type_index(_read_daily_returns(spark, data_dir, settings))


@keeps_only_result
def fund_type_beta(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Compute each listing's beta, correlation and tracking error against its fund type over the trailing year."""
    inputs = Inputs(spark, data_dir)
    last_year_df = returns.last_year_returns(
        inputs["historical_prices"], inputs["ticker_ref"], settings
    )
    return fund_types.fund_type_beta(last_year_df)


def fund_type_correlations(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Compute yearly correlation and covariance between fund types, for assessing diversification."""
    return fund_types.fund_type_correlations(fund_type_index(spark, data_dir, settings))


def approx_return_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Compute approximate quantiles of daily returns per fund type and year."""
    return fund_types.return_quantiles(_read_daily_returns(spark, data_dir, settings))


def cross_listing_divergence(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Measure divergence between listings that share a ticker, to find snapshot rows that combine different funds."""
    return divergence.listing_divergence(_read_daily_returns(spark, data_dir, settings))
