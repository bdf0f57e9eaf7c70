"""Named model queries that run on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closebell.models import (
    classifier,
    clusters,
    factors,
    forecast,
    peers,
    portfolios,
    regimes,
)
from closebell.models.vectors import return_vectors
from closebell.reports.prices import read_prices
from closebell.reports.rankings import filter_active_funds
from closebell.risk.fund_types import fund_type_index
from closebell.risk.returns import daily_returns
from closebell.settings import PINNED_SETTINGS, Settings
from closebell.sources.inputs import Inputs
from closebell.storage.store import Store


def _read_daily_returns(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return daily_returns(read_prices(spark, data_dir, settings))


def _read_vectors(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return return_vectors(inputs["historical_prices"], inputs["ticker_ref"], settings)


def risk_parity_weights(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return each fund type's long-only portfolio in which every listing contributes equal risk."""
    return portfolios.portfolio_weights(
        _read_vectors(spark, data_dir, settings), portfolios.risk_parity
    )


def minimum_variance_weights(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return each fund type's long-only minimum-variance portfolio."""
    return portfolios.portfolio_weights(
        _read_vectors(spark, data_dir, settings), portfolios.minimum_variance
    )


def principal_return_factor(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return each listing's loading on the first principal component of all funds' daily returns."""
    return factors.principal_factor(_read_vectors(spark, data_dir, settings))


def correlated_peers(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return up to three highly correlated peers for each listing."""
    return peers.correlated_peers(_read_vectors(spark, data_dir, settings))


def fund_type_classifier(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Predict each listing's fund type from its prices, and record the held-out accuracy in ``job_metrics``."""
    predictions = classifier.classify_fund_types(
        _read_daily_returns(spark, data_dir, settings)
    )
    counts = classifier.compute_held_out_accuracy(predictions)
    accuracy = counts.correct / counts.labelled if counts.labelled else None
    Store.empty(spark).report(
        "fund_type_classifier",
        settings.run_time,
        counts._asdict() | {"accuracy": accuracy},
    )
    return predictions


def volatility_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Forecast next-month volatility over the last year, and record the model and naive baseline MSE in ``job_metrics``."""
    forecasts = forecast.forecast_volatility(
        _read_daily_returns(spark, data_dir, settings), settings.year_start
    )
    row_count, forecast_mse, baseline_mse = forecast.evaluate_forecasts(forecasts)
    metrics = {
        "rows": row_count,
        "forecast_mse": forecast_mse,
        "trailing_mse": baseline_mse,
    }
    Store.empty(spark).report("volatility_forecast", settings.run_time, metrics)
    return forecasts


def volatility_regimes(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Label each day of each fund type as calm or turbulent."""
    return regimes.volatility_regimes(
        fund_type_index(_read_daily_returns(spark, data_dir, settings))
    )
