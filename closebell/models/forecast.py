"""Forecast next month's volatility from trailing weekly, monthly, quarterly and lifetime volatility.

This is a heterogeneous autoregression (Corsi, 2009), with one set of coefficients for all listings.
"""

from __future__ import annotations

from datetime import date
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.reports.prices import listing_window
from closebell.settings import TRADING_DAYS_PER_YEAR
from closebell.storage.scratch import keeps_only_result, materialise

_MONTH_DAYS = 21
_QUARTER_DAYS = 63

# Start of each predictor's window frame, relative to the current row.
_PREDICTORS = {
    "week_vol": -4,
    "trailing_vol": 1 - _MONTH_DAYS,
    "quarter_vol": 1 - _QUARTER_DAYS,
    "lifetime_vol": Window.unboundedPreceding,
}

# Strength of the prior, in rows. Shrinking the coefficients towards equal weights
# keeps the fit stable with little or no history.
_PRIOR_ROWS = 50


class ForecastErrors(NamedTuple):
    """Mean squared errors of the forecast and the trailing-volatility baseline, over ``rows`` known outcomes."""

    rows: int
    forecast: float | None
    trailing: float | None


@keeps_only_result
def forecast_volatility(daily: DataFrame, cutoff: date) -> DataFrame:
    """Forecast volatility for each day from ``cutoff`` onwards, training only on returns before ``cutoff``."""
    examples = materialise(_build_training_examples(daily), "examples")
    coefficients = _fit_ridge_regression(examples.filter(F.col("realised_by") < cutoff))
    forecast_expr = " + ".join(
        f"{weight!r}D * {name}"
        for name, weight in zip(_PREDICTORS, coefficients.tolist(), strict=True)
    )
    return examples.filter(F.col("day") >= cutoff).selectExpr(
        "ticker_full",
        "day",
        "trailing_vol",
        "realised_vol",
        f"greatest({forecast_expr}, 0) AS forecast_vol",
    )


def evaluate_forecasts(forecasts: DataFrame) -> ForecastErrors:
    """Compute the mean squared error of the forecast and of a naive baseline that repeats last month's volatility."""
    labelled = forecasts.filter("realised_vol IS NOT NULL")
    mse_exprs = (
        f"avg(pow({name} - realised_vol, 2))"
        for name in ("forecast_vol", "trailing_vol")
    )
    return ForecastErrors(*labelled.selectExpr("count(*)", *mse_exprs).first())


def _build_training_examples(daily: DataFrame) -> DataFrame:
    """Build the predictors, the target and its observation date for each day with at least a quarter of history."""
    window = listing_window()
    mean_square = F.expr("avg(ret * ret)")
    predictors = {
        name: 100
        * F.sqrt(
            TRADING_DAYS_PER_YEAR
            * mean_square.over(window.rowsBetween(start, Window.currentRow))
        )
        for name, start in _PREDICTORS.items()
    }
    target_columns = {
        "realised_vol": F.lead("trailing_vol", _MONTH_DAYS).over(window),
        "realised_by": F.lead("day", _MONTH_DAYS).over(window),
    }
    return (
        daily.filter("ret IS NOT NULL")
        .withColumns({**predictors, "returns": F.row_number().over(window)})
        .filter(F.col("returns") >= _QUARTER_DAYS)
        .withColumns(target_columns)
        .select("ticker_full", "day", *predictors, *target_columns)
    )


def _fit_ridge_regression(examples: DataFrame) -> np.ndarray:
    """Fit a ridge regression from the mean cross-products of the predictors and target, in a single aggregation."""
    num_predictors = len(_PREDICTORS)
    prior = np.full(num_predictors, 1 / num_predictors)
    moments = (
        f"avg({left} * {right})"
        for left, right in product(_PREDICTORS, [*_PREDICTORS, "realised_vol"])
    )
    num_rows, *means = examples.selectExpr("count(*)", *moments).first()
    if not num_rows:
        return prior
    cross_products = np.reshape(means, (num_predictors, num_predictors + 1))
    gram = cross_products[:, :num_predictors]
    target_moments = cross_products[:, num_predictors]
    l2_penalty = np.trace(gram) / num_predictors * _PRIOR_ROWS / num_rows
    return (
        prior
        + np.linalg.lstsq(
            gram + l2_penalty * np.eye(num_predictors),
            target_moments - gram @ prior,
            rcond=None,
        )[0]
    )
