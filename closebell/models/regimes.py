"""Detect calm and turbulent volatility regimes per fund type with a two-state hidden Markov model.

Spark first aggregates all listings to one index return per fund type and day. Each type's series, whose
length is bounded by the number of days, is then fitted in a single task using the Baum-Welch algorithm.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from closebell.settings import TRADING_DAYS_PER_YEAR

_FITTING_TASKS = 16
_MAX_STEPS = 100_000
_TOLERANCE = 1e-4
_MAX_LOG_ODDS = 500

# Minimum regime variance as a fraction of the overall variance. Prevents a regime from collapsing onto flat days.
_VARIANCE_FLOOR = 0.05

# Pseudocounts added to the observed transitions: a prior that regimes last for weeks rather than days.
_PRIOR_TRANSITIONS = np.array([[20.0, 1.0], [1.0, 20.0]])

_SCHEMA = "fund_type STRING, day DATE, ret DOUBLE, regime STRING, turbulent_probability DOUBLE, regime_vol DOUBLE"


def volatility_regimes(index_returns: DataFrame) -> DataFrame:
    """Label each day of each type's index with its ``regime`` (calm or turbulent) and that regime's annualised volatility.

    The labels are retrospective: they are smoothed over the whole series, including later days.
    Every series is fitted, however short. If both fitted variances are equal, all days are labelled calm.
    """
    # Repartition explicitly: the series are small but slow to fit, and Spark would otherwise coalesce them into one task.
    repartitioned = index_returns.select("fund_type", "day", "ret").repartition(
        _FITTING_TASKS, "fund_type"
    )
    return repartitioned.groupBy("fund_type").applyInPandas(_label_regimes, _SCHEMA)


def _label_regimes(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("day")
    returns = series["ret"].to_numpy()
    if returns.min() == returns.max():
        turbulent_probs = np.zeros(len(returns))
        variances = np.full(2, returns.var())
    else:
        turbulent_probs, variances = _fit_hmm((returns - returns.mean()) ** 2)
    states = (turbulent_probs > 0.5).astype(int)
    return series.assign(
        regime=np.array(["calm", "turbulent"])[states],
        turbulent_probability=turbulent_probs,
        regime_vol=100 * np.sqrt(TRADING_DAYS_PER_YEAR * variances[states]),
    )


def _fit_hmm(squared_deviations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit the HMM and return each day's probability of the high-variance state, and both variances in ascending order."""
    variances = squared_deviations.mean() * np.array([0.5, 2.0])
    transition_counts = _PRIOR_TRANSITIONS
    posteriors = np.zeros((len(squared_deviations), 2))
    for _ in range(_MAX_STEPS):
        log_densities = (
            -(squared_deviations[:, None] / variances + np.log(variances)) / 2
        )
        likelihood_ratios = np.exp(
            np.clip(
                log_densities[:, 1] - log_densities[:, 0], -_MAX_LOG_ODDS, _MAX_LOG_ODDS
            )
        )
        previous_posteriors = posteriors
        posteriors, expected_counts = _forward_backward(
            likelihood_ratios,
            transition_counts / transition_counts.sum(axis=1, keepdims=True),
        )
        transition_counts = expected_counts + _PRIOR_TRANSITIONS
        variances = np.maximum(
            squared_deviations @ posteriors / (posteriors.sum(axis=0) + 1e-300),
            _VARIANCE_FLOOR * squared_deviations.mean(),
        )
        if np.abs(posteriors - previous_posteriors).max() < _TOLERANCE:
            return posteriors[:, variances.argmax()] * (
                not np.isclose(*variances, atol=0)
            ), np.sort(variances)
    raise ArithmeticError(f"The regimes did not converge in {_MAX_STEPS} steps")


def _forward_backward(
    likelihood_ratios: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each day's posterior state probabilities given the whole series, and the expected transition counts.

    ``likelihood_ratios`` holds the likelihood of each day's return in the second state relative to the first.
    The forward pass filters on the days so far, and the backward pass smooths using the later days.
    """
    p_enter, p_stay = transitions[:, 1].tolist()
    predicted, filtered = [0.5], []
    for ratio in likelihood_ratios.tolist():
        posterior = predicted[-1] * ratio / (predicted[-1] * ratio + 1 - predicted[-1])
        filtered.append(posterior)
        predicted.append(posterior * p_stay + (1 - posterior) * p_enter)

    smoothed = filtered.copy()
    for day in reversed(range(len(filtered) - 1)):
        next_smoothed = smoothed[day + 1]
        next_predicted = predicted[day + 1]
        smoothed[day] *= p_stay * next_smoothed / next_predicted + (1 - p_stay) * (
            1 - next_smoothed
        ) / (1 - next_predicted)

    posteriors = _to_state_probabilities(smoothed)
    return posteriors, transitions * (
        _to_state_probabilities(filtered[:-1]).T
        @ (posteriors[1:] / _to_state_probabilities(predicted[1:-1]))
    )


def _to_state_probabilities(second_state_probs: list[float]) -> np.ndarray:
    probabilities = np.clip(second_state_probs, 0, 1)
    return np.column_stack([1 - probabilities, probabilities])
