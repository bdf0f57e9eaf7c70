"""Cumulative-link ordinal regression on sparse binary features.

A single weight vector assigns each row a score ``s``, and ordered thresholds divide the scores into grades:
``P(grade > k) = sigmoid(s - threshold[k])``. Weights are non-negative, so a feature can only raise
the score, and adding benign text cannot lower it.

See McCullagh, "Regression Models for Ordinal Data" (1980).
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_MIN_THRESHOLD_GAP = 1e-3
_TOLERANCE = 1e-3
_MAX_ITERATIONS = 20_000
_LBFGS_HISTORY_SIZE = 20


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model with per-feature ``weights``, ``grades`` in ascending order and the ``thresholds`` between them."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def scores(
        self, row_idx: np.ndarray, feature_idx: np.ndarray, n_rows: int
    ) -> np.ndarray:
        """Compute scores for ``n_rows`` rows, where row ``row_idx[i]`` has feature ``feature_idx[i]``."""
        return np.bincount(row_idx, self.weights[feature_idx], n_rows)

    def exceedance(self, scores: np.ndarray) -> np.ndarray:
        """Return ``P(grade > k)`` for each score and each threshold ``k``."""
        return _sigmoid(scores[:, None] - self.thresholds)


def fit_ordinal(
    row_idx: np.ndarray,
    feature_idx: np.ndarray,
    grades: np.ndarray,
    n_features: int,
    l1: float,
    l2: float,
) -> OrdinalModel:
    """Fit a model to ``grades`` by penalised maximum likelihood, where row ``row_idx[i]`` has feature ``feature_idx[i]``.

    With fewer than two distinct grades there are no classes to separate, so the model has no thresholds.
    """
    classes, labels, class_counts = np.unique(
        grades, return_inverse=True, return_counts=True
    )
    if len(classes) < 2:
        return OrdinalModel(
            np.zeros(n_features),
            np.zeros(0),
            classes if len(classes) else np.zeros(1, int),
        )

    # Parameterise thresholds as the first value plus successive gaps, so their ordering reduces to bound constraints.
    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights = parameters[:n_features]
        thresholds = np.r_[-np.inf, np.cumsum(parameters[n_features:]), np.inf]
        scores = np.bincount(row_idx, weights[feature_idx], len(labels))
        upper = thresholds[labels + 1] - scores
        lower = thresholds[labels] - scores
        gap = np.diff(thresholds)[labels]
        loss = (
            np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(-np.expm1(-gap))
        )
        gap_term = np.exp(-gap) / -np.expm1(-gap)
        grad_upper = -_sigmoid(-upper) - gap_term
        grad_lower = _sigmoid(lower) + gap_term
        grad_thresholds = (
            np.bincount(labels, grad_upper)[:-1] + np.bincount(labels, grad_lower)[1:]
        )
        grad_weights = (
            l1
            + l2 * weights
            - np.bincount(feature_idx, (grad_upper + grad_lower)[row_idx], n_features)
        )
        penalty = l1 * weights.sum() + l2 * weights @ weights / 2
        return (
            loss.sum() + penalty,
            np.r_[grad_weights, np.cumsum(grad_thresholds[::-1])[::-1]],
        )

    cum_counts = np.cumsum(class_counts)[:-1]
    initial_guess = np.r_[
        np.zeros(n_features),
        np.diff(np.log(cum_counts / (len(labels) - cum_counts)), prepend=0),
    ]
    lower_bounds = np.r_[
        np.zeros(n_features), -np.inf, np.full(len(classes) - 2, _MIN_THRESHOLD_GAP)
    ]
    support = np.r_[
        np.bincount(feature_idx, minlength=n_features) + 1, len(labels) - cum_counts
    ]
    solution = minimise(
        objective, np.maximum(initial_guess, lower_bounds), lower_bounds, 1 / support
    )
    return OrdinalModel(
        solution[:n_features], np.cumsum(solution[n_features:]), classes
    )


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    lower_bounds: np.ndarray,
    scale: np.ndarray,
) -> np.ndarray:
    """Return the minimiser of a smooth convex function subject to ``lower_bounds``, using projected L-BFGS.

    ``scale`` estimates the diagonal of the inverse Hessian. Raises ``ArithmeticError`` if the solver does not converge.
    """
    loss, grad = objective(x)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        is_free = (x > lower_bounds) | (grad < 0)
        if np.abs(grad * np.sqrt(scale))[is_free].max() < _TOLERANCE:
            return x
        direction = np.zeros_like(x)
        direction[is_free] = -_apply_inverse_hessian(
            grad[is_free],
            [(s[is_free], y[is_free]) for s, y in history],
            scale[is_free],
        )
        for n_backtracks in range(40):
            trial_x = np.maximum(x + direction / 2**n_backtracks, lower_bounds)
            trial_loss, trial_grad = objective(trial_x)
            if trial_loss < loss + 1e-4 * min(grad @ (trial_x - x), 0):
                history.append((trial_x - x, trial_grad - grad))
                x, loss, grad = trial_x, trial_loss, trial_grad
                break
        else:
            if not history:
                break
            history.clear()
    raise ArithmeticError("The ordinal regression did not converge")


def _apply_inverse_hessian(
    grad: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]], scale: np.ndarray
) -> np.ndarray:
    history = [
        (step, grad_diff) for step, grad_diff in history if step @ grad_diff > 1e-12
    ]
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ grad / (step @ grad_diff))
        grad = grad - alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        scale = scale * (step @ grad_diff) / (grad_diff @ (scale * grad_diff))
    result = scale * grad
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        result += step * (alpha - grad_diff @ result / (step @ grad_diff))
    return result


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
