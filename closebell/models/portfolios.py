"""Long-only portfolio optimisation per fund type, for any number of members.

Let ``U`` hold the members' unit return vectors, and let ``z`` be their *exposures*: unnormalised weight
times vector norm. With the off-diagonal covariances shrunk by ``s``, a portfolio's variance is
``(1 - s) |U'z|^2 + s |z|^2``. Both strategies minimise half of this variance minus a per-member reward.

Members are coupled only through the portfolio's return *path* ``U'z``, a vector indexed by day. Given a
path, each member's optimal exposure has a closed form. The problem thus reduces to finding a fixed point
of the path: a convex problem in 366 variables, whose gradient and Hessian are sums over the members.
Newton's method solves it with one aggregation per iteration.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Iterator, Mapping
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.models.vectors import YEAR_DAYS, to_unit_matrix
from closebell.operators.array_sums import sum_over_batches
from closebell.operators.lookup import lookup
from closebell.operators.sequences import find_hot_keys
from closebell.operators.union import union_all
from closebell.storage.scratch import materialise

SHRINKAGE = 0.1
_SHRINKAGE_COMPLEMENT = 1 - SHRINKAGE

# Fund types with up to this many members (a 60 MB matrix) are solved in a single task.
MEMBERS_PER_TASK = 20_000

# Large fund types are solved in batches of this size. The sums take about 1 MB per type.
_FUND_TYPES_PER_BATCH = 128
_SUMS_PER_TYPE = 3 + YEAR_DAYS + YEAR_DAYS**2

_MAX_EVALUATIONS = 1_000
_SCHEMA = "ticker_full STRING, fund_type STRING, weight DOUBLE, portfolio_vol DOUBLE"


class Response(NamedTuple):
    """Each member's optimal ``exposure``, objective contribution (``gain``) and sensitivity (``give``).

    The sensitivity is the decrease in exposure per unit of ``crowding``.
    """

    exposure: np.ndarray
    gain: np.ndarray
    give: np.ndarray


# Takes each member's crowding (its shrunk covariance with the return path) and its vector norm.
Strategy = Callable[[np.ndarray, np.ndarray], Response]


def risk_parity(crowding: np.ndarray, lengths: np.ndarray) -> Response:
    """Compute the exposures for equal risk contributions. The reward term is the log of the exposure."""
    sqrt_discriminant = np.sqrt(crowding**2 + 4 * SHRINKAGE)
    stable_sum = sqrt_discriminant + np.abs(crowding)
    exposure = np.where(crowding > 0, 2 / stable_sum, stable_sum / (2 * SHRINKAGE))
    return Response(
        exposure,
        np.log(exposure) - 1 + SHRINKAGE / 2 * exposure**2,
        exposure / sqrt_discriminant,
    )


def minimum_variance(crowding: np.ndarray, lengths: np.ndarray) -> Response:
    """Compute the exposures that minimise portfolio variance. The reward term is the member's weight."""
    exposure = np.maximum(1 / lengths - crowding, 0) / SHRINKAGE
    return Response(exposure, SHRINKAGE / 2 * exposure**2, (exposure > 0) / SHRINKAGE)


class _Solution(NamedTuple):
    path: np.ndarray
    total_weight: float
    variance: float


def portfolio_weights(
    vectors: DataFrame, strategy: Strategy, members_per_task: int = MEMBERS_PER_TASK
) -> DataFrame:
    """Return each member's weight in its fund type's portfolio, and that portfolio's volatility.

    Each small fund type is solved in a single task. Large types are solved in batches: one Spark job per
    iteration computes the sums for the whole batch, without shuffling a type's members into one task.
    """

    def solve_in_task(members: pd.DataFrame) -> pd.DataFrame:
        fund_type = members["fund_type"].iat[0]
        vectors_and_norms = to_unit_matrix(members)
        solutions = _solve_batch(
            [fund_type],
            lambda paths: [
                _compute_member_sums(strategy, paths[fund_type], *vectors_and_norms)
            ],
        )
        return _compute_weights(strategy, solutions[fund_type], members)

    typed_vectors = vectors.where("fund_type IS NOT NULL")
    large_types = materialise(
        find_hot_keys(typed_vectors, "fund_type", members_per_task), "large_types"
    )
    results = [
        lookup(typed_vectors, large_types, "fund_type", "left_anti")
        .groupBy("fund_type")
        .applyInPandas(solve_in_task, _SCHEMA)
    ]
    pending_types = (fund_type for (fund_type,) in large_types.toLocalIterator())
    while fund_types := list(islice(pending_types, _FUND_TYPES_PER_BATCH)):
        results.append(_solve_distributed(typed_vectors, fund_types, strategy))
    return union_all(*results)


def _solve_distributed(
    vectors: DataFrame, names: list[str], strategy: Strategy
) -> DataFrame:
    def compute_batch_sums(
        paths: Mapping[str, np.ndarray], batch: pd.DataFrame
    ) -> np.ndarray:
        sums = np.zeros((len(paths), _SUMS_PER_TYPE))
        for fund_type, members in batch.groupby("fund_type"):
            sums[list(paths).index(fund_type)] = _compute_member_sums(
                strategy, paths[fund_type], *to_unit_matrix(members)
            )
        return sums.ravel()

    def compute_sums(paths: Mapping[str, np.ndarray]) -> list[np.ndarray]:
        members = vectors.where(F.col("fund_type").isin(*paths))
        return np.split(
            sum_over_batches(members, partial(compute_batch_sums, paths)), len(paths)
        )

    solutions = _solve_batch(names, compute_sums)

    def compute_partition_weights(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from (
                _compute_weights(strategy, solutions[fund_type], members)
                for fund_type, members in batch.groupby("fund_type")
            )

    return vectors.where(F.col("fund_type").isin(names)).mapInPandas(
        compute_partition_weights, _SCHEMA
    )


def _solve_batch(
    names: list[str], compute_sums: Callable[[dict], list[np.ndarray]]
) -> dict[str, _Solution]:
    """Run one solver per fund type in lockstep. ``compute_sums`` returns the member sums at each unconverged path."""
    solvers = {fund_type: _solve() for fund_type in names}
    solutions = {}
    paths = {fund_type: next(solver) for fund_type, solver in solvers.items()}
    while paths:
        for fund_type, sums in zip(list(paths), compute_sums(paths), strict=True):
            try:
                paths[fund_type] = solvers[fund_type].send(sums)
            except StopIteration as stop:
                solutions[fund_type] = stop.value
                del paths[fund_type]
    return solutions


def _compute_member_sums(
    strategy: Strategy, path: np.ndarray, unit_vectors: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the statistics ``_solve`` needs at ``path``, as a flat array that can be summed across batches of members."""
    exposure, gain, sensitivity = strategy(
        _SHRINKAGE_COMPLEMENT * (unit_vectors @ path), lengths
    )
    scaled = (unit_vectors * np.sqrt(sensitivity)[:, None])[sensitivity > 0]
    scalars = [gain.sum(), (exposure / lengths).sum(), exposure @ exposure]
    return np.concatenate(
        [scalars, exposure @ unit_vectors, (scaled.T @ scaled).ravel()]
    )


def _solve() -> Generator[np.ndarray, np.ndarray, _Solution]:
    """Find the fixed-point path by Newton's method, yielding each trial path and receiving its member sums.

    A backtracking line search halves the step size until the objective decreases sufficiently.
    """
    current_path = np.zeros(YEAR_DAYS)
    direction = np.zeros(YEAR_DAYS)
    current_objective = np.inf
    expected_decrease = 0.0
    step_size = 1.0
    for _ in range(_MAX_EVALUATIONS):
        path = current_path + step_size * direction
        (gain, total_weight, exposure_sum_sq), implied_path, curvature = np.split(
            (yield path), [3, 3 + YEAR_DAYS]
        )
        objective = _SHRINKAGE_COMPLEMENT / 2 * (path @ path) + gain
        rounding_tolerance = 1e-12 * (path @ path + abs(gain))
        if (
            objective
            > current_objective
            - 1e-4 * step_size * expected_decrease
            + rounding_tolerance
        ):
            step_size /= 2
            continue

        gradient = _SHRINKAGE_COMPLEMENT * (path - implied_path)
        hessian = _SHRINKAGE_COMPLEMENT * np.eye(
            YEAR_DAYS
        ) + _SHRINKAGE_COMPLEMENT**2 * curvature.reshape(YEAR_DAYS, YEAR_DAYS)
        current_path = path
        direction = -np.linalg.solve(hessian, gradient)
        current_objective = objective
        expected_decrease = -(gradient @ direction)
        step_size = 1.0
        if expected_decrease <= 1e-20 * exposure_sum_sq:
            return _Solution(
                path,
                total_weight,
                _SHRINKAGE_COMPLEMENT * (implied_path @ implied_path)
                + SHRINKAGE * exposure_sum_sq,
            )
    raise ArithmeticError(
        f"The portfolio did not converge in {_MAX_EVALUATIONS} evaluations"
    )


def _compute_weights(
    strategy: Strategy, solution: _Solution, members: pd.DataFrame
) -> pd.DataFrame:
    unit_vectors, lengths = to_unit_matrix(members)
    exposure = strategy(
        _SHRINKAGE_COMPLEMENT * (unit_vectors @ solution.path), lengths
    ).exposure
    return members[["ticker_full", "fund_type"]].assign(
        weight=exposure / lengths / solution.total_weight,
        portfolio_vol=np.sqrt(solution.variance) / solution.total_weight,
    )
