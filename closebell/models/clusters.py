"""K-means clustering of funds by the ranks of their recent returns and volatility.

Normalised ranks lie in the unit cube, so one aggregation reduces any number of funds to the non-empty
cells of a fixed grid. The k-means restarts run on those cells. The best centroids are then refined
on the full dataset in Spark. All sums are over integers, so the clustering does not
depend on row order or partitioning.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.operators.ranks import with_counts_below
from closebell.storage.scratch import materialise

_RANK_FEATURES = {"rank_1mo": "r_1mo", "rank_3mo": "r_3mo", "rank_vol": "vol_1y"}
_CELLS_PER_AXIS = 24
_RESTARTS = 8
_MAX_ITERATIONS = 10_000

# Refinement stops when at most this fraction of the funds would be reassigned to another cluster.
_CONVERGENCE_TOLERANCE = 0.01


def risk_profile_clusters(funds: DataFrame, num_clusters: int = 6) -> DataFrame:
    """Return the normalised ranks and ``cluster`` of each fund in a snapshot that has all three features."""
    complete_funds = materialise(
        funds.select("ticker", *_RANK_FEATURES.values()).dropna(), "funds"
    )
    points = materialise(
        with_counts_below(complete_funds, _RANK_FEATURES).select(
            "ticker", *_RANK_FEATURES
        ),
        "points",
    )
    num_points, max_rank = points.agg(
        F.count("*"), F.max(F.greatest(*_RANK_FEATURES))
    ).first()
    label = (
        _nearest_centroid(_fit_centroids(points, num_points, max_rank, num_clusters))
        if num_points
        else F.lit(0)
    )
    normalised_ranks = (
        F.expr(f"try_divide({feature}, {num_points}) AS {feature}")
        for feature in _RANK_FEATURES
    )
    return points.select("ticker", *normalised_ranks, label.alias("cluster"))


def _fit_centroids(
    points: DataFrame, num_points: int, max_rank: int, num_clusters: int
) -> np.ndarray:
    grid_cell = F.array(
        *(
            F.expr(f"{feature} * {_CELLS_PER_AXIS} DIV {max_rank + 1}")
            for feature in _RANK_FEATURES
        )
    )
    centroids = _weighted_k_means(*_group_means(points, grid_cell), num_clusters)
    for _ in range(_MAX_ITERATIONS):
        means, _sizes = _group_means(points, _nearest_centroid(centroids))
        reassigned = points.filter(
            _nearest_centroid(centroids) - _nearest_centroid(means) != 0
        )
        if (
            np.array_equal(means, centroids)
            or reassigned.count() <= _CONVERGENCE_TOLERANCE * num_points
        ):
            return centroids
        centroids = means
    raise ArithmeticError(f"The clusters did not settle in {_MAX_ITERATIONS} steps")


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return the index of the nearest centroid for each row."""
    distances = (
        " + ".join(
            f"pow({feature} - {coordinate!r}D, 2)"
            for feature, coordinate in zip(_RANK_FEATURES, centroid, strict=True)
        )
        for centroid in centroids.tolist()
    )
    candidates = ", ".join(
        f"struct({distance} AS distance, {index} AS index)"
        for index, distance in enumerate(distances)
    )
    return F.expr(f"array_min(array({candidates})).index")


def _group_means(points: DataFrame, group_key: Column) -> tuple[np.ndarray, np.ndarray]:
    """Collect each group's mean point and size, sorted by key. The number of groups must be bounded."""
    sums = (
        F.expr(f"double(sum(CAST({feature} AS DECIMAL(20, 0))))")
        for feature in _RANK_FEATURES
    )
    totals = np.array(
        [
            row[1:]
            for row in sorted(
                points.groupBy(group_key).agg(F.count("*"), *sums).collect()
            )
        ]
    )
    return totals[:, 1:] / totals[:, :1], totals[:, 0]


def _weighted_k_means(
    points: np.ndarray, weights: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Run Lloyd's algorithm from several k-means++ seeds and return the best centroids, lowest volatility first."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def run_k_means(rng: np.random.Generator) -> np.ndarray:
        centroids, sampling_weights = points[:0], weights
        while len(centroids) < num_clusters and sampling_weights.any():
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(_MAX_ITERATIONS):
            labels, previous_centroids = (
                squared_distances(centroids).argmin(axis=1),
                centroids,
            )
            centroids = np.array(
                [
                    np.average(points[labels == k], 0, weights[labels == k])
                    for k in np.unique(labels)
                ]
            )
            if np.array_equal(centroids, previous_centroids):
                return centroids
        raise ArithmeticError(f"k-means did not converge in {_MAX_ITERATIONS} steps")

    runs = (run_k_means(np.random.default_rng(seed)) for seed in range(_RESTARTS))
    best_centroids = min(
        runs, key=lambda centroids: weights @ squared_distances(centroids).min(axis=1)
    )
    return best_centroids[np.argsort(best_centroids[:, -1], kind="stable")]
