"""Principal component analysis (PCA) of daily returns, to extract the factor common to all funds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from closebell.models.vectors import YEAR_DAYS, to_unit_matrix
from closebell.operators.array_sums import sum_over_batches

_SCHEMA = "ticker_full STRING, loading DOUBLE, explained_share DOUBLE"


def principal_factor(vectors: DataFrame) -> DataFrame:
    """Return each listing's loading on the first principal component, and the explained variance ratio.

    The first pass sums the day-by-day Gram matrix, whose top eigenvector is the factor. The second projects
    the listings onto it. The sign is chosen so that the loadings have a positive sum.
    """
    totals = sum_over_batches(vectors, _compute_sum_and_gram)
    if totals is None:
        return vectors.sparkSession.createDataFrame([], _SCHEMA)
    vector_sum = totals[:YEAR_DAYS]
    gram = totals[YEAR_DAYS:].reshape(YEAR_DAYS, YEAR_DAYS)
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    factor = (
        eigenvectors[:, -1]
        if eigenvectors[:, -1] @ vector_sum >= 0
        else -eigenvectors[:, -1]
    )
    explained_variance_ratio = min(eigenvalues[-1] / np.trace(gram), 1.0)

    def compute_loadings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            unit_vectors, _ = to_unit_matrix(batch)
            yield batch[["ticker_full"]].assign(
                loading=np.clip(unit_vectors @ factor, -1, 1),
                explained_share=explained_variance_ratio,
            )

    return vectors.mapInPandas(compute_loadings, _SCHEMA)


def _compute_sum_and_gram(batch: pd.DataFrame) -> np.ndarray:
    unit_vectors, _ = to_unit_matrix(batch)
    return np.concatenate(
        [unit_vectors.sum(axis=0), (unit_vectors.T @ unit_vectors).ravel()]
    )
