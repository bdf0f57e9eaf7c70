"""Represent each listing's last year of returns as a vector indexed by day.

There can be billions of listings but a year has at most 366 days. Every model built on these
vectors therefore works with day-by-day matrices, and never forms a listing-by-listing one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.risk.returns import last_year_returns
from closebell.settings import Settings
from closebell.storage.scratch import keeps_only_result

YEAR_DAYS = 366
MIN_RETURNS = 120


@keeps_only_result
def return_vectors(
    bars: DataFrame,
    catalog: DataFrame,
    settings: Settings,
    min_returns: int = MIN_RETURNS,
) -> DataFrame:
    """Build one row per listing with its returns (``rets``) and their day offsets (``slots``).

    Listings with constant returns or fewer than ``min_returns`` observations are dropped.
    The result is materialised because every model scans it several times.
    """
    return (
        last_year_returns(bars, catalog, settings)
        .withColumn("slot", F.datediff("day", F.lit(settings.year_start)))
        .groupBy("ticker_full", "fund_type")
        .agg(F.expr("sort_array(collect_list(struct(slot, ret))) AS year"))
        .selectExpr(
            "ticker_full", "fund_type", "year.slot AS slots", "year.ret AS rets"
        )
        .where(f"size(rets) >= {min_returns} AND array_min(rets) < array_max(rets)")
    )


def to_unit_matrix(vectors: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch of vectors as a matrix of L2-normalised rows, along with their original norms.

    Each row holds a listing's mean-centred returns, with 0 on days without a return.
    """
    matrix = np.zeros((len(vectors), YEAR_DAYS))
    for row, day_offsets, returns in zip(
        matrix, vectors["slots"], vectors["rets"], strict=True
    ):
        row[day_offsets] = returns - returns.mean()
    norms = np.linalg.norm(matrix, axis=1)
    return matrix / norms[:, None], norms
