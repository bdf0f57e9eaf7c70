"""Distributed summation of a fixed-size NumPy statistic, such as a Gram matrix, over any number of rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Shuffle the statistic in slices so that the partial sums are also merged in parallel.
_NUM_SLICES = 64


def sum_over_batches(
    rows: DataFrame, statistic: Callable[[pd.DataFrame], np.ndarray]
) -> np.ndarray | None:
    """Sum ``statistic``, a flat fixed-length array, over all batches of rows. Return ``None`` for empty input.

    Each task pre-aggregates its own batches. Only the final sum, whose size does not depend on the
    number of rows or tasks, is collected to the driver.
    """
    schema = "slice INT, cells BINARY"

    def sum_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(statistic(batch) for batch in batches if len(batch))
        if isinstance(total, np.ndarray):
            yield _serialise_slices(dict(enumerate(np.array_split(total, _NUM_SLICES))))

    def merge_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for index, buffer in batch.itertuples(index=False):
                totals[index] = totals.get(index, 0) + np.frombuffer(buffer)
        yield _serialise_slices(totals)

    partial_sums = rows.mapInPandas(sum_partition, schema).repartition(F.col("slice"))
    slices = sorted(partial_sums.mapInPandas(merge_partial_sums, schema).collect())
    return (
        np.concatenate([np.frombuffer(buffer) for _, buffer in slices])
        if slices
        else None
    )


def _serialise_slices(slices: dict[int, np.ndarray]) -> pd.DataFrame:
    return pd.DataFrame(
        [(index, values.tobytes()) for index, values in slices.items()],
        columns=["slice", "cells"],
    )
