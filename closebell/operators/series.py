"""Vectorised operations on series shuffled and sorted by Spark, replacing chained window functions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

# Target size of each Arrow table of series, independent of partition size.
BATCH_BYTES = 4 << 20


def map_series(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: StructType,
    table_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to Arrow tables of ``keys`` and ``value_cols`` holding complete series sorted by ``order_by``.

    Each series must fit in memory, so unbounded keys have to be split into blocks first.
    Input that is already partitioned and sorted this way is not shuffled again.
    """

    def rebatch_by_series(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffer, remaining_bytes = [], table_bytes
        for batch in filter(len, batches):
            buffer.append(batch)
            remaining_bytes -= batch.nbytes
            if remaining_bytes <= 0:
                table = pa.Table.from_batches(buffer)
                last_series_start = np.flatnonzero(is_run_start(table, keys))[-1]
                yield table.slice(0, last_series_start)
                partial_series = table.slice(last_series_start)
                buffer = partial_series.to_batches()
                remaining_bytes = max(table_bytes, partial_series.nbytes)
        if buffer:
            yield pa.Table.from_batches(buffer)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in filter(len, rebatch_by_series(batches)):
            with np.errstate(all="ignore"):
                result = func(table.combine_chunks())
            yield from result.select(schema.names).to_batches()

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .select(*keys, *value_cols)
        .mapInArrow(process_partition, schema)
    )


def is_run_start(table: pa.Table, col_names: Sequence[str]) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in ``col_names`` (null-safe)."""
    is_start = np.arange(len(table)) == 0
    for name in col_names:
        current = table[name][1:]
        previous = table[name][:-1]
        is_start[1:] |= pc.coalesce(
            pc.not_equal(current, previous),
            pc.xor(current.is_null(), previous.is_null()),
        ).to_numpy()
    return is_start


def log_ratios(
    numerators: np.ndarray, denominators: np.ndarray, fill_value: float
) -> np.ndarray:
    """Return the natural log of each ratio where both operands are positive, and ``fill_value`` elsewhere."""
    ratios = numerators / denominators
    return np.where((denominators > 0) & (ratios > 0), np.log(ratios), fill_value)


def sliding_variances(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the rolling population variance over ``window_size`` values, or NaN until the window is full.

    Values are split into blocks of that size, so each window is a suffix of one block plus a prefix of
    the next. The last value before the block boundary is the pivot: deviations from it are summed
    outwards. Outliers outside a window therefore cause no precision loss, and equal values give exactly 0.
    """
    variances = np.full(len(values), np.nan)
    if window_size > len(values):
        return variances
    blocks = np.pad(values, (0, -len(values) % window_size + window_size)).reshape(
        -1, window_size
    )
    pivots = blocks[:-1, -1:]
    suffix_deviations = blocks[:-1, ::-1] - pivots
    prefix_deviations = blocks[1:, :-1] - pivots

    def compute_power_sums(power: int) -> np.ndarray:
        totals = (suffix_deviations**power).cumsum(axis=1)[:, ::-1]
        totals[:, 1:] += (prefix_deviations**power).cumsum(axis=1)
        return totals.ravel()[: len(values) - window_size + 1]

    variances[window_size - 1 :] = (
        np.maximum(compute_power_sums(2) - compute_power_sums(1) ** 2 / window_size, 0)
        / window_size
    )
    return variances
