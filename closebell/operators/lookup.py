"""Skew-tolerant join against a lookup table with one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(
    rows: DataFrame, table: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform ``rows.join(table, keys, how)`` in a way that lets Spark split a hot key across tasks.

    Spark broadcasts the table if it is small. Otherwise adaptive query execution (AQE) splits skewed
    partitions, but only if no other operator relies on the join's shuffles. It skips the optimisation if
    an upstream aggregation or a downstream window shares the join's partitioning. Adding a hash of the
    keys as an extra join key prevents that.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if rows.select(keys).dtypes != table.select(keys).dtypes:
        raise TypeError(
            f"{keys} must have the same types on both sides, or equal keys would hash differently"
        )
    hash_column = {"_hash": F.xxhash64(*keys)}
    return (
        rows.withColumns(hash_column)
        .join(table.withColumns(hash_column), ["_hash", *keys], how)
        .drop("_hash")
    )
