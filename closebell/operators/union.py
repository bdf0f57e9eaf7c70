"""Shared helper for all DataFrame unions in this library."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

_PARTITION_COUNT_UPPER_BOUND = 1 << 24


def union_all(*dfs: DataFrame, fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``fill_missing``, missing columns are filled with null.

    If all union inputs share a partitioning, Spark 4.1 omits the downstream shuffle but can fail to
    keep their partitions aligned. Joins then fail, and aggregations would see one key in several
    tasks. A no-op ``coalesce`` hides the partitioning from the planner, which preserves the shuffle.
    """
    coalesced_dfs = (df.coalesce(_PARTITION_COUNT_UPPER_BOUND) for df in dfs)
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=fill_missing),
        coalesced_dfs,
    )
