"""Approximate key filters that prune a large table before any shuffle.

Both filters allow false positives, so an exact join follows wherever that matters.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum Bloom filter size in 64-bit words, regardless of key count, so that it can be broadcast.
# The false positive rate is about 1% at ten million keys, and rises beyond that.
BLOOM_FILTER_WORDS = 1 << 21

_NUM_KEY_RANGES = 16

# Above this many keys, the gaps between ranges are too narrow to justify testing every row against each range.
_SPARSE_KEYS = 1_000


def apply_bloom_filter(
    df: DataFrame,
    keys_df: DataFrame,
    keys: str | Sequence[str],
    *,
    rejects: bool = False,
) -> DataFrame:
    """Return the rows that pass a Bloom filter built from ``keys_df``, or those that fail it if ``rejects`` is set.

    Rows with the same key always pass or fail together, and are neither shuffled nor reordered.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if df.select(keys).dtypes != keys_df.select(keys).dtypes:
        raise TypeError(
            f"{keys} must have the same types on both sides, or equal keys would hash differently"
        )
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"{key_hash} & {BLOOM_FILTER_WORDS - 1}"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    bloom_filter = keys_df.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bit_mask}) AS _bits")
    )
    might_contain = F.expr(f"({word_index}) = _word AND (({bit_mask}) & ~_bits) = 0")
    return df.join(
        F.broadcast(bloom_filter),
        might_contain,
        "left_anti" if rejects else "left_semi",
    )


def build_key_range_predicate(
    keys_df: DataFrame, key: str, upper_suffix: str = ""
) -> Column:
    """Build a predicate covering all strings from each ``key`` in ``keys_df`` to that key plus ``upper_suffix``, inclusive.

    The predicate consists of a few literal ranges. Unlike a Bloom filter it is pushed down to the Parquet
    scan, so looking up a few keys reads only a few pages of a table sorted by that key.
    """
    partitioned_keys = (
        keys_df.select(key)
        .dropna()
        .repartitionByRange(_NUM_KEY_RANGES, key)
        .withColumn("part", F.spark_partition_id())
    )
    partition_stats = (
        partitioned_keys.groupBy("part")
        .agg(
            F.min(key), F.max(F.concat(key, F.lit(upper_suffix))), F.count_distinct(key)
        )
        .collect()
    )
    ranges = [(low, high) for _, low, high, _ in partition_stats]
    if sum(key_count for *_, key_count in partition_stats) > _SPARSE_KEYS:
        ranges = [(min(low for low, _ in ranges), max(high for _, high in ranges))]
    return reduce(
        or_, (F.col(key).between(low, high) for low, high in ranges), F.lit(False)
    )
