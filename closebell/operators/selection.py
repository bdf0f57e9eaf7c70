"""Row selection: the top N rows per key, and deduplication against stored rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.operators.union import union_all

_NUM_SALT_BUCKETS = 256


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key in the given order, with a 1-based row number in ``place``.

    Spark applies the limit in every task before the shuffle, so a hot key contributes only a
    few rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {n}")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the entire first row in the given order."""
    return top_n_per_key(df, keys, order_by, 1).drop("place")


def top_n_per_key_with_count(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    count_col: str,
) -> DataFrame:
    """Like ``top_n_per_key``, but also add each key's total row count as ``count_col``.

    Rows are first ranked and counted within salt buckets, and only each bucket's top rows are merged.
    """
    salted_window = Window.partitionBy(*keys, "_salt")
    key_window = Window.partitionBy(*keys)
    top_per_bucket = (
        df.withColumn("_salt", F.pmod(F.xxhash64(*df.columns), _NUM_SALT_BUCKETS))
        .withColumns(
            {
                "place": F.row_number().over(salted_window.orderBy(*order_by)),
                count_col: F.count("*").over(salted_window),
            }
        )
        .filter(f"place <= {n}")
    )
    return (
        top_per_bucket.withColumn(
            count_col, F.expr(f"sum(IF(place = 1, {count_col}, 0))").over(key_window)
        )
        .withColumn("place", F.row_number().over(key_window.orderBy(*order_by)))
        .filter(f"place <= {n}")
        .drop("_salt")
    )


def find_new_rows(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the distinct rows of ``batch`` that are not in ``stored``, using null-safe equality.

    This implements ``EXCEPT DISTINCT`` as one aggregation instead of a join and an aggregation:
    there is a single shuffle, and duplicates are combined map-side before it.
    """
    columns = batch.columns
    combined = union_all(
        batch.withColumn("_stored", F.lit(False)),
        stored.select(*columns, F.lit(True).alias("_stored")),
    )
    return (
        combined.groupBy(*columns)
        .agg(F.max("_stored").alias("_stored"))
        .filter("NOT _stored")
        .drop("_stored")
    )
