"""Temporal joins: point-in-interval range joins and as-of joins.

Bucketing time turns both into equi-joins. A point is compared only with the intervals
that overlap its bucket, and a hot key is split into one group per bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions.dates import DAY_MICROS

# Buckets span 1970 to 2069. Times outside are clamped to the first or last bucket, which keeps results
# exact and bounds the number of buckets that an open-ended or implausibly long interval can overlap.
_LAST_BUCKETED_DAY = 36_524


def _day_bucket(epoch_day_expr: str, bucket_days: int) -> Column:
    """Return the bucket for a day counted from the Unix epoch. Null (an open end) maps to the last bucket."""
    return F.expr(
        f"greatest(0, least({epoch_day_expr}, {_LAST_BUCKETED_DAY})) DIV {bucket_days}"
    )


def range_join(
    points: DataFrame, ranges: DataFrame, key: str, date_col: str, bucket_days: int = 64
) -> DataFrame:
    """Join each point to every range with the same key where ``start_date <= date_col < end_date``."""
    buckets = F.sequence(
        _day_bucket("unix_date(start_date)", bucket_days),
        _day_bucket("unix_date(end_date) - 1", bucket_days),
    )
    bucketed_ranges = ranges.filter("start_date < end_date").withColumn(
        "_bucket", F.explode(buckets)
    )
    return (
        points.withColumn("_bucket", _day_bucket(f"unix_date({date_col})", bucket_days))
        .join(bucketed_ranges, [key, "_bucket"])
        .filter(f"{date_col} >= start_date AND {date_col} < end_date")
        .drop("_bucket")
    )


def merge_ranges(ranges: DataFrame, key: str) -> DataFrame:
    """Merge overlapping and adjacent date ranges into disjoint ranges per key.

    Ranges with the same start are aggregated first, so the window sees at most one row per key and day.
    """
    window = Window.partitionBy(key).orderBy("start_date")
    previous_max_end = F.max("end_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.filter("start_date < end_date")
        .groupBy(key, "start_date")
        .agg(F.max("end_date").alias("end_date"))
        .withColumn("_after_gap", F.col("start_date") > previous_max_end)
        .withColumn("_run", F.count_if("_after_gap").over(window))
        .groupBy(key, "_run")
        .agg(
            F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date")
        )
        .drop("_run")
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    bucket_days: int = 4,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its time, with no lookback limit.

    Both time columns are in microseconds. ``right`` must be unique by key and time, and share
    only the ``key`` column with ``left``. Unmatched left rows get nulls; a right row whose
    values are null still counts as a match. The left side is never sorted, and is not shuffled
    at all if the right side is small enough to broadcast.
    """
    window = Window.partitionBy("_key").orderBy(right_time)
    buckets = F.sequence(
        _day_bucket(f"{right_time} DIV {DAY_MICROS}", bucket_days),
        _day_bucket(f"_until DIV {DAY_MICROS}", bucket_days),
    )
    bucketed_right = (
        right.withColumnRenamed(key, "_key")
        .filter(f"{right_time} IS NOT NULL")
        .withColumn("_until", F.lead(right_time).over(window))
        .withColumn("_bucket", F.explode(buckets))
    )
    same_bucket = _day_bucket(f"{left_time} DIV {DAY_MICROS}", bucket_days) == F.col(
        "_bucket"
    )
    asof_condition = F.expr(
        f"{key} = _key AND {left_time} >= {right_time} AND (_until IS NULL OR {left_time} < _until)"
    )
    return left.join(bucketed_right, same_bucket & asof_condition, "left").drop(
        "_key", "_until", "_bucket"
    )
