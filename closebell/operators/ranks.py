"""Exact ranks and medians without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Buckets per unit of log magnitude: each bucket spans about 0.1% of its values' magnitude.
_BAND_RESOLUTION = 1024


def rank_values(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return one row per group, ``measure`` and distinct non-null ``value``, with its rank in the group.

    ``equal`` counts the group's rows with that value, ``below`` those with a lower value and ``total``
    those with any non-null value. Equal values are aggregated before the shuffle. Cumulative counts are
    computed within narrow log-scale buckets, so the group-wide window sees only one row per bucket.
    """
    group_cols = [*keys, "measure"]
    values = df.select(*keys, *(F.col(name).cast("double") for name in measures))
    value_counts = (
        values.unpivot(list(keys), list(measures), "measure", "value")
        .filter("value IS NOT NULL")
        .groupBy(*group_cols, "value")
        .agg(F.count("*").alias("equal"))
        .withColumn(
            "_band",
            F.expr(f"floor(signum(value) * log1p(abs(value)) * {_BAND_RESOLUTION})"),
        )
    )
    group_window = Window.partitionBy(*group_cols)
    bucket_counts = (
        value_counts.groupBy(*group_cols, "_band")
        .agg(F.sum("equal").alias("_rows"))
        .withColumn(
            "_before",
            F.sum("_rows").over(group_window.orderBy("_band")) - F.col("_rows"),
        )
        .withColumn("total", F.sum("_rows").over(group_window))
    )
    below_in_bucket = F.sum("equal").over(
        Window.partitionBy(*group_cols, "_band").orderBy("value")
    ) - F.col("equal")
    return value_counts.join(bucket_counts, [*group_cols, "_band"]).select(
        *group_cols,
        "value",
        "equal",
        (F.col("_before") + below_in_bucket).alias("below"),
        "total",
    )


def with_counts_below(df: DataFrame, count_cols: Mapping[str, str]) -> DataFrame:
    """For each ``name: measure`` in ``count_cols``, add a column ``name`` counting rows with a strictly lower measure.

    The measures must not be null. ``df`` is read more than once, so it should be materialised.
    """
    ranks = rank_values(df, [], list(count_cols.values()))
    for name, measure in count_cols.items():
        measure_ranks = ranks.filter(F.col("measure") == measure).selectExpr(
            "value AS _value", f"below AS {name}"
        )
        df = df.join(measure_ranks, F.expr(f"double({measure}) = _value")).drop(
            "_value"
        )
    return df


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return the exact ``median_<measure>`` of each group that has a non-null value. Keys must not be null."""

    def build_value_at_expr(measure: str, position: str) -> str:
        return f"max(IF(measure = '{measure}' AND {position} BETWEEN below AND below + equal - 1, value, NULL))"

    median_exprs = (
        F.expr(
            f"({build_value_at_expr(name, '(total - 1) DIV 2')} + {build_value_at_expr(name, 'total DIV 2')}) / 2 AS median_{name}"
        )
        for name in measures
    )
    return rank_values(df, keys, measures).groupBy(*keys).agg(*median_exprs)
