"""Fund type benchmarks. The key is skewed (one type can hold a third of all rows), so types are only aggregated."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions.numeric import RETURN_UNIT, correlation, to_return_units
from closebell.settings import TRADING_DAYS_PER_YEAR
from closebell.storage.scratch import materialise


def fund_type_index(daily_df: DataFrame) -> DataFrame:
    """Build an equal-weighted, base-100 index per fund type. A listing is included on days when it has a return."""
    type_returns_df = (
        daily_df.filter("ret IS NOT NULL AND fund_type IS NOT NULL")
        .groupBy("fund_type", "day")
        .agg(F.count("*").alias("members"), F.avg("ret").alias("ret"))
    )
    growth = F.product(F.col("ret") + 1).over(
        Window.partitionBy("fund_type").orderBy("day")
    )
    return type_returns_df.withColumn("index_level", 100 * growth)


def daily_type_totals(returns_df: DataFrame) -> DataFrame:
    """Compute the ``members`` count and the exact ``total`` of return units per fund type and day.

    The totals are materialised so that Spark broadcasts them if, and only if, they are small.
    """
    grouped = returns_df.filter("fund_type IS NOT NULL").groupBy("fund_type", "day")
    return materialise(
        grouped.agg(
            F.count("*").alias("members"), F.sum(to_return_units("ret")).alias("total")
        ),
        "totals",
    )


def fund_type_beta(daily_df: DataFrame, min_days: int = 60) -> DataFrame:
    """Compute each listing's beta, correlation and tracking error against the mean return of its fund type peers.

    The leave-one-out mean is derived from the type's total minus the listing's own return, avoiding a self-join.
    """
    valid_df = daily_df.filter("ret IS NOT NULL AND fund_type IS NOT NULL")
    returns_df = materialise(
        valid_df.select("ticker_full", "fund_type", "day", "ret"), "returns"
    )
    peer_total = (F.col("total") - to_return_units("ret")).cast("double")
    return (
        returns_df.join(
            daily_type_totals(returns_df).filter("members > 1"), ["fund_type", "day"]
        )
        .withColumn("peer", peer_total / (F.col("members") - 1) * RETURN_UNIT)
        .groupBy("ticker_full", "fund_type")
        .agg(
            F.count("*").alias("days"),
            F.expr(
                "IF(min(peer) < max(peer), try_divide(covar_pop(ret, peer), var_pop(peer)), NULL) AS beta"
            ),
            correlation("ret", "peer").alias("correlation"),
            F.expr(
                f"sqrt({TRADING_DAYS_PER_YEAR}) * stddev_pop(ret - peer) AS tracking_error"
            ),
        )
        .filter(F.col("days") >= min_days)
    )


def fund_type_correlations(index_df: DataFrame, min_days: int = 20) -> DataFrame:
    """Compute the annualised covariance and the correlation of index returns per year and pair of fund types.

    The self-join input has one row per type and day, so its size is independent of the number of listings.
    """
    returns_df = materialise(index_df.select("day", "fund_type", "ret"), "index")
    return (
        returns_df.toDF("day", "type_a", "ret_a")
        .join(returns_df.toDF("day", "type_b", "ret_b"), "day")
        .filter("type_a < type_b")
        .groupBy(F.year("day").alias("year"), "type_a", "type_b")
        .agg(
            F.count("*").alias("days"),
            F.expr(f"{TRADING_DAYS_PER_YEAR} * covar_samp(ret_a, ret_b) AS covariance"),
            correlation("ret_a", "ret_b").alias("correlation"),
        )
        .filter(F.col("days") >= min_days)
    )


def return_quantiles(daily_df: DataFrame, accuracy: int = 5_000) -> DataFrame:
    """Compute approximate quantiles of daily returns per fund type and year, using mergeable sketches.

    The rank error is at most the number of returns divided by ``accuracy``.
    """
    quantiles = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
    estimates = F.percentile_approx("ret", list(quantiles.values()), accuracy)
    return (
        daily_df.filter("ret IS NOT NULL AND fund_type IS NOT NULL")
        .groupBy("fund_type", F.year("day").alias("year"))
        .agg(
            F.count("*").alias("returns"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )
