"""Drawdown, value at risk and EWMA volatility per listing.

Rolling order statistics and recursive averages have no efficient window function, so they run in
numpy, grouped by listing. Each listing has one row per day here, which bounds the group size.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from closebell.reports.prices import listing_window
from closebell.settings import TRADING_DAYS_PER_YEAR


def max_drawdown(daily_df: DataFrame) -> DataFrame:
    """Compute each listing's maximum drawdown, its peak, trough and recovery dates, and the current drawdown."""
    running_window = listing_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = listing_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # The minimum struct is the largest drawdown, with ties broken by the earliest day.
    worst_drawdown = F.min(
        F.expr("struct(-drawdown AS gain, day, peak, peak_day)")
    ).over(full_window)
    return (
        daily_df.withColumn("peak", F.max("price").over(running_window))
        .withColumn("drawdown", F.expr("1 - try_divide(price, peak)"))
        .withColumn(
            "peak_day", F.expr("max(IF(price = peak, day, NULL))").over(running_window)
        )
        .withColumn("worst", worst_drawdown)
        .groupBy("ticker_full")
        .agg(
            F.max("drawdown").alias("max_drawdown"),
            F.expr("min(IF(worst.gain < 0, worst.peak_day, NULL)) AS peak_day"),
            F.expr("min(IF(worst.gain < 0, worst.day, NULL)) AS trough_day"),
            F.expr(
                "min(IF(worst.gain < 0 AND day > worst.day AND price >= worst.peak, day, NULL)) AS recovery_day"
            ),
            F.max_by("drawdown", "day").alias("current_drawdown"),
        )
    )


def value_at_risk(daily_df: DataFrame, window_size: int = 250) -> DataFrame:
    """Compute one-day 95% historical value at risk and expected shortfall from the returns preceding each day."""
    tail_size = math.ceil(window_size / 20)

    def compute_tail_losses(listing_table: pa.Table) -> pa.Table:
        listing_table = listing_table.sort_by("day")
        windows = sliding_window_view(listing_table["ret"].to_numpy()[:-1], window_size)
        tail_returns = np.partition(windows, tail_size - 1, axis=1)[:, :tail_size]
        threshold = tail_returns[:, -1]
        mean_excess = (tail_returns - threshold[:, None]).mean(axis=1)
        losses = listing_table.slice(window_size).append_column(
            "var_95", pa.array(0.0 - threshold)
        )
        return losses.append_column(
            "shortfall_95", pa.array(0.0 - threshold - mean_excess)
        )

    full_window = listing_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    eligible_df = daily_df.withColumn(
        "returns", F.count("ret").over(full_window)
    ).where(F.col("returns") > window_size)
    schema = (
        "ticker_full STRING, day DATE, ret DOUBLE, var_95 DOUBLE, shortfall_95 DOUBLE"
    )
    risk_df = _group_returns_by_listing(eligible_df).applyInArrow(
        compute_tail_losses, schema
    )
    return risk_df.withColumn("is_breach", F.expr("ret < -var_95"))


def ewma_volatility(daily_df: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute annualised EWMA volatility and ``surprise``, the return divided by the prior day's standard deviation."""

    def compute_ewma_variance(listing_table: pa.Table) -> pa.Table:
        listing_table = listing_table.sort_by("day")
        variance = (
            pd.Series(listing_table["ret"].to_numpy() ** 2)
            .ewm(alpha=1 - decay, adjust=False)
            .mean()
            .to_numpy()
        )
        prev_variance = np.concatenate([[0.0], variance[:-1]])
        return listing_table.append_column(
            "variance", pa.array(variance)
        ).append_column("previous", pa.array(prev_variance))

    schema = (
        "ticker_full STRING, day DATE, ret DOUBLE, variance DOUBLE, previous DOUBLE"
    )
    return (
        _group_returns_by_listing(daily_df)
        .applyInArrow(compute_ewma_variance, schema)
        .selectExpr(
            "ticker_full",
            "day",
            f"100 * sqrt({TRADING_DAYS_PER_YEAR} * variance) AS volatility",
            "try_divide(ret, sqrt(previous)) AS surprise",
        )
    )


def _group_returns_by_listing(daily_df: DataFrame) -> GroupedData:
    return (
        daily_df.where("ret IS NOT NULL")
        .select("ticker_full", "day", "ret")
        .groupBy("ticker_full")
    )
