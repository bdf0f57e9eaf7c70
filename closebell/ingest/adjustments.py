"""Adjust stored closes for dividends and splits without refetching price histories.

Few listings are affected at any time, so both jobs identify them first with a narrow scan and
sort only their histories.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.operators.lookup import lookup
from closebell.sources.bars import deduplicate, get_latest_deliveries
from closebell.sources.catalog import get_distinct_listings
from closebell.sources.schemas import BAR_KEY
from closebell.storage.scratch import materialise


def _previous_positive_close() -> Column:
    preceding_window = (
        Window.partitionBy("ticker_full")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.last(F.expr("IF(close > 0, close, NULL)"), ignorenulls=True).over(
        preceding_window
    )


def adjust_for_dividends(stored_bars: DataFrame, feed: DataFrame) -> DataFrame:
    """Return dividend-adjusted closes for listings that paid dividends after their latest stored bar.

    The feed's closes are already adjusted, so a dividend ``d`` after a close ``p`` scales all
    earlier closes by ``p / (p + d)``. ``factor`` is the product of a listing's ratios.
    """
    is_new_dividend = "dividends > 0 AND date > latest_stored"
    watermarks = stored_bars.groupBy("ticker_full").agg(
        F.max("date").alias("latest_stored")
    )
    dividend_listings = (
        lookup(feed, watermarks, "ticker_full")
        .filter(is_new_dividend)
        .select(watermarks.columns)
        .distinct()
    )
    factors = (
        get_latest_deliveries(
            lookup(feed, materialise(dividend_listings, "payers"), "ticker_full")
        )
        .withColumn("previous_close", _previous_positive_close())
        .filter(f"{is_new_dividend} AND previous_close IS NOT NULL")
        .groupBy("ticker_full")
        .agg(
            F.product(F.expr("previous_close / (previous_close + dividends)")).alias(
                "factor"
            )
        )
    )
    bars = deduplicate(
        lookup(stored_bars, materialise(factors, "factors"), "ticker_full")
    )
    return bars.selectExpr(
        *BAR_KEY, "close", "factor", "close * factor AS adjusted_close"
    )


def adjust_for_splits(stored_bars: DataFrame) -> DataFrame:
    """Return the closes of listings with unadjusted splits, each divided by all later unadjusted split ratios.

    A split is unadjusted if the price jump from the previous close is closer to the split ratio than
    to no change, on a log scale. Splits already reflected in the history are ignored.
    """
    split_listings = materialise(
        get_distinct_listings(stored_bars.filter("stock_splits > 0")), "splitters"
    )
    log_jump = "ln(previous_close / close)"
    adjusted_log_jump = "ln(try_divide(previous_close, close * stock_splits))"
    unadjusted_split = f"IF(stock_splits > 0 AND close > 0 AND abs({adjusted_log_jump}) < abs({log_jump}), stock_splits, NULL)"
    date_desc_window = Window.partitionBy("ticker_full").orderBy(F.desc("date"))
    later_bars_window = date_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = date_desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        deduplicate(lookup(stored_bars, split_listings, "ticker_full", "left_semi"))
        .withColumn("previous_close", _previous_positive_close())
        .withColumn("split", F.expr(unadjusted_split))
        .withColumns(
            {
                "divisor": F.coalesce(
                    F.product("split").over(later_bars_window), F.lit(1.0)
                ),
                "splits": F.count("split").over(full_window),
            }
        )
        .filter("splits > 0")
        .selectExpr(
            *BAR_KEY, "close", "divisor", "try_divide(close, divisor) AS adjusted_close"
        )
    )
