"""Sharpe-style ratios: excess return over the risk-free fund, divided by annualised volatility."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions.numeric import log_return, round_two_decimals
from closebell.operators.intervals import asof_join
from closebell.operators.selection import first_per_key
from closebell.operators.trailing import with_trailing_variances
from closebell.reports.performance import with_metrics
from closebell.reports.prices import listing_window
from closebell.reports.rules import ESTABLISHED_RULES, ReportRules
from closebell.settings import TRADING_DAYS_PER_YEAR
from closebell.storage.scratch import materialise

_MIN_RETURNS = 20


def risk_adjusted_snapshot(
    snapshot: DataFrame, risk_free_ticker: str, rules: ReportRules = ESTABLISHED_RULES
) -> DataFrame:
    """Add a Sharpe-style ratio ``r_h_s`` per horizon and sort the snapshot newest first.

    The result is empty if the risk-free fund is missing. The ratios use the snapshot's values rounded
    to two decimals, and every horizon is divided by the annualised volatility. The risk-free returns
    are read with a scalar subquery to avoid a join.
    """
    risk_free_returns = F.when(
        F.col("ticker") == risk_free_ticker,
        F.struct("ticker_full", *rules.return_columns),
    )
    ratios = {
        f"{name}_s": round_two_decimals(
            f"try_divide({name} - risk_free.{name}, vol_1y)"
        )
        for name in rules.return_columns
    }
    return (
        snapshot.withColumn(
            "risk_free", snapshot.agg(F.min(risk_free_returns)).scalar()
        )
        .filter("risk_free IS NOT NULL")
        .withColumns(ratios)
        .drop("risk_free")
        .orderBy(F.desc("dt"), "ticker_full")
    )


def _benchmark_returns(
    prices: DataFrame, ticker: str, horizons: Sequence[str]
) -> DataFrame:
    """Compute one ticker's returns per timestamp, breaking ties between listings by lowest ``ticker_full``.

    The result is materialised so that Spark broadcasts it if and only if it is small.
    """
    benchmark = first_per_key(
        with_metrics(prices).filter(F.col("ticker") == ticker),
        ["clock"],
        ["ticker_full"],
    )
    return_exprs = (f"r_{horizon} AS benchmark_{horizon}" for horizon in horizons)
    return materialise(
        benchmark.selectExpr(
            "ticker AS benchmark", "clock AS benchmark_clock", *return_exprs
        ),
        "benchmark",
    )


def risk_adjusted_history(
    prices: DataFrame,
    risk_free_prices: DataFrame,
    risk_free_ticker: str,
    horizons: Sequence[str] = ("1mo", "1y"),
) -> DataFrame:
    """Compute the ratios for every bar from the point-in-time risk-free return and volatility.

    ``risk_free_prices`` is either ``prices`` or a subset containing the risk-free ticker's listings.
    """
    returns = (
        with_metrics(prices)
        .withColumn("previous", F.lag("price").over(listing_window()))
        .withColumns(
            {
                "log_return": log_return("price", "previous"),
                "benchmark": F.lit(risk_free_ticker),
            }
        )
    )
    with_variance = with_trailing_variances(
        returns, listing_window(), {"year": ("log_return", TRADING_DAYS_PER_YEAR)}
    )
    risk_free_returns = _benchmark_returns(risk_free_prices, risk_free_ticker, horizons)
    return (
        asof_join(
            with_variance, risk_free_returns, "benchmark", "clock", "benchmark_clock"
        )
        .selectExpr(
            "ticker_full",
            "date AS dt",
            *(
                f"r_{horizon} - benchmark_{horizon} AS excess_{horizon}"
                for horizon in horizons
            ),
            f"IF(year.n >= {_MIN_RETURNS}, 100 * sqrt({TRADING_DAYS_PER_YEAR} * year.variance), NULL) AS vol_1y",
        )
        .selectExpr(
            "*",
            *(
                f"try_divide(excess_{horizon}, vol_1y) AS r_{horizon}_s"
                for horizon in horizons
            ),
        )
    )
