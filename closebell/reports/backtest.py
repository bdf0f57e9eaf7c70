"""Backtests of report metrics as fund selection signals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.operators.lookup import lookup
from closebell.operators.ranks import rank_values
from closebell.storage.scratch import keeps_only_result, materialise

SIGNALS = ("r_1mo", "r_1y", "px_252_dma", "vol_1y")
_NUM_PORTFOLIOS = 5


@keeps_only_result
def quintile_portfolios(
    month_ends: DataFrame, monthly_growth: DataFrame, signals: Sequence[str] = SIGNALS
) -> DataFrame:
    """Build five equal-weighted portfolios per signal at each month end and compute next month's growth.

    Quintile 1 has the lowest values, and ties share a quintile. Funds with no return in the next month
    get a growth factor of 1 to avoid survivorship bias. ``entrants`` counts the funds that were not in
    the same portfolio a month earlier. Ranking never sorts a whole month in a single task.
    """
    keys = ["as_of", "ticker", "ticker_full"]
    forward_growth_df = monthly_growth.selectExpr(
        "ticker_full", "date_sub(month_start, 1) AS as_of", "growth"
    )
    funds_df = month_ends.select(*keys, *signals).join(
        forward_growth_df, ["ticker_full", "as_of"], "left"
    )
    funds_df = materialise(funds_df.fillna({"growth": 1.0}), "funds")
    signal_values_df = funds_df.unpivot(
        [*keys, "growth"], list(signals), "measure", "value"
    )
    constituents_df = lookup(
        signal_values_df,
        rank_values(funds_df, ["as_of"], signals),
        ["as_of", "measure", "value"],
    ).selectExpr(
        "measure AS signal",
        "as_of",
        "ticker",
        "growth",
        f"int(1 + {_NUM_PORTFOLIOS} * below DIV total) AS quintile",
    )
    next_portfolio_key = F.struct(F.last_day(F.add_months("as_of", 1)), "quintile")
    fund_window = Window.partitionBy("signal", "ticker").orderBy("as_of")
    is_retained = (
        F.lag(next_portfolio_key)
        .over(fund_window)
        .eqNullSafe(F.struct("as_of", "quintile"))
    )
    portfolios_df = (
        constituents_df.withColumn("is_entrant", ~is_retained)
        .groupBy("signal", "as_of", "quintile")
        .agg(
            F.count("*").alias("funds"),
            F.count_if("is_entrant").alias("entrants"),
            F.avg("growth").alias("growth"),
        )
    )
    cumulative_growth = F.product("growth").over(
        Window.partitionBy("signal", "quintile").orderBy("as_of")
    )
    return portfolios_df.withColumn("index_level", 100 * cumulative_growth)
