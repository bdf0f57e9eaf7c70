"""Lightweight profiling of bars before a sort, so that a job can choose the cheapest exact plan."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.functions.text import extract_ticker
from closebell.operators.sequences import HOT_KEY_ROWS, find_hot_keys


@dataclass(frozen=True)
class BarProfile:
    """Key skew and ticker consistency of a set of bars.

    Attributes:
        crowded: All hot keys (listings or tickers) with too many rows for one task; ``None`` if known to have none.
        is_well_filed: Whether every bar's ticker is known to match the root of its full symbol.
    """

    crowded: DataFrame | None
    is_well_filed: bool

    def tie_breakers(self, precedence: Sequence[str]) -> Sequence[str]:
        """Return the prefix of ``precedence`` needed to determine a bar's ticker, volume and close."""
        return (
            single_ticker_tie_breakers(precedence) if self.is_well_filed else precedence
        )


def single_ticker_tie_breakers(precedence: Sequence[str]) -> Sequence[str]:
    """Return ``precedence`` up to and including ``close``, which suffices when a bar's versions share one ticker."""
    return precedence[: precedence.index("close") + 1]


def is_misfiled() -> Column:
    """Return a predicate that is true when ``ticker`` differs from the root of ``ticker_full``."""
    return ~F.col("ticker").eqNullSafe(extract_ticker("ticker_full"))


def find_mismatched_tickers(bars_df: DataFrame) -> DataFrame:
    """Return the distinct stored and expected tickers of bars where the two differ. Normally empty."""
    ticker_pair = F.array("ticker", extract_ticker("ticker_full"))
    return (
        bars_df.filter(is_misfiled())
        .select(F.explode(ticker_pair).alias("ticker"))
        .distinct()
    )


def profile_bars(
    bars_df: DataFrame, key: str, crowded_above: int = HOT_KEY_ROWS
) -> BarProfile:
    """Profile bars by key in one job that reads only the two symbol columns and shuffles only the counts."""
    flagged_row = (
        find_hot_or_mismatched_keys(bars_df, key, crowded_above)
        .orderBy(F.desc("is_misfiled"))
        .first()
    )
    return (
        BarProfile(
            find_hot_keys(bars_df, key, crowded_above), not flagged_row.is_misfiled
        )
        if flagged_row
        else BarProfile(None, True)
    )


def profile_from_counts(
    counts_df: DataFrame, key: str, crowded_above: int = HOT_KEY_ROWS
) -> BarProfile:
    """Build a profile from precomputed row counts (the ``bars`` column) per ``ticker`` and ``ticker_full``."""
    key_stats_df = counts_df.groupBy(key).agg(
        F.sum("bars").alias("bars"), F.bool_or(is_misfiled()).alias("is_misfiled")
    )
    is_hot_key = F.col("bars") > crowded_above
    hot_key_count, mismatch_count = key_stats_df.agg(
        F.count_if(is_hot_key), F.count_if("is_misfiled")
    ).first()
    return BarProfile(
        key_stats_df.filter(is_hot_key).select(key) if hot_key_count else None,
        not mismatch_count,
    )


def find_hot_or_mismatched_keys(
    bars_df: DataFrame, key: str, crowded_above: int = HOT_KEY_ROWS
) -> DataFrame:
    """Return hot keys and keys with a ticker mismatch (``is_misfiled``). The result is evaluated lazily."""
    key_stats_df = bars_df.groupBy(key).agg(
        F.count("*").alias("bars"), F.bool_or(is_misfiled()).alias("is_misfiled")
    )
    return key_stats_df.filter(f"is_misfiled OR bars > {crowded_above}")
