"""Rolling volatilities of raw close prices, for every ticker and bar.

Unlike the snapshot's volatility, these use each bar's native currency, include exchange rates and
untraded bars, and are expressed as fractions. Listings that share a ticker are interleaved, so a ticker
with many listings forms one very long series, which is split into overlapping blocks computed in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.operators.key_filters import apply_bloom_filter
from closebell.operators.sequences import split_into_blocks
from closebell.operators.series import (
    log_ratios,
    map_series,
    sliding_variances,
    is_run_start,
)
from closebell.operators.union import union_all
from closebell.sources.bars import PRECEDENCE, precedence_order, clean_bars, deduplicate
from closebell.sources.census import BarProfile, profile_bars
from closebell.sources.schemas import TIMESTAMP, DOUBLE, STRING, columns
from closebell.storage.scratch import materialise


class VolatilitySpec(NamedTuple):
    """Sample standard deviation of the last ``window_rows`` log returns at lag ``lag_rows``, scaled by sqrt(window)."""

    name: str
    lag_rows: int
    window_rows: int


# The six standard volatility measures.
STANDARD_SPECS = (
    VolatilitySpec("vol_daily_over_1w", 1, 5),
    VolatilitySpec("vol_daily_over_2w", 1, 10),
    VolatilitySpec("vol_daily_over_1m", 1, 21),
    VolatilitySpec("vol_weekly_over_1m", 5, 21),
    VolatilitySpec("vol_weekly_over_3m", 5, 63),
    VolatilitySpec("vol_monthly_over_1y", 21, 252),
)

# Each spec adds columns to the query plan, so long lists are processed in batches of this size.
_SPECS_PER_PASS = 25

CLOSE_SCHEMA = columns(ticker=STRING, ticker_full=STRING, date=TIMESTAMP, close=DOUBLE)
ORDER_COLUMNS = ["date", "ticker_full"]
_BLOCK_KEY = ["ticker", "block"]


def read_specs(specs_df: DataFrame) -> list[VolatilitySpec]:
    """Read specs from a user-maintained table, skipping those with a lag below 1 or a window below 2."""
    valid_specs = specs_df.filter("lag_rows >= 1 AND window_rows >= 2").select(
        "spec_name", "lag_rows", "window_rows"
    )
    return [VolatilitySpec(*row) for row in valid_specs.collect()]


def rolling_volatility(
    bars: DataFrame,
    specs: Sequence[VolatilitySpec] = STANDARD_SPECS,
    precedence: Sequence[str] = PRECEDENCE,
) -> DataFrame:
    """Compute one volatility column per spec, for each bar with a close and enough history for all specs."""
    return TickerSeries(bars, profile_bars(bars, "ticker"), precedence).volatility(
        specs
    )


def volatility_by_spec(bars: DataFrame, specs: Sequence[VolatilitySpec]) -> DataFrame:
    """Compute volatilities in long format: one row per spec and bar with a close and enough history for that spec.

    Any number of specs is supported. All batches reuse the same shuffle of the bars.
    """
    series = TickerSeries(bars, profile_bars(bars, "ticker"))
    blocks = series.blocks(max_lookback_rows(specs))
    sorted_specs = sorted(specs, key=lambda spec: spec.lag_rows)

    def compute_batch(batch: Sequence[VolatilitySpec]) -> DataFrame:
        map_args = (
            arg
            for index, spec in enumerate(batch)
            for arg in (F.lit(spec.name), F.col(f"spec_{index}"))
        )
        exploded = F.explode(F.create_map(*map_args).cast("map<string, double>")).alias(
            "spec_name", "volatility"
        )
        return _compute_block_volatilities(blocks, series.tie_breakers, batch).select(
            "ticker", "ticker_full", "date", exploded
        )

    batches = [
        sorted_specs[start : start + _SPECS_PER_PASS]
        for start in range(0, len(specs) or 1, _SPECS_PER_PASS)
    ]
    volatilities = union_all(*map(compute_batch, batches)).filter(
        "volatility IS NOT NULL"
    )
    return volatilities.select(
        "spec_name", "ticker", "ticker_full", "date", "volatility"
    )


def max_lookback_rows(specs: Sequence[VolatilitySpec]) -> int:
    """Return the maximum number of preceding bars that can affect a bar's volatilities."""
    return max((spec.lag_rows + spec.window_rows - 1 for spec in specs), default=0)


class TickerSeries:
    """Close price series per ticker, built from the bars and their per-ticker profile.

    Except for hot tickers, deduplication reuses the shuffle and sort that the windows already need. This requires
    all versions of a bar to have the same ticker, so a table with mismatched tickers is deduplicated up front.

    Attributes:
        tie_breakers: The columns used to resolve any remaining duplicate bars.
    """

    def __init__(
        self,
        bars: DataFrame,
        profile: BarProfile,
        precedence: Sequence[str] = PRECEDENCE,
    ) -> None:
        self.tie_breakers = profile.tie_breakers(precedence)
        if not profile.is_well_filed:
            bars = materialise(
                deduplicate(bars, precedence).select(CLOSE_SCHEMA.names), "closes"
            )
            self.tie_breakers = ["close"]
        bar_versions = clean_bars(bars).select(
            *dict.fromkeys([*CLOSE_SCHEMA.names, *self.tie_breakers])
        )

        self._ordinary, self._crowded = bar_versions, []
        if profile.crowded is not None:
            self._ordinary = apply_bloom_filter(
                bar_versions, profile.crowded, "ticker", rejects=True
            )
            hot_bars = deduplicate(
                apply_bloom_filter(bar_versions, profile.crowded, "ticker"),
                self.tie_breakers,
            )
            self._crowded = [materialise(hot_bars, "crowded")]

    def blocks(self, overlap_rows: int) -> DataFrame:
        """Split hot tickers into blocks that overlap by ``overlap_rows``. Every other ticker is a single block."""
        hot_blocks = (
            split_into_blocks(hot_bars, "ticker", ORDER_COLUMNS, overlap_rows)
            for hot_bars in self._crowded
        )
        return union_all(
            self._ordinary.withColumns({"block": F.lit(0), "is_own": F.lit(True)}),
            *hot_blocks,
        )

    def volatility(self, specs: Sequence[VolatilitySpec]) -> DataFrame:
        """Compute one volatility column per spec; see ``rolling_volatility``."""
        max_window = max(spec.window_rows for spec in specs)
        volatilities = _compute_block_volatilities(
            self.blocks(max_lookback_rows(specs)), self.tie_breakers, specs, max_window
        )
        spec_cols = (
            F.col(f"spec_{index}").alias(spec.name) for index, spec in enumerate(specs)
        )
        return volatilities.select("ticker", "close", "date", *spec_cols)

    def tails(self, num_rows: int) -> DataFrame:
        """Return the latest ``num_rows`` deduplicated closes for each ticker."""
        ticker_window = Window.partitionBy("ticker")
        newest_first = [F.desc(name) for name in ORDER_COLUMNS]
        dedup_window = ticker_window.orderBy(
            *newest_first, *precedence_order(self.tie_breakers)
        )
        return (
            union_all(self._ordinary, *self._crowded)
            .withColumn(
                "place", F.dense_rank().over(ticker_window.orderBy(*newest_first))
            )
            .filter(f"place <= {num_rows}")
            .withColumn("last_place", F.lag("place").over(dedup_window))
            .filter("last_place IS DISTINCT FROM place")
            .select(CLOSE_SCHEMA.names)
        )


def _compute_block_volatilities(
    blocks: DataFrame,
    tie_breakers: Sequence[str],
    specs: Sequence[VolatilitySpec],
    min_row_number: int = 1,
) -> DataFrame:
    """Compute ``spec_0``, ``spec_1``, etc. for bars with a close. Values are null until the window is full.

    Bars whose 1-based row number within the ticker is below ``min_row_number`` are dropped.
    """
    window_params = {
        f"spec_{index}": (spec.lag_rows, spec.window_rows)
        for index, spec in enumerate(specs)
    }

    def compute_volatilities(bar_versions: pa.Table) -> pa.Table:
        bars = bar_versions.filter(
            is_run_start(bar_versions, [*_BLOCK_KEY, *ORDER_COLUMNS])
        )
        closes = bars["close"].to_numpy()
        indices = np.arange(len(bars))
        row_numbers = (
            indices
            + 1
            - np.maximum.accumulate(indices * is_run_start(bars, _BLOCK_KEY))
        )
        output_mask = (
            bars["is_own"].to_numpy()
            & ~np.isnan(closes)
            & (row_numbers >= min_row_number)
        )
        returns_by_lag = {
            lag: np.where(
                row_numbers > lag, log_ratios(closes, np.roll(closes, lag), 0.0), 0.0
            )
            for lag in {lag for lag, _ in window_params.values()}
        }
        result = bars.filter(output_mask)
        for name, (lag, window) in window_params.items():
            volatilities = window * np.sqrt(
                sliding_variances(returns_by_lag[lag], window)[output_mask]
                / (window - 1)
            )
            result = result.append_column(
                name, pa.array(volatilities, mask=row_numbers[output_mask] < window)
            )
        return result

    order = [*ORDER_COLUMNS, *precedence_order(tie_breakers)]
    schema = columns(*CLOSE_SCHEMA, **dict.fromkeys(window_params, DOUBLE))
    return map_series(
        blocks,
        _BLOCK_KEY,
        order,
        [*ORDER_COLUMNS, "close", "is_own"],
        compute_volatilities,
        schema,
    )
