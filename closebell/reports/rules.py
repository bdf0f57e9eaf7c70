"""Calculation rules for the report's columns."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import StructType

from closebell.sources.schemas import LONG, DATE, DOUBLE, STRING, TIMESTAMP_NTZ, columns

# Lookback per horizon in traded bars, matching the established report: its "2y" duplicates the
# one-year return and its "3y" spans two years.
RETURN_OFFSETS = {
    "1d": 1,
    "1w": 5,
    "2w": 10,
    "1mo": 21,
    "3mo": 63,
    "6mo": 126,
    "1y": 252,
    "2y": 252,
    "3y": 504,
    "5y": 1260,
}

# Brand words stripped from fund names, in this order.
BRAND_WORDS = ("iShares ", "MSCI ", "SPDR® ")


@dataclass(frozen=True)
class ReportRules:
    """Report calculation options. The defaults reproduce the established report, including its known flaws.

    Attributes:
        return_offsets: The lookback in traded bars for each horizon ``h`` of the returns ``r_h``.
        scored_horizons: The horizons that also get a price move z-score ``z_h``.
        score_days: The window, in calendar days, over which z-scores measure the dispersion of price moves.
        average_days: The moving average windows ``n`` for ``px_n_dma``, in calendar days.
        price_before_history: The fill value for prices before a listing's first bar. With 0, the
            first moves equal the full price and inflate the dispersion used in the z-scores.
        fund_key: The column that identifies a fund. With ``ticker``, listings that share a ticker
            are interleaved in the volatility calculation and produce a single snapshot row.
        converted_only: Whether to drop bars with no exchange rate.
        brand_words: The words to strip from descriptions.
    """

    return_offsets: Mapping[str, int] = field(default_factory=RETURN_OFFSETS.copy)
    scored_horizons: tuple[str, ...] = ("1d", "1w", "2w", "1mo")
    score_days: int = 21
    average_days: tuple[int, ...] = (21, 63, 252)
    price_before_history: float | None = 0.0
    fund_key: str = "ticker"
    converted_only: bool = False
    brand_words: tuple[str, ...] = BRAND_WORDS

    @property
    def return_columns(self) -> list[str]:
        """Column names of the returns."""
        return [f"r_{horizon}" for horizon in self.return_offsets]

    @property
    def score_columns(self) -> list[str]:
        """Column names of the price move z-scores."""
        return [f"z_{horizon}" for horizon in self.scored_horizons]

    @property
    def average_columns(self) -> list[str]:
        """Column names of the distances from the moving averages."""
        return [f"px_{days}_dma" for days in self.average_days]

    @property
    def metric_columns(self) -> list[str]:
        """Column names of all per-bar metrics."""
        return self.return_columns + self.score_columns + self.average_columns

    @property
    def snapshot_schema(self) -> StructType:
        """Schema of the snapshot."""
        base_fields = columns(
            ticker=STRING,
            ticker_full=STRING,
            date=DATE,
            dt=TIMESTAMP_NTZ,
            rown=LONG,
            description=STRING,
            fund_type=STRING,
        )
        return columns(
            *base_fields,
            **dict.fromkeys([*self.metric_columns, "vol_1d", "vol_1y"], DOUBLE),
        )


ESTABLISHED_RULES = ReportRules()

CORRECTED_RULES = ReportRules(
    return_offsets=RETURN_OFFSETS | {"2y": 504, "3y": 756},
    price_before_history=None,
    fund_key="ticker_full",
    converted_only=True,
)
