"""Run timestamp and market conventions shared by all jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

TRADING_DAYS_PER_YEAR = 252

# FX tickers whose close is an exchange rate in GBP, mapped to their source currency.
RATE_TICKERS = {"EURGBP=X": "EUR", "GBP=X": "USD"}


def years_before(day: date, years: int) -> date:
    """Subtract ``years`` from a date, mapping 29 February to the 28th in non-leap years."""
    try:
        return day.replace(year=day.year - years)
    except ValueError:
        return day.replace(year=day.year - years, day=28)


@dataclass(frozen=True)
class Settings:
    """Configuration for a job run.

    Attributes:
        run_time: The timestamp the job uses as the current time. Nothing else reads the system
            clock, so runs are reproducible.
        zone: The time zone used for local times and dates in reports.
        lookback_years: Years of history to fetch on a listing's initial load.
        restated_when: The SQL condition on a fetched bar that makes its listing's stored history
            stale. Add ``OR stock_splits > 0`` to reload after splits as well.
        catalog_layout: The column layout of the catalog files, ``current`` or ``legacy``.
        base_currency: The currency that prices are converted to.
        rate_tickers: The tickers that quote base currency per unit of another currency.
        risk_free_ticker: The fund whose returns are a proxy for the risk-free rate.
        stale_after_days: Days after its latest bar before a listing is considered stale.
    """

    run_time: datetime = field(default_factory=lambda: datetime.now(UTC))
    zone: str = "Europe/Paris"
    lookback_years: int = 10
    restated_when: str = "dividends > 0"
    catalog_layout: str = "current"
    base_currency: str = "GBP"
    rate_tickers: Mapping[str, str] = field(default_factory=RATE_TICKERS.copy)
    risk_free_ticker: str = "ERNS"
    stale_after_days: int = 14

    def __post_init__(self) -> None:
        if self.run_time.tzinfo is None:
            raise ValueError("run_time needs a time zone")

    @property
    def today(self) -> date:
        """The run date in the reporting time zone."""
        return self.run_time.astimezone(ZoneInfo(self.zone)).date()

    @property
    def lookback_start(self) -> date:
        """The start date of a full load."""
        return years_before(self.today, self.lookback_years) + timedelta(days=1)

    @property
    def year_start(self) -> date:
        """The start date of the trailing twelve months."""
        return years_before(self.today, 1) + timedelta(days=1)

    @property
    def current_since(self) -> date:
        """The staleness cutoff: a listing is current if its latest bar is on or after this date."""
        return self.today - timedelta(days=self.stale_after_days)


# Named queries default to a fixed run time so that results are reproducible for the same input.
PINNED_SETTINGS = Settings(run_time=datetime(2025, 4, 11, 21, tzinfo=UTC))
