"""The base-currency price series used by all reports.

A *price series* has one row per traded bar of a catalogued fund. Besides ``PRICE_COLUMNS`` it has:

``clock``, ``day``
    The bar's local wall-clock time as an integer, and its calendar day.
``instant``
    The bar's timestamp in epoch microseconds.
``rate``, ``rate_instant``
    The close and timestamp of the matched exchange rate. ``rate_instant`` is null if none matched.

The series is partitioned by listing and sorted by ``clock``, so windows over ``listing_window()``
need no further shuffle or sort. The listing is a safe partition key: after deduplication, its row
count is bounded by the calendar. Tickers, currencies and fund types have no such bound.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from closebell.functions.dates import (
    local_micros_to_date,
    to_local_micros,
    local_micros_to_timestamp_ntz,
)
from closebell.operators.intervals import asof_join
from closebell.operators.key_filters import apply_bloom_filter
from closebell.operators.selection import first_per_key
from closebell.operators.sequences import HOT_KEY_ROWS
from closebell.operators.union import union_all
from closebell.session import run_concurrently
from closebell.settings import Settings
from closebell.sources.bars import PRECEDENCE, precedence_order, clean_bars, deduplicate
from closebell.sources.catalog import get_listing_details
from closebell.sources.census import (
    find_hot_or_mismatched_keys,
    profile_bars,
    single_ticker_tie_breakers,
)
from closebell.sources.inputs import Inputs
from closebell.sources.schemas import LONG, DOUBLE, STRING, TIMESTAMP_NTZ, columns

PRICE_SCHEMA = columns(
    ticker=STRING,
    ticker_full=STRING,
    date=TIMESTAMP_NTZ,
    close=DOUBLE,
    price=DOUBLE,
    volume=LONG,
    currency=STRING,
    currency_converted=STRING,
    description=STRING,
    fund_type=STRING,
)
PRICE_COLUMNS = PRICE_SCHEMA.names

# Broadcast up to this many exchange rate bars (tens of megabytes). Larger inputs use a shuffle join.
BROADCAST_RATE_ROWS = 500_000


def listing_window() -> WindowSpec:
    """Return a window partitioned by listing and ordered by local time."""
    return Window.partitionBy("ticker_full").orderBy("clock")


def rate_currency(settings: Settings) -> Column:
    """Return the currency quoted by a bar's ``ticker``, or null if the bar is not an exchange rate."""
    currency_by_ticker = F.create_map(
        *(F.lit(item) for pair in settings.rate_tickers.items() for item in pair)
    )
    return F.try_element_at(currency_by_ticker.cast("map<string, string>"), "ticker")


class CurrencyConverter:
    """Converts bars, which may contain duplicates, to a price series using a table's exchange rates.

    Rates are selected with a pushed-down filter and broadcast if their row count is small enough.
    ``convert`` profiles only the bars passed to it, to determine:

    - which listings are hot keys that must be deduplicated before sorting,
      while all other bars are shuffled only once;
    - whether any listing has bars with a mismatched ticker. If none does, versions with equal volume
      and close produce the same row, so the remaining tie-breaker columns are not read.

    A ``lazy`` converter runs no counts up front. It returns the same rows using a plan that handles any input.
    With ``count_rates`` it still counts the rates, to avoid shuffling the bars for the rate join and back again.
    """

    def __init__(
        self,
        bars: DataFrame,
        settings: Settings,
        precedence: Sequence[str] = PRECEDENCE,
        *,
        lazy: bool = False,
        count_rates: bool = False,
        crowded_above: int = HOT_KEY_ROWS,
        broadcast_rows: int = BROADCAST_RATE_ROWS,
    ) -> None:
        self._table = bars
        self._settings = settings
        self._precedence = precedence
        self._lazy = lazy
        self._crowded_above = crowded_above
        self._broadcast_rows = broadcast_rows
        self._counts_rates = count_rates or not lazy
        self._is_rate = F.col("ticker").isin(*settings.rate_tickers)

    @property
    def rates(self) -> DataFrame:
        """The exchange ``rate`` for each ``currency``, effective from ``rate_instant``."""
        return self._found_rates[0]

    @property
    def has_few_rates(self) -> bool:
        """Whether the rates were counted and are within the broadcast threshold."""
        return self._found_rates[1]

    def joinable_rates(self) -> DataFrame:
        """Return ``rates``, with a broadcast hint if they are known to be within the threshold."""
        rates_df, can_broadcast = self._found_rates
        return F.broadcast(rates_df) if can_broadcast else rates_df

    def convert(self, bars: DataFrame, catalog: DataFrame) -> DataFrame:
        """Build the price series for the table's bars, or any subset that keeps all versions of a bar together.

        If a bar has no usable rate, its price falls back to its close. The provider already adjusts
        closes for dividends, so none are added.
        """
        traded_df, rates_df = run_concurrently(
            bars.sparkSession, lambda: self._traded(bars), self.joinable_rates
        )
        # The catalog grows with the listings, so it is not broadcast. A hash join preserves the bars' sort order.
        enriched_df = traded_df.join(
            get_listing_details(catalog).hint("shuffle_hash"), "ticker_full"
        )
        return asof_join(
            enriched_df, rates_df, "currency", "instant", "rate_instant"
        ).withColumns(
            {
                "date": local_micros_to_timestamp_ntz("clock"),
                "day": local_micros_to_date("clock"),
                "price": F.expr("close * coalesce(rate, 1)"),
                "currency_converted": F.lit(self._settings.base_currency),
            }
        )

    @cached_property
    def _found_rates(self) -> tuple[DataFrame, bool]:
        has_rate_symbol = reduce(
            or_,
            map(F.col("ticker_full").startswith, self._settings.rate_tickers),
            F.lit(False),
        )
        can_broadcast, has_mismatched_rates = False, True
        if self._counts_rates:
            agg_exprs = (
                F.count("*") <= self._broadcast_rows,
                F.count_if(~has_rate_symbol) > 0,
            )
            can_broadcast, has_mismatched_rates = (
                self._table.filter(self._is_rate | has_rate_symbol)
                .agg(*agg_exprs)
                .first()
            )
        candidates_df = self._table.filter(has_rate_symbol)
        if has_mismatched_rates:
            # A rate stored under a fund's symbol must be deduplicated against that fund's own version of the bar.
            other_symbols_df = self._table.filter(~has_rate_symbol)
            candidates_df = union_all(
                candidates_df,
                apply_bloom_filter(
                    other_symbols_df,
                    other_symbols_df.filter(self._is_rate),
                    "ticker_full",
                ),
            )
        quotes_df = (
            deduplicate(candidates_df, self._precedence)
            .filter(self._is_rate)
            .withColumn("currency", rate_currency(self._settings))
            .selectExpr(
                "currency",
                "unix_micros(date) AS rate_instant",
                "close AS rate",
                "ticker_full",
            )
        )
        return (
            first_per_key(
                quotes_df, ["currency", "rate_instant"], ["ticker_full"]
            ).drop("ticker_full"),
            can_broadcast,
        )

    def _traded(self, bars: DataFrame) -> DataFrame:
        """Return deduplicated traded fund bars in ``listing_window()`` order, using a single sort.

        If two of a listing's bars share a local time when daylight saving time ends, the later one is kept.
        """
        bars, tie_breakers = (
            self._thinned_lazily(bars) if self._lazy else self._thinned(bars)
        )
        time_cols = {
            "instant": F.unix_micros("date"),
            "clock": to_local_micros("date", self._settings.zone),
        }
        base_window = Window.partitionBy("ticker_full")
        dedup_window = base_window.orderBy(
            "clock", "instant", *precedence_order(tie_breakers)
        )
        return (
            clean_bars(bars)
            .withColumns(time_cols)
            .withColumn("last_instant", F.lag("instant").over(dedup_window))
            .filter(
                F.expr("last_instant IS DISTINCT FROM instant AND volume > 0")
                & ~self._is_rate
            )
            .withColumn(
                "next_clock",
                F.lead("clock").over(base_window.orderBy("clock", "instant")),
            )
            .filter("next_clock IS DISTINCT FROM clock")
            .select("ticker", "ticker_full", "close", "volume", *time_cols)
        )

    def _thinned(self, bars: DataFrame) -> tuple[DataFrame, Sequence[str]]:
        """Return the bars with hot listings deduplicated, and the tie-breaker columns for remaining duplicates."""
        profile = profile_bars(bars, "ticker_full", self._crowded_above)
        tie_breakers = profile.tie_breakers(self._precedence)
        if profile.crowded is not None:
            deduplicated_df = deduplicate(
                apply_bloom_filter(bars, profile.crowded, "ticker_full"), tie_breakers
            )
            bars = union_all(
                apply_bloom_filter(bars, profile.crowded, "ticker_full", rejects=True),
                deduplicated_df,
            )
        return bars, tie_breakers

    def _thinned_lazily(self, bars: DataFrame) -> tuple[DataFrame, Sequence[str]]:
        """Deduplicate hot and ticker-mismatched listings without eager profiling, so the rest have matching tickers.

        The first listing is also deduplicated to keep that branch non-empty. Spark would prune an empty branch
        differently for each consumer of the prices, which would prevent them from reusing one shuffle of the bars.
        """
        first_listing_df = clean_bars(bars).agg(
            F.min("ticker_full").alias("ticker_full")
        )
        dedup_keys_df = union_all(
            find_hot_or_mismatched_keys(
                bars, "ticker_full", self._crowded_above
            ).select("ticker_full"),
            first_listing_df,
        )
        deduplicated_df = deduplicate(
            apply_bloom_filter(bars, dedup_keys_df, "ticker_full"), self._precedence
        )
        combined_df = union_all(
            apply_bloom_filter(bars, dedup_keys_df, "ticker_full", rejects=True),
            deduplicated_df,
        )
        return combined_df, single_ticker_tie_breakers(self._precedence)


def build_price_series(
    bars: DataFrame, catalog: DataFrame, settings: Settings
) -> DataFrame:
    """Build the price series for an entire price table."""
    return CurrencyConverter(bars, settings).convert(bars, catalog)


def read_prices(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """Build the price series from the stored bars and catalog in a directory of input tables."""
    inputs = Inputs(spark, data_dir)
    return build_price_series(
        inputs["historical_prices"], inputs["ticker_ref"], settings
    )


def convert_to_all_currencies(
    prices: DataFrame, rates: DataFrame, settings: Settings
) -> DataFrame:
    """Convert each close to every currency with a rate (``price_usd`` etc.), using base-currency cross rates.

    There is no fallback to a rate of 1: a converted price is null unless both rates are positive.
    """
    source_rate = F.expr(
        "CASE WHEN currency = currency_converted THEN 1 WHEN rate > 0 THEN rate END"
    )
    price_cols = {}
    for index, target_currency in enumerate(
        sorted(set(settings.rate_tickers.values()), reverse=True)
    ):
        quotes_df = rates.selectExpr(
            "currency AS target", "rate_instant AS quoted_at", f"rate AS rate_{index}"
        )
        prices = asof_join(
            prices.withColumn("target", F.lit(target_currency)),
            quotes_df,
            "target",
            "instant",
            "quoted_at",
        )
        prices = prices.drop("quoted_at")
        converted_price = (
            F.col("close")
            * source_rate
            / F.expr(f"IF(rate_{index} > 0, rate_{index}, NULL)")
        )
        price_cols[f"price_{target_currency.lower()}"] = F.when(
            F.col("currency") == target_currency, F.col("close")
        ).otherwise(converted_price)
    return prices.withColumns(price_cols).select(
        "ticker_full", "date", "currency", "close", *price_cols
    )
