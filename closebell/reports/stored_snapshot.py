"""Incremental updates of the stored snapshot, recomputing only the tickers that a change can affect."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions.dates import to_local_micros, date_range_pushdown_filter
from closebell.functions.text import extract_ticker
from closebell.operators.intervals import asof_join
from closebell.operators.key_filters import (
    build_key_range_predicate,
    apply_bloom_filter,
)
from closebell.operators.lookup import lookup
from closebell.operators.union import union_all
from closebell.reports.prices import BROADCAST_RATE_ROWS, CurrencyConverter
from closebell.reports.rules import ESTABLISHED_RULES
from closebell.reports.snapshot import performance_snapshot, snapshot_of
from closebell.reports.volatility import in_trailing_year
from closebell.settings import Settings, years_before
from closebell.sources.catalog import get_listing_details
from closebell.sources.census import find_mismatched_tickers
from closebell.sources.schemas import BAR_KEY
from closebell.storage.scratch import materialise, temporary_scratch
from closebell.storage.store import Store
from closebell.storage.table import Table

_RATE_KEY = ["currency", "rate_instant"]
_LISTING_CURRENCY_KEY = ["ticker_full", "currency"]
# The ASCII character after ".". All of a ticker's symbols sort between ticker and ticker + "/".
_CHAR_AFTER_DOT = "/"


class SnapshotTable:
    """A store's snapshot table. Each write is labelled with its as-of date and source table versions."""

    def __init__(self, store: Store) -> None:
        self._store = store
        self.table = store.table(
            "latest_performance", ESTABLISHED_RULES.snapshot_schema, key=["ticker"]
        )

    def update(self, settings: Settings) -> DataFrame:
        """Atomically refresh the table from the store's bars and catalog as of today, and return its contents.

        A full refresh runs on the first update and after the price table has been rewritten or compacted.
        Settings other than the run time must not change between updates.
        """
        prices = self._store.prices
        catalog = self._store.catalog
        label = f"{self.table.version()}_{settings.today.toordinal()}_{prices.version()}_{catalog.version()}"
        _, last_run_day, old_prices_version, old_catalog_version = map(
            int, (self.table.last_label() or "0_0_0_0").split("_")
        )
        changed_keys = (
            prices.keys_changed_since(old_prices_version) if last_run_day else None
        )
        old_bars = prices.read(old_prices_version)
        bars = prices.read()
        funds = catalog.read()
        with temporary_scratch():
            if changed_keys is None:
                return self.table.replace(snapshot_of(bars, funds, settings), label)
            converter = CurrencyConverter(bars, settings)
            old_converter = CurrencyConverter(old_bars, settings)
            rate_keys = (
                union_all(old_converter.rates, converter.rates)
                .select(_RATE_KEY)
                .distinct()
            )
            if old_converter.has_few_rates and converter.has_few_rates:
                rate_keys = F.broadcast(rate_keys)
            change_sets = (
                changed_keys,
                _symmetric_difference(
                    get_listing_details(catalog.read(old_catalog_version)),
                    get_listing_details(funds),
                ),
                find_listings_affected_by_rates(
                    bars,
                    _symmetric_difference(old_converter.rates, converter.rates),
                    rate_keys,
                    funds,
                ),
                _bars_crossing_year_window(
                    bars, date.fromordinal(last_run_day), settings
                ),
            )
            affected_listings = union_all(
                *(changes.select("ticker_full") for changes in change_sets)
            )
            mismatched_tickers = find_mismatched_tickers(union_all(old_bars, bars))
            update_snapshot(
                self.table,
                affected_listings,
                mismatched_tickers,
                bars,
                funds,
                converter,
                settings,
                label,
            )
        return self.table.read()


def update_snapshot(
    table: Table,
    affected_listings: DataFrame,
    mismatched_tickers: DataFrame,
    bars: DataFrame,
    catalog: DataFrame,
    converter: CurrencyConverter,
    settings: Settings,
    label: str,
) -> None:
    """Upsert or delete the rows for the tickers of ``affected_listings``, pruning most other bars from the scan.

    The rows of ``mismatched_tickers`` depend on one another, so they are always recomputed too.
    """
    root_tickers = affected_listings.select(
        extract_ticker("ticker_full").alias("ticker")
    )
    tickers = materialise(
        union_all(root_tickers, mismatched_tickers).distinct(), "touched"
    )
    in_range = build_key_range_predicate(
        tickers.toDF("ticker_full"), "ticker_full", _CHAR_AFTER_DOT
    )
    pruned = apply_bloom_filter(
        bars.filter(in_range).withColumn("root", extract_ticker("ticker_full")),
        tickers.toDF("root"),
        "root",
    )
    report = performance_snapshot(
        converter.convert(pruned, catalog.filter(in_range)), settings.today
    )
    table.merge(report.join(tickers, "ticker", "left_semi"), tickers, label)


def find_bars_affected_by_rates(
    bars: DataFrame, changed_rates: DataFrame, rates: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return the keys of bars whose as-of rate in ``rates`` matches ``changed_rates`` on currency and timestamp."""
    details = get_listing_details(catalog)
    return lookup(
        _find_candidate_bars(bars, changed_rates, rates, details),
        details,
        _LISTING_CURRENCY_KEY,
        "left_semi",
    ).select(BAR_KEY)


def find_listings_affected_by_rates(
    bars: DataFrame, changed_rates: DataFrame, rates: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return the listings with bars in ``find_bars_affected_by_rates``. No bars are shuffled if the rate table is small."""
    details = get_listing_details(catalog)
    candidates = (
        _find_candidate_bars(bars, changed_rates, rates, details)
        .select(_LISTING_CURRENCY_KEY)
        .distinct()
    )
    return candidates.join(details, _LISTING_CURRENCY_KEY, "left_semi").select(
        "ticker_full"
    )


def _find_candidate_bars(
    bars: DataFrame, changed_rates: DataFrame, rates: DataFrame, details: DataFrame
) -> DataFrame:
    """Return the keys of bars affected by a changed rate, assuming their listing is quoted in ``currency``.

    The assumption holds except for rare Bloom filter false positives.
    """
    earliest, currencies, num_changed = changed_rates.agg(
        F.min("rate_instant"), F.collect_set("currency"), F.count("*")
    ).first()
    if earliest is None:
        return bars.select(*BAR_KEY, F.lit("").alias("currency")).limit(0)
    pruned = bars.filter(f"date >= timestamp_micros({earliest})")
    candidates = apply_bloom_filter(
        pruned.select(*BAR_KEY, F.explode(F.lit(currencies)).alias("currency")),
        details,
        _LISTING_CURRENCY_KEY,
    )
    matched = asof_join(
        candidates.withColumn("at", F.unix_micros("date")),
        rates,
        "currency",
        "at",
        "rate_instant",
    )
    changed_keys = changed_rates.select(_RATE_KEY).distinct()
    changed_keys = (
        F.broadcast(changed_keys)
        if num_changed <= BROADCAST_RATE_ROWS
        else changed_keys
    )
    return lookup(matched, changed_keys, _RATE_KEY, "left_semi").select(
        *BAR_KEY, "currency"
    )


def _symmetric_difference(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the rows present in exactly one input. Neither input may contain duplicates."""
    return union_all(old_df, new_df).groupBy(old_df.columns).count().filter("count = 1")


def _bars_crossing_year_window(
    bars: DataFrame, last_run_date: date, settings: Settings
) -> DataFrame:
    """Return the bars that entered or left the trailing-year volatility window between ``last_run_date`` and today."""
    start, end = sorted([last_run_date, settings.today])
    prior_year_filter = date_range_pushdown_filter(
        "date", years_before(start, 1), years_before(end, 1)
    )
    pruned = bars.filter(
        prior_year_filter | date_range_pushdown_filter("date", start, end)
    ).withColumn("clock", to_local_micros("date", settings.zone))
    return pruned.filter(
        in_trailing_year("clock", start) != in_trailing_year("clock", end)
    )
