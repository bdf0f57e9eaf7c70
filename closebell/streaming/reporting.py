"""Streams that keep converted prices and the main report up to date with late-arriving exchange rates.

Their tables are sorted by listing. A batch reads only the data pages for the affected listings and the
rates, and a new rate triggers a read of the bars from its timestamp onward.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from closebell.functions.dates import (
    DAY_MICROS,
    to_local_micros,
    local_micros_to_timestamp_ntz,
)
from closebell.operators.key_filters import (
    build_key_range_predicate,
    apply_bloom_filter,
)
from closebell.operators.union import union_all
from closebell.reports.prices import PRICE_SCHEMA, CurrencyConverter, rate_currency
from closebell.reports.rules import ESTABLISHED_RULES
from closebell.reports.snapshot import performance_snapshot
from closebell.reports.stored_snapshot import (
    find_bars_affected_by_rates,
    find_listings_affected_by_rates,
    update_snapshot,
)
from closebell.settings import Settings
from closebell.sources import schemas
from closebell.sources.bars import DELIVERY_PRECEDENCE, filter_to_batch_time_range
from closebell.sources.catalog import get_listing_details, get_distinct_listings
from closebell.sources.census import find_mismatched_tickers, single_ticker_tie_breakers
from closebell.storage.scratch import materialise
from closebell.storage.store import Store
from closebell.streaming.feed_stream import UpsertStream

# Prices are keyed by local time, which is the same for two instants when daylight saving time ends.
_CLOCK_KEY = ["ticker_full", "clock"]
_PERIOD_KEY = ["ticker_full", "period"]
_PERIOD_MICROS = 32 * DAY_MICROS

# A delivery's ticker is derived from its symbol, so these tie-breakers are enough to determine its price.
_PRICE_PRECEDENCE = single_ticker_tie_breakers(DELIVERY_PRECEDENCE)
_PRICE_INPUT_COLUMNS = ["ticker", *schemas.BAR_KEY, *_PRICE_PRECEDENCE]


def get_delivered_rate_keys(batch: DataFrame, settings: Settings) -> DataFrame:
    """Return the ``currency`` and ``rate_instant`` of each exchange rate in a batch."""
    return batch.filter(F.col("ticker").isin(*settings.rate_tickers)).select(
        rate_currency(settings).alias("currency"),
        F.unix_micros("date").alias("rate_instant"),
    )


class ConvertedPriceStream(UpsertStream):
    """Maintains the price series of the streamed bars, converted using exchange rates from the same stream."""

    name = "prices"

    def __init__(self, store: Store, catalog: DataFrame, settings: Settings) -> None:
        super().__init__(store)
        self._catalog = catalog
        self._settings = settings
        self.table = self.own_table(
            "converted_prices",
            PRICE_SCHEMA,
            key=schemas.BAR_KEY,
            sort_by=schemas.BAR_KEY,
        )

    def revise(self, batch: DataFrame, label: str) -> None:
        converter = CurrencyConverter(
            self.log.read(), self._settings, _PRICE_PRECEDENCE
        )
        previous_bars = self.log.read(self.log.version() - 1)
        rate_keys = get_delivered_rate_keys(batch, self._settings)
        rate_affected_keys = self._keys(
            find_bars_affected_by_rates(
                previous_bars, rate_keys, converter.joinable_rates(), self._catalog
            )
        )
        in_batch_range = build_key_range_predicate(
            get_distinct_listings(batch), "ticker_full"
        )
        redelivered_keys = self._common_keys(
            filter_to_batch_time_range(
                previous_bars.filter(in_batch_range), batch, DAY_MICROS
            ),
            batch,
        )
        # Only keys delivered by an earlier batch are looked up and invalidated, so a new bar is shuffled
        # just once, for conversion, and adds no overhead to later reads.
        stale_keys = materialise(
            union_all(rate_affected_keys, redelivered_keys).drop("period").distinct(),
            "held",
        )
        in_stale_range = build_key_range_predicate(
            get_distinct_listings(stale_keys), "ticker_full"
        )
        candidate_bars = filter_to_batch_time_range(
            previous_bars.filter(in_stale_range), stale_keys, DAY_MICROS
        ).withColumn("clock", self._clock())
        previous_versions = apply_bloom_filter(
            candidate_bars, stale_keys, _CLOCK_KEY
        ).join(stale_keys.hint("merge"), _CLOCK_KEY, "left_semi")
        versions = union_all(
            batch.select(_PRICE_INPUT_COLUMNS),
            materialise(previous_versions.select(_PRICE_INPUT_COLUMNS), "rivals"),
        )
        prices = converter.convert(
            versions, self._catalog.filter(in_batch_range | in_stale_range)
        )
        self.table.merge(
            prices,
            stale_keys.withColumn("date", local_micros_to_timestamp_ntz("clock")),
            label,
        )

    def _common_keys(self, previous_bars: DataFrame, batch: DataFrame) -> DataFrame:
        """Return the keys present in both inputs, comparing only periods in which both have bars for a listing."""
        previous_keys = self._keys(previous_bars)
        batch_keys = self._keys(batch)
        return apply_bloom_filter(previous_keys, batch_keys, _PERIOD_KEY).join(
            apply_bloom_filter(batch_keys, previous_keys, _PERIOD_KEY).hint("merge"),
            _CLOCK_KEY,
            "left_semi",
        )

    def _keys(self, bars: DataFrame) -> DataFrame:
        keys = bars.select(*schemas.BAR_KEY, self._clock().alias("clock"))
        return keys.withColumn("period", F.expr(f"clock DIV {_PERIOD_MICROS}"))

    def _clock(self) -> Column:
        return to_local_micros("date", self._settings.zone)

    def result(self) -> DataFrame:
        return self.table.read()


class SnapshotStream(UpsertStream):
    """Maintains the main report as deliveries replace and extend the stored bars.

    Each write is labelled with the report date, catalog hash and price table version it was computed
    from. While those are unchanged, a batch recomputes only the affected tickers. If any of them
    changes, the report is fully rebuilt, so it never mixes dates or catalogs.
    """

    name = "snapshot"

    def __init__(self, store: Store, catalog: DataFrame, settings: Settings) -> None:
        super().__init__(store)
        self._catalog = catalog
        self._settings = settings
        # An externally written price table may be unsorted, so batches read this sorted copy.
        self._stored = self.own_table(
            "stored", schemas.FEED_BARS, sort_by=schemas.BAR_KEY
        )
        self._misfiled = self.own_table(
            "misfiled", schemas.columns(ticker=schemas.STRING)
        )
        self.table = self.own_table(
            "latest_performance", ESTABLISHED_RULES.snapshot_schema, key=["ticker"]
        )

    def start(self, landing: str, **options) -> StreamingQuery:
        if self.table.version() and not self._is_current():
            self._rebuild(f"resumed_{self.table.version()}")
        return super().start(landing, **options)

    def revise(self, batch: DataFrame, label: str) -> None:
        if not self._is_current():
            self._rebuild(label)
            return
        bars, converter = self._bars()
        rate_keys = get_delivered_rate_keys(batch, self._settings)
        rate_affected_listings = find_listings_affected_by_rates(
            bars, rate_keys, converter.joinable_rates(), self._catalog
        )
        affected_listings = union_all(
            batch.select("ticker_full"), rate_affected_listings
        )
        snapshot_args = bars, self._catalog, converter, self._settings
        update_snapshot(
            self.table,
            affected_listings,
            self._misfiled.read(),
            *snapshot_args,
            label + self._basis(),
        )

    def result(self) -> DataFrame:
        return self.table.read()

    def _rebuild(self, label: str) -> None:
        version_label = f"version_{self.store.prices.version()}"
        stored_bars = self.store.prices.read()
        self._stored.replace(
            stored_bars.withColumns(
                {"trade_day": F.lit(None), "landed_at": F.lit(None)}
            ),
            version_label,
        )
        self._misfiled.replace(find_mismatched_tickers(stored_bars), version_label)
        bars, converter = self._bars()
        report = performance_snapshot(
            converter.convert(bars, self._catalog), self._settings.today
        )
        self.table.replace(report, label + self._basis())

    def _bars(self) -> tuple[DataFrame, CurrencyConverter]:
        """Return all bars and their converter. Stored bars have a null ``landed_at``, so deliveries take precedence."""
        bars = union_all(self.log.read(), self._stored.read())
        return bars, CurrencyConverter(bars, self._settings, DELIVERY_PRECEDENCE)

    def _is_current(self) -> bool:
        return self.table.last_label().endswith(self._basis())

    def _basis(self) -> str:
        return f"_day_{self._settings.today:%Y%m%d}_prices_{self.store.prices.version()}_catalog_{self._catalog_hash}"

    @cached_property
    def _catalog_hash(self) -> str:
        hashes = get_listing_details(self._catalog).select(
            F.xxhash64(F.to_json(F.struct("*"))).alias("hash")
        )
        return hashes.agg(F.hex(F.coalesce(F.bit_xor("hash"), F.lit(0)))).first()[0]
