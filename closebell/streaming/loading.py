"""Streams that load bars into the price table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions.dates import adjust_start_for_weekend
from closebell.ingest.backup import back_up
from closebell.operators.key_filters import apply_bloom_filter
from closebell.operators.lookup import lookup
from closebell.operators.selection import find_new_rows
from closebell.operators.union import union_all
from closebell.plans.requests import build_listing_requests
from closebell.settings import Settings
from closebell.sources import schemas
from closebell.sources.bars import filter_to_batch_time_range
from closebell.sources.catalog import get_distinct_listings
from closebell.sources.feed import normalise_deliveries, rejected_deliveries
from closebell.storage.scratch import materialise
from closebell.storage.store import Store
from closebell.streaming.feed_stream import FeedStream

_REQUEST_SCHEMA = schemas.columns(
    ticker_full=schemas.STRING,
    start_date=schemas.DATE,
    end_date=schemas.DATE,
    stored_rows=schemas.LONG,
)
_CANDIDATE_SCHEMA = schemas.columns(
    *schemas.BARS,
    is_wanted=schemas.BOOLEAN,
    in_lookback=schemas.BOOLEAN,
    had_history=schemas.BOOLEAN,
)
_RESTATEMENT_SCHEMA = schemas.columns(
    ticker_full=schemas.STRING, restated_by=schemas.STRING
)


class AppendStream(FeedStream):
    """Appends incoming bars that are not already in the price table.

    Attributes:
        rejected: Dead-letter table of deliveries that failed to parse.
    """

    name = "append"

    def __init__(self, store: Store) -> None:
        super().__init__(store)
        self.rejected = self.own_table("rejected", schemas.REJECTED_DELIVERIES)

    def process(self, deliveries: DataFrame, label: str) -> None:
        self.rejected.append(rejected_deliveries(deliveries), label)
        if not self.store.prices.has(label):
            self.load(normalise_deliveries(deliveries), label)

    def load(self, feed: DataFrame, label: str) -> None:
        """Write the batch to the price table in a single commit."""
        self.store.prices.append(self._unstored(feed), label)

    def compact(self) -> None:
        super().compact()
        self.store.prices.compact()

    def result(self) -> DataFrame:
        return self.store.bars()

    def _unstored(self, bars: DataFrame) -> DataFrame:
        """Return distinct bars not yet in the table, comparing only stored bars for the same listings and times."""
        batch = materialise(bars.select(schemas.BARS.names), "batch")
        return find_new_rows(
            batch,
            apply_bloom_filter(
                filter_to_batch_time_range(self.store.bars(), batch),
                batch,
                schemas.BAR_KEY,
            ),
        )


class RefreshStream(AppendStream):
    """Appends each listing's missing days, and replaces its history as soon as a dividend restates it.

    Requests are fixed when the stream first starts, so each daily run is a separate stream.
    A restated history may arrive before or after the dividend that triggered it, so all bars
    within the lookback window are staged.
    """

    name = "refresh"

    def __init__(self, store: Store, catalog: DataFrame, settings: Settings) -> None:
        self.name = f"refresh_{settings.today:%Y%m%d}"
        super().__init__(store)
        self._settings = settings
        self._requests = self.own_table("requests", _REQUEST_SCHEMA)
        self._candidates = self.own_table("candidates", _CANDIDATE_SCHEMA)
        self._restated = self.own_table("restated", _RESTATEMENT_SCHEMA)
        if not self._requests.version():
            self._requests.replace(
                build_listing_requests(catalog, store.prices.read(), settings).filter(
                    "status = 'fetch'"
                )
            )

    def load(self, feed: DataFrame, label: str) -> None:
        batch = self._candidates.append(self._classified(feed), label)
        restated = get_distinct_listings(
            batch.filter("is_wanted AND had_history").filter(
                self._settings.restated_when
            )
        )
        unprocessed = restated.join(self._restated.read(), "ticker_full", "left_anti")
        newly_restated = self._restated.append(
            unprocessed.withColumn("restated_by", F.lit(label)), label
        )

        incremental_bars = lookup(
            batch, self._restated.read(), "ticker_full", "left"
        ).filter(
            F.when(F.isnull("restated_by"), F.col("is_wanted")).otherwise(
                F.col("in_lookback") & (F.col("restated_by") != label)
            )
        )
        new_bars = self._unstored(incremental_bars)
        if newly_restated.isEmpty():
            self.store.prices.append(new_bars, label)
            return
        back_up(self.store, newly_restated, self._settings.run_time)
        prefiltered = apply_bloom_filter(
            self._candidates.read().filter("in_lookback"), newly_restated, "ticker_full"
        )
        histories = lookup(prefiltered, newly_restated, "ticker_full", "left_semi")
        reloaded_bars = histories.select(schemas.BARS.names).distinct()
        self.store.prices.merge(
            union_all(new_bars, reloaded_bars), newly_restated, label
        )

    def _classified(self, feed: DataFrame) -> DataFrame:
        """Flag and return the bars that are in their listing's requested date range or needed for a full reload."""
        lookback_start = adjust_start_for_weekend(
            f"DATE '{self._settings.lookback_start}'"
        )
        flags = {
            "is_wanted": F.expr("trade_day >= start_date"),
            "in_lookback": F.col("trade_day") >= lookback_start,
            "had_history": F.expr("stored_rows > 0"),
        }
        flagged = lookup(feed, self._requests.read(), "ticker_full").withColumns(flags)
        return flagged.filter(
            "trade_day < end_date AND (is_wanted OR (in_lookback AND had_history))"
        )
