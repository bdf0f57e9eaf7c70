"""Ad hoc maintenance of the price table and the archive, outside the daily refresh."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions.dates import (
    to_local_date,
    to_utc_date,
    adjust_start_for_weekend,
)
from closebell.ingest.refresh import archive_batches
from closebell.operators.intervals import range_join
from closebell.operators.key_filters import apply_bloom_filter
from closebell.operators.selection import find_new_rows
from closebell.plans.requests import find_interior_gaps
from closebell.session import small_splits
from closebell.settings import Settings
from closebell.sources.bars import PRECEDENCE, deduplicate, get_latest_deliveries
from closebell.sources.catalog import get_distinct_listings
from closebell.sources.schemas import BAR_KEY, BARS, REQUEST_KEY
from closebell.storage.scratch import materialise, temporary_scratch
from closebell.storage.store import Store

# Maximum relative difference between the feed and stored closes before a history is considered restated.
_RESTATEMENT_TOLERANCE = 0.0001


def append_new(store: Store, bars: DataFrame) -> DataFrame:
    """Append and return the distinct bars that have no exact match in the store.

    A corrected bar is appended alongside the original. If there are no new bars, nothing is written.
    """
    with small_splits(store.spark):
        new_bars = materialise(
            find_new_rows(bars.select(BARS.names), store.bars()), "added"
        )
    if not new_bars.isEmpty():
        store.prices.append(new_bars)
    return new_bars


def merge_bars(stored_bars: DataFrame, feed: DataFrame) -> DataFrame:
    """Return one bar per key, preferring the feed's, with ``change`` set to inserted, updated or kept."""
    target = deduplicate(stored_bars).select(
        *BAR_KEY, F.struct(*PRECEDENCE).alias("old")
    )
    source = get_latest_deliveries(feed).select(
        *BAR_KEY, F.struct(*PRECEDENCE).alias("new")
    )
    merged = target.join(source, BAR_KEY, "full").selectExpr(
        *BAR_KEY,
        "coalesce(new, old) AS bar",
        "CASE WHEN old IS NULL THEN 'inserted' WHEN new != old THEN 'updated' ELSE 'kept' END AS change",
    )
    return merged.select(*BAR_KEY, "bar.*", "change").select(*BARS.names, "change")


def upsert(store: Store, feed: DataFrame) -> DataFrame:
    """Atomically replace the price table with the result of ``merge_bars``, and return those rows."""
    return store.prices.replace(merge_bars(store.prices.read(), feed), carry=["change"])


def fill_gaps(store: Store, feed: DataFrame, settings: Settings) -> DataFrame:
    """Backfill interior gaps from the feed, and return the appended bars with each gap's ``start_date``.

    A gap is filled only if the last stored bar before it is also in the feed with a matching close. Otherwise
    the provider may have restated the history, making its prices inconsistent with the stored ones.
    """
    with temporary_scratch():
        gaps = materialise(find_interior_gaps(store.prices.read(), settings), "gaps")
        next_date = F.lead("date").over(
            Window.partitionBy("ticker_full").orderBy("date")
        )
        pre_gap_bars = (
            deduplicate(apply_bloom_filter(store.prices.read(), gaps, "ticker_full"))
            .select(
                *BAR_KEY,
                F.col("close").alias("stored_close"),
                next_date.alias("before"),
            )
            .withColumn(
                "day_after", F.date_add(to_local_date("date", settings.zone), 1)
            )
            .withColumn("start_date", adjust_start_for_weekend("day_after"))
            .filter(to_local_date("before", settings.zone) >= F.col("start_date"))
            .join(gaps, ["ticker_full", "start_date"], "left_semi")
        )
        latest_feed_bars = get_latest_deliveries(
            apply_bloom_filter(feed, gaps, "ticker_full")
        )
        closes_match = f"stored_close > 0 AND abs(close - stored_close) <= {_RESTATEMENT_TOLERANCE}D * stored_close"
        fillable_gaps = (
            pre_gap_bars.join(latest_feed_bars, BAR_KEY)
            .filter(closes_match)
            .select(
                "ticker_full",
                F.struct("start_date", F.col("date").alias("after"), "before").alias(
                    "gap"
                ),
                to_utc_date("date").alias("start_date"),
                F.date_add(to_utc_date("before"), 1).alias("end_date"),
            )
        )
        candidate_bars = range_join(
            latest_feed_bars.withColumn("day", to_utc_date("date")),
            fillable_gaps,
            "ticker_full",
            "day",
        )
        backfill_bars = candidate_bars.filter("date > gap.after AND date < gap.before")
        return store.prices.append(
            backfill_bars.withColumn("start_date", F.col("gap.start_date")),
            carry=["start_date"],
        )


def purge_uncatalogued(store: Store, catalog: DataFrame) -> None:
    """Atomically delete all bars for listings that are not in the catalog."""
    store.prices.delete(
        get_distinct_listings(store.prices.read()).join(
            get_distinct_listings(catalog), "ticker_full", "left_anti"
        )
    )


def rebuild_from_archive(store: Store) -> DataFrame:
    """Replace the price table with the most recently saved version of every archived bar.

    Returns those bars with their ``saved_at`` and the number of ``versions`` that were saved.
    """
    latest_bars = (
        store.archive()
        .bars()
        .groupBy(BAR_KEY)
        .agg(
            F.max(F.struct("saved_at", *PRECEDENCE)).alias("bar"),
            F.count("*").alias("versions"),
        )
    )
    return store.prices.replace(
        latest_bars.select(*BAR_KEY, "bar.*", "versions"),
        carry=["saved_at", "versions"],
    )


def serve_requests(
    store: Store, ranges: DataFrame, feed: DataFrame, run_time: datetime
) -> DataFrame:
    """Serve each distinct range from the archive, first fetching and archiving any cache misses.

    Returns one row per range with its ``source``, bar count, first and last dates, and maximum close.
    """
    requests = materialise(store.archive().mark(ranges.distinct()), "requests")
    cache_misses = requests.filter("NOT is_archived").select(REQUEST_KEY)
    archive_batches(
        store, range_join(feed, cache_misses, "ticker_full", "trade_day"), run_time
    )
    request_stats = (
        store.archive()
        .bars(requests)
        .groupBy(REQUEST_KEY)
        .agg(
            F.count("*").alias("bars"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.max("close").alias("max_close"),
        )
    )
    request_sources = requests.selectExpr(
        *REQUEST_KEY, "IF(is_archived, 'archive', 'feed') AS source"
    )
    return request_sources.join(request_stats, REQUEST_KEY, "left").fillna({"bars": 0})
