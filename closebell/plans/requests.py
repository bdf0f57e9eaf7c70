"""Fetch requests, each consisting of a listing, a ``start_date`` and an exclusive ``end_date``."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions.dates import (
    DAY_MICROS,
    HOUR_MICROS,
    to_local_date,
    to_utc_date,
    adjust_end_for_weekend,
    adjust_start_for_weekend,
    count_weekdays,
)
from closebell.operators.intervals import merge_ranges, range_join
from closebell.settings import Settings
from closebell.sources.catalog import get_distinct_listings
from closebell.sources.schemas import REQUEST_KEY

# The current day's bars are not final before this hour (UTC).
MARKETS_CLOSE_HOUR = 20


def align_requests(requests: DataFrame) -> DataFrame:
    """Align start and end dates to weekdays and add a ``status``: ``invalid``, ``skip`` or ``fetch``.

    A request is skipped if its start is after its end, or if both dates equal the UTC date of
    ``requested_at`` and the request was made before market close.
    """
    aligned_df = requests.withColumns(
        {
            "start_date": adjust_start_for_weekend("start_date"),
            "end_date": adjust_end_for_weekend("end_date"),
        }
    )
    is_before_close = F.expr(
        f"pmod(unix_micros(requested_at), {DAY_MICROS}) < {MARKETS_CLOSE_HOUR * HOUR_MICROS}"
    )
    is_too_early = (
        F.expr("start_date = end_date")
        & (F.col("start_date") == to_utc_date("requested_at"))
        & is_before_close
    )
    status = (
        F.when(
            F.expr("ticker_full IS NULL OR start_date IS NULL OR end_date IS NULL"),
            "invalid",
        )
        .when(F.expr("start_date > end_date") | is_too_early, "skip")
        .otherwise("fetch")
    )
    return aligned_df.withColumn("status", status)


def get_ranges_to_fetch(requests: DataFrame) -> DataFrame:
    """Return the aligned date ranges of requests with status ``fetch``."""
    return align_requests(requests).filter("status = 'fetch'").select(REQUEST_KEY)


def build_listing_requests(
    catalog: DataFrame, stored_bars: DataFrame, settings: Settings, full: bool = False
) -> DataFrame:
    """Build one aligned request per catalogued listing, from the day after its latest bar through today.

    Listings without a dated bar request the entire lookback period. With ``full``, all listings do.
    Each row also summarises the stored data in ``stored_rows``, ``latest_date`` and ``latest_day``.
    """
    watermarks_df = stored_bars.groupBy("ticker_full").agg(
        F.count("*").alias("stored_rows"), F.max("date").alias("latest_date")
    )
    lookback_start = F.lit(settings.lookback_start)
    request_cols = {
        "start_date": (
            lookback_start
            if full
            else F.coalesce(F.date_add("latest_day", 1), lookback_start)
        ),
        "end_date": F.lit(settings.today + timedelta(days=1)),
        "requested_at": F.lit(settings.run_time),
    }
    return align_requests(
        get_distinct_listings(catalog)
        .join(watermarks_df, "ticker_full", "left")
        .fillna({"stored_rows": 0})
        .withColumn("latest_day", to_local_date("latest_date", settings.zone))
        .withColumns(request_cols)
    )


def missing_ranges(
    catalog: DataFrame, stored_bars: DataFrame, settings: Settings, full: bool = False
) -> DataFrame:
    """Return the date range to fetch for each catalogued listing. Gaps within a history are not detected."""
    to_fetch_df = build_listing_requests(catalog, stored_bars, settings, full).filter(
        "status = 'fetch'"
    )
    return to_fetch_df.select("ticker_full", "latest_day", "start_date", "end_date")


def filter_bars_in_ranges(feed: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the feed bars whose ``trade_day`` falls within at least one range for their listing.

    Overlapping ranges are merged first, so frequently requested listings do not cause join fan-out.
    """
    return range_join(
        feed, merge_ranges(ranges, "ticker_full"), "ticker_full", "trade_day"
    ).select(feed.columns)


def find_interior_gaps(
    stored_bars: DataFrame, settings: Settings, min_weekdays: int = 3
) -> DataFrame:
    """Return a request for each gap of at least ``min_weekdays`` weekdays within a listing's history.

    Days are packed into bitmaps, 64 per row, to reduce shuffle size.
    """
    days_df = (
        stored_bars.filter("date IS NOT NULL")
        .withColumn("number", F.unix_date(to_local_date("date", settings.zone)))
        .groupBy("ticker_full", F.expr("number - pmod(number, 64) AS first"))
        .agg(F.expr("bit_or(shiftleft(1L, pmod(number, 64))) AS bitmap"))
        .repartition("ticker_full")
        .withColumn("bit", F.expr("explode(sequence(0, 63))"))
        .filter("bit_get(bitmap, bit) = 1")
        .selectExpr("ticker_full", "date_from_unix_date(first + bit) AS day")
    )
    day_after_previous = F.date_add(
        F.lag("day").over(Window.partitionBy("ticker_full").orderBy("day")), 1
    )
    return (
        days_df.withColumn("first_missing", day_after_previous)
        .select(
            "ticker_full",
            adjust_start_for_weekend("first_missing").alias("start_date"),
            adjust_end_for_weekend("day").alias("end_date"),
            count_weekdays("first_missing", "day").alias("missing_weekdays"),
        )
        .filter(F.col("missing_weekdays") >= min_weekdays)
    )
