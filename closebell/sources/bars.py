"""Cleaning and deduplication of bars that may be invalid, duplicated or revised."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.functions.numeric import finite_or_null
from closebell.operators.selection import first_per_key
from closebell.sources import schemas

# Stored versions of a bar are ranked by these columns, descending: a completed bar has the highest volume.
PRECEDENCE = (
    "volume",
    "close",
    "open",
    "high",
    "low",
    "dividends",
    "stock_splits",
    "ticker",
)

# Delivered versions are ranked by the latest ``landed_at`` first.
DELIVERY_PRECEDENCE = ("landed_at", *PRECEDENCE)

_DOUBLE_COLUMNS = [
    field.name for field in schemas.BAR_VALUES if field.dataType == schemas.DOUBLE
]


def nullify_non_finite(bars_df: DataFrame) -> DataFrame:
    """Replace NaN and infinite bar values with null."""
    return bars_df.withColumns(
        {
            name: finite_or_null(name)
            for name in _DOUBLE_COLUMNS
            if name in bars_df.columns
        }
    )


def clean_bars(bars_df: DataFrame) -> DataFrame:
    """Drop bars with a null symbol or timestamp, and replace non-finite values with null."""
    return nullify_non_finite(
        bars_df.filter("ticker_full IS NOT NULL AND date IS NOT NULL")
    )


def precedence_order(precedence: Sequence[str]) -> list[Column]:
    """Return the sort expressions that rank a bar's versions: descending, nulls last."""
    return [F.desc_nulls_last(name) for name in precedence]


def deduplicate(
    bars_df: DataFrame, precedence: Sequence[str] = PRECEDENCE
) -> DataFrame:
    """Keep the highest-precedence row per listing and timestamp. Rows with a null key are dropped."""
    return first_per_key(
        clean_bars(bars_df), schemas.BAR_KEY, precedence_order(precedence)
    )


def get_latest_deliveries(feed_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the most recently delivered row per listing, timestamp and ``extra_keys``."""
    return first_per_key(
        feed_df,
        ["ticker_full", *extra_keys, "date"],
        precedence_order(DELIVERY_PRECEDENCE),
    )


def filter_to_batch_time_range(
    df: DataFrame, batch_df: DataFrame, margin_micros: int = 0
) -> DataFrame:
    """Keep rows whose ``date`` is within the batch's time range, extended by ``margin_micros`` on each side.

    The bounds are literals, so a batch of recent bars lets the scan skip a table's older files.
    """
    min_micros, max_micros = batch_df.agg(
        F.unix_micros(F.min("date")), F.unix_micros(F.max("date"))
    ).first()
    if min_micros is None:
        return df.limit(0)
    start, end = (
        F.timestamp_micros(F.lit(micros))
        for micros in (min_micros - margin_micros, max_micros + margin_micros)
    )
    return df.filter(F.col("date").between(start, end))
