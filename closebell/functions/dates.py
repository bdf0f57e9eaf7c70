"""Helpers for local times, dates and weekdays.

*Local micros* represent a wall-clock time as microseconds since 1970-01-01 00:00 local time.
They sort and subtract like a ``timestamp_ntz`` and can be used in window range frames.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def to_local_micros(timestamp: str, zone: str) -> Column:
    """Convert a timestamp to local micros in the given time zone."""
    return F.unix_micros(F.from_utc_timestamp(F.expr(timestamp), zone))


def date_to_local_micros(day: date) -> int:
    """Return the start of the given day in local micros."""
    return (day - date(1970, 1, 1)).days * DAY_MICROS


def local_micros_to_timestamp_ntz(local_micros: str) -> Column:
    """Convert local micros to a ``timestamp_ntz``."""
    return F.expr(
        f"timestampadd(MICROSECOND, {local_micros}, TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    )


def local_micros_to_date(local_micros: str) -> Column:
    """Convert local micros to a date."""
    return F.expr(
        f"date_from_unix_date(int(({local_micros} - pmod({local_micros}, {DAY_MICROS})) DIV {DAY_MICROS}))"
    )


def to_local_date(timestamp: str, zone: str) -> Column:
    """Convert a timestamp to its date in the given time zone."""
    return local_micros_to_date(
        f"unix_micros(from_utc_timestamp({timestamp}, '{zone}'))"
    )


def to_utc_date(timestamp: str) -> Column:
    """Convert a timestamp to its UTC date."""
    return local_micros_to_date(f"unix_micros({timestamp})")


def date_range_pushdown_filter(
    timestamp_col: str, first_day: date, last_day: date
) -> Column:
    """Build a coarse predicate that covers the inclusive date range in every time zone.

    Unlike a filter on the converted date, this predicate is pushed down to the Parquet scan.
    """
    start, end = (datetime.combine(day, time(), UTC) for day in (first_day, last_day))
    return F.col(timestamp_col).between(
        start - timedelta(days=1), end + timedelta(days=2)
    )


def micros_between(start: str, end: str) -> Column:
    """Return the elapsed microseconds between two timestamps."""
    return F.expr(f"unix_micros({end}) - unix_micros({start})")


def floor_to_hours(micros: str) -> Column:
    """Convert microseconds to whole hours, rounding down."""
    return F.expr(f"({micros} - pmod({micros}, {HOUR_MICROS})) DIV {HOUR_MICROS}")


def week_start(day: str) -> Column:
    """Return the Monday on or before the given date."""
    return F.expr(f"date_sub({day}, weekday({day}))")


def adjust_start_for_weekend(day: str) -> Column:
    """Roll a start date forward to Monday if it falls on a Saturday or Sunday."""
    return F.expr(
        f"date_add({day}, CASE weekday({day}) WHEN 5 THEN 2 WHEN 6 THEN 1 ELSE 0 END)"
    )


def adjust_end_for_weekend(day: str) -> Column:
    """Roll an exclusive end date back to Saturday if it falls on a Sunday or Monday."""
    return F.expr(
        f"date_sub({day}, CASE weekday({day}) WHEN 6 THEN 1 WHEN 0 THEN 2 ELSE 0 END)"
    )


def count_weekdays(start: str, end: str) -> Column:
    """Count the weekdays (Monday to Friday) from ``start`` (inclusive) to ``end`` (exclusive)."""

    def count_weekdays_before(day: str) -> str:
        return f"(unix_date({day}) + 3 - weekday({day})) DIV 7 * 5 + least(weekday({day}), 5)"

    return F.expr(f"({count_weekdays_before(end)}) - ({count_weekdays_before(start)})")
