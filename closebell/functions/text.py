"""Strict parsers for symbol, timestamp and numeric strings.

Spark's casts accept padding, missing offsets and type suffixes, so the format is validated
before casting.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_OFFSET_PATTERN = r"[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"
_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_INTEGER_PATTERN = r"[+-]?\d++"


def matches(text: str, pattern: str) -> Column:
    """Return true if the regex matches the entire string."""
    return F.expr(text).rlike(rf"\A(?:{pattern})\z")


def extract_ticker(symbol: str) -> Column:
    """Extract the ticker, the part of a listing's symbol before the first dot."""
    return F.expr(f"substring_index({symbol}, '.', 1)")


def is_venue_timestamp(text: str) -> Column:
    """Check for a valid ``yyyy-MM-dd HH:mm:ss+HH:MM``, where ``T`` may replace the space. Never returns null."""
    is_valid = (
        matches(text, f"{_DATE_PATTERN}[ T]{_TIME_PATTERN}{_OFFSET_PATTERN}")
        & parse_venue_date(text).isNotNull()
    )
    return F.coalesce(is_valid, F.lit(False))


def parse_venue_date(text: str) -> Column:
    """Parse the date part of a venue timestamp, without time zone conversion."""
    return F.expr(f"try_cast(substr({text}, 1, 10) AS DATE)")


def parse_venue_timestamp(text: str) -> Column:
    """Parse a string validated by ``is_venue_timestamp`` as a timestamp."""
    return F.expr(f"try_cast({text} AS TIMESTAMP)")


def try_parse_double(text: str) -> Column:
    """Parse a decimal number with an optional exponent as a double, or return null if invalid."""
    return F.when(
        matches(text, _DECIMAL_PATTERN), F.expr(f"try_cast({text} AS DOUBLE)")
    )


def try_parse_long(text: str) -> Column:
    """Parse a 64-bit integer with no decimal point or exponent, or return null if invalid."""
    return F.when(
        matches(text, _INTEGER_PATTERN), F.expr(f"try_cast({text} AS BIGINT)")
    )


def remove_words(text: str, words: Iterable[str]) -> Column:
    """Remove every occurrence of each word from the text, in the order given."""
    result = F.expr(text)
    for word in words:
        result = F.replace(result, F.lit(word))
    return result
