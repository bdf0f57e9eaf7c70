"""Per-listing volatility over the trailing year ending at a given midnight.

Returns are computed against the fund's previous row. For a single-listing ticker, that is the previous
row of the price series, so no extra shuffle is needed. Only listings that share a ticker are interleaved.

The ``symbols`` argument can be any DataFrame containing every ``ticker`` and ``ticker_full`` in the
prices. It defaults to the prices themselves, but the stored bars also qualify and are much cheaper to read.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.functions.dates import (
    DAY_MICROS,
    local_micros_to_date,
    date_to_local_micros,
)
from closebell.functions.numeric import log_return, round_two_decimals
from closebell.functions.text import extract_ticker
from closebell.operators.key_filters import apply_bloom_filter
from closebell.operators.sequences import with_previous_row
from closebell.operators.union import union_all
from closebell.reports.performance import filter_reportable_prices
from closebell.reports.prices import listing_window
from closebell.reports.rules import ESTABLISHED_RULES, ReportRules
from closebell.settings import TRADING_DAYS_PER_YEAR, years_before
from closebell.sources.catalog import get_distinct_listings
from closebell.sources.census import is_misfiled

_LAGGED_COLUMNS = ["price", "day"]


def log_returns(
    prices: DataFrame,
    rules: ReportRules = ESTABLISHED_RULES,
    symbols: DataFrame | None = None,
) -> DataFrame:
    """Compute each row's ``log_return`` against the fund's previous row, and add that row's day as ``previous_day``."""
    df = _select_price_columns(prices, rules)
    previous = F.lag(F.struct(*_LAGGED_COLUMNS)).over(listing_window())
    if rules.fund_key == "ticker_full":
        return _with_log_returns(df.withColumn("previous", previous))
    shared_listings = _SharedTickerListings(prices if symbols is None else symbols)
    single_listing_df = shared_listings.select(df, rejects=True).withColumn(
        "previous", previous
    )
    return _with_log_returns(
        union_all(single_listing_df, shared_listings.interleaved(df))
    )


def trailing_log_returns(
    prices: DataFrame,
    as_of: date,
    rules: ReportRules = ESTABLISHED_RULES,
    symbols: DataFrame | None = None,
) -> DataFrame:
    """Compute log returns between the bars in the year ending at 00:00 on ``as_of``, bounds inclusive."""
    return log_returns(prices.filter(in_trailing_year("clock", as_of)), rules, symbols)


def trailing_year_bounds(as_of: date) -> tuple[int, int]:
    """Return the inclusive bounds of the trailing-year volatility window for ``as_of``, in local microseconds."""
    return date_to_local_micros(years_before(as_of, 1)), date_to_local_micros(as_of)


def in_trailing_year(time_col: str, as_of: date) -> Column:
    """Build a predicate that checks whether ``time_col`` is within ``trailing_year_bounds``."""
    return F.col(time_col).between(*trailing_year_bounds(as_of))


def annualised_volatility(
    prices: DataFrame,
    as_of: date,
    rules: ReportRules = ESTABLISHED_RULES,
    symbols: DataFrame | None = None,
) -> DataFrame:
    """Compute the daily and annualised population standard deviation of the trailing log returns, in percent."""
    stddevs = _stddev_by_listing(trailing_log_returns(prices, as_of, rules, symbols))
    return stddevs.select("ticker_full", *volatility_columns("deviation"))


def shared_ticker_stddevs(segments: DataFrame) -> DataFrame:
    """Compute ``deviation`` for listings that may share a ticker, from their segments' ``clocks`` and ``prices`` arrays."""
    shared_listings = _SharedTickerListings(segments)
    bars = F.inline(F.arrays_zip("clocks", "prices")).alias("clock", "price")
    df = (
        shared_listings.select(segments)
        .select("ticker", "ticker_full", bars)
        .withColumn("day", local_micros_to_date("clock"))
    )
    return _stddev_by_listing(_with_log_returns(shared_listings.interleaved(df)))


def month_end_volatility(
    prices: DataFrame,
    rules: ReportRules = ESTABLISHED_RULES,
    symbols: DataFrame | None = None,
) -> DataFrame:
    """Compute ``annualised_volatility`` at every month end whose trailing year contains a return for the listing.

    A return contributes to the month ends whose trailing year contains both of its bars. Returns with the
    same range of month ends are pre-aggregated to their moments, so only the aggregates are exploded twelvefold.
    """

    def month_index_sql(date_col: str) -> str:
        return f"(year({date_col}) * 12 + month({date_col}) - 1)"

    # A month end's trailing year starts on the same month end a year earlier, or in February possibly just before it.
    is_window_start = (
        "add_months(last_day(add_months(previous_day, 12)), -12) <= previous_day"
    )
    moments = (
        log_returns(prices, rules, symbols)
        .filter("log_return IS NOT NULL")
        .withColumn(
            "next_midnight", local_micros_to_date(f"(clock + {DAY_MICROS - 1})")
        )
        .groupBy(
            "ticker_full",
            F.expr(f"{month_index_sql('next_midnight')} AS first_month"),
            F.expr(
                f"{month_index_sql('previous_day')} + IF({is_window_start}, 12, 11) AS last_month"
            ),
        )
        .agg(
            F.count("*").alias("n"),
            F.avg("log_return").alias("mean"),
            F.var_pop("log_return").alias("variance"),
        )
    )
    combined_variance_sql = (
        "sum(n * (variance + mean * mean)) / sum(n) - pow(sum(n * mean) / sum(n), 2)"
    )
    return (
        moments.filter("first_month <= last_month")
        .withColumn("month", F.expr("explode(sequence(first_month, last_month))"))
        .groupBy(
            "ticker_full",
            F.expr(
                "last_day(add_months(DATE '1970-01-01', month - 1970 * 12)) AS as_of"
            ),
        )
        .agg(F.expr(f"sqrt(greatest({combined_variance_sql}, 0)) AS deviation"))
        .select("ticker_full", "as_of", *volatility_columns("deviation"))
    )


def volatility_columns(stddev_expr: str) -> list[Column]:
    """Build the ``vol_1d`` and ``vol_1y`` columns from the standard deviation of daily log returns."""
    return [
        round_two_decimals(f"{stddev_expr} * 100").alias("vol_1d"),
        round_two_decimals(
            f"{stddev_expr} * sqrt({TRADING_DAYS_PER_YEAR}) * 100"
        ).alias("vol_1y"),
    ]


class _SharedTickerListings:
    """Listings that may share a ticker with other listings, identified by their root symbols."""

    def __init__(self, symbols: DataFrame) -> None:
        self._symbols = symbols
        # A bar with a mismatched ticker marks both that ticker and its root symbol as shared.
        roots = F.when(
            is_misfiled(), F.array("ticker", extract_ticker("ticker_full"))
        ).otherwise(F.array("ticker"))
        is_shared = F.bool_or(is_misfiled()) | F.expr(
            "min(xxhash64(ticker_full)) < max(xxhash64(ticker_full))"
        )
        by_root = symbols.withColumn("root", F.explode(roots)).groupBy("root")
        self._roots = by_root.agg(is_shared.alias("is_shared")).filter("is_shared")

    def select(self, df: DataFrame, *, rejects: bool = False) -> DataFrame:
        """Return these listings' rows, or all others if ``rejects``. Both subsets of a price series reuse one shuffle."""
        with_root = df.withColumn("root", extract_ticker("ticker_full"))
        return apply_bloom_filter(with_root, self._roots, "root", rejects=rejects).drop(
            "root"
        )

    def interleaved(self, df: DataFrame) -> DataFrame:
        """Return these listings' rows, each with its ticker's preceding row as ``previous``.

        Symbols are range-partitioned into evenly sized buckets. Each (timestamp, bucket) group is sorted
        separately, which avoids skew even within a single day of a ticker with very many listings.
        """
        partitioned_listings = get_distinct_listings(self._symbols).repartitionByRange(
            "ticker_full"
        )
        buckets = partitioned_listings.withColumn("lane", F.spark_partition_id())
        bucketed = self.select(df).join(buckets.hint("shuffle_hash"), "ticker_full")
        chunked = bucketed.withColumn("stretch", F.struct("clock", "lane"))
        lagged = with_previous_row(
            chunked,
            "ticker",
            "stretch",
            ["clock", "ticker_full"],
            _LAGGED_COLUMNS,
            "previous",
        )
        return lagged.drop("lane", "stretch")


def _select_price_columns(prices: DataFrame, rules: ReportRules) -> DataFrame:
    return filter_reportable_prices(prices, rules).select(
        "ticker", "ticker_full", "clock", "day", "price"
    )


def _with_log_returns(df: DataFrame) -> DataFrame:
    derived_cols = {
        "log_return": log_return("price", "previous.price"),
        "previous_day": F.col("previous.day"),
    }
    return df.withColumns(derived_cols).drop("previous")


def _stddev_by_listing(returns: DataFrame) -> DataFrame:
    return returns.groupBy("ticker_full").agg(
        F.stddev_pop("log_return").alias("deviation")
    )
