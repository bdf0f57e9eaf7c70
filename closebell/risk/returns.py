"""Daily returns and the growth metrics derived from them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions.dates import to_local_date, date_range_pushdown_filter
from closebell.operators.key_filters import apply_bloom_filter
from closebell.operators.union import union_all
from closebell.reports.performance import get_latest_per_day
from closebell.reports.prices import CurrencyConverter, listing_window
from closebell.settings import Settings
from closebell.sources.bars import deduplicate
from closebell.storage.scratch import materialise

DAILY_COLUMNS = [
    "ticker_full",
    "day",
    "ticker",
    "fund_type",
    "currency",
    "close",
    "price",
    "ret",
]

# A larger move between consecutive prices is treated as a unit error or an unadjusted split.
MAX_PLAUSIBLE_RETURN = 0.4


def daily_returns(prices_df: DataFrame) -> DataFrame:
    """Select the last positive, successfully converted price per listing and day, and compute its return ``ret``.

    ``ret`` is a fraction, and is null on a listing's first day or where it is implausible. The ``clock``
    column is retained so that windows over ``listing_window()`` need no extra shuffle or sort.
    """
    daily_prices_df = get_latest_per_day(
        prices_df.filter("close > 0 AND (currency = currency_converted OR rate > 0)")
    )
    return (
        daily_prices_df.withColumn(
            "ret", F.try_divide("price", F.lag("price").over(listing_window())) - 1
        )
        .withColumn("ret", F.when(F.abs("ret") <= MAX_PLAUSIBLE_RETURN, F.col("ret")))
        .select(*DAILY_COLUMNS, "clock")
    )


def last_year_returns(
    bars_df: DataFrame, catalog_df: DataFrame, settings: Settings
) -> DataFrame:
    """Compute non-null ``daily_returns`` for the trailing twelve months without sorting the full history.

    The first return in the period needs one earlier price. Nearly every listing has one in the days
    just before the period, so the full history is read only for those that do not.
    """
    converter = CurrencyConverter(bars_df, settings)
    scan_start = settings.year_start - timedelta(days=settings.stale_after_days)
    recent_df = converter.convert(
        bars_df.filter(date_range_pushdown_filter("date", scan_start, settings.today)),
        catalog_df,
    )
    recent_df = materialise(daily_returns(recent_df), "returns")
    first_days_df = recent_df.groupBy("ticker_full").agg(F.min("day").alias("day"))
    no_prior_price_df = materialise(
        first_days_df.filter(F.col("day") >= settings.year_start), "unanchored"
    )
    history_df = daily_returns(
        converter.convert(
            apply_bloom_filter(bars_df, no_prior_price_df, "ticker_full"), catalog_df
        )
    )
    daily_df = union_all(
        apply_bloom_filter(recent_df, no_prior_price_df, "ticker_full", rejects=True),
        history_df,
    )
    return daily_df.filter(
        F.col("ret").isNotNull()
        & F.col("day").between(settings.year_start, settings.today)
    )


def calendar_returns(daily_df: DataFrame) -> DataFrame:
    """Compute each listing's monthly and year-to-date growth, with each month's best and worst daily return."""
    monthly_df = (
        daily_df.filter("ret IS NOT NULL")
        .groupBy("ticker_full", F.trunc("day", "month").alias("month_start"))
        .agg(
            F.count("*").alias("days"),
            F.product(F.col("ret") + 1).alias("growth"),
            F.max("ret").alias("best_ret"),
            F.min("ret").alias("worst_ret"),
        )
    )
    ytd_window = Window.partitionBy("ticker_full", F.year("month_start")).orderBy(
        "month_start"
    )
    ytd_growth = F.product("growth").over(ytd_window)
    return monthly_df.select(
        "ticker_full",
        "month_start",
        "days",
        "growth",
        ytd_growth.alias("ytd_growth"),
        "best_ret",
        "worst_ret",
    )


def growth_panel(daily_df: DataFrame) -> DataFrame:
    """Forward-fill each listing's price over all weekdays from its first to its last day, and rebase it to 100."""
    intervals_df = daily_df.select(
        "ticker_full",
        F.col("day").alias("price_day"),
        "price",
        F.lead("day").over(listing_window()).alias("next_day"),
        F.first("price").over(listing_window()).alias("first_price"),
    )
    return (
        intervals_df.withColumn(
            "age",
            F.expr(
                "explode(sequence(0, coalesce(datediff(next_day, price_day) - 1, 0)))"
            ),
        )
        .selectExpr(
            "ticker_full",
            "date_add(price_day, age) AS day",
            "price_day",
            "price",
            "age > 0 AS is_filled",
            "try_divide(100 * price, first_price) AS growth",
        )
        .filter("weekday(day) < 5")
    )


def currency_attribution(daily_df: DataFrame) -> DataFrame:
    """Decompose each listing's growth per calendar year into local-currency and FX components."""
    columns = ("day", "close", "price")
    yearly_df = daily_df.groupBy(
        "ticker_full", F.year("day").alias("year"), "currency"
    ).agg(
        *(F.min_by(name, "day").alias(f"first_{name}") for name in columns),
        *(F.max_by(name, "day").alias(f"end_{name}") for name in columns),
    )
    year_window = Window.partitionBy("ticker_full").orderBy("year")
    base_exprs = {
        f"base_{name}": F.coalesce(
            F.lag(f"end_{name}").over(year_window), f"first_{name}"
        )
        for name in columns
    }
    return yearly_df.withColumns(base_exprs).selectExpr(
        "ticker_full",
        "year",
        "currency",
        "base_day",
        "end_day",
        "try_divide(end_price, base_price) AS total_growth",
        "end_close / base_close AS local_growth",
        "try_divide(total_growth, local_growth) AS fx_growth",
    )


def trailing_dividend_yield(bars_df: DataFrame, settings: Settings) -> DataFrame:
    """Sum each listing's trailing-year dividends (at most one per day) and compute their yield on the latest close."""
    date_range = (settings.year_start, settings.today)
    payments_df = (
        deduplicate(bars_df.filter(date_range_pushdown_filter("date", *date_range)))
        .withColumn("day", to_local_date("date", settings.zone))
        .filter(
            F.col("day").between(*date_range)
            & ~F.col("ticker").isin(*settings.rate_tickers)
        )
        # Days without a payment share one group, so they collapse to one row before the shuffle.
        .groupBy("ticker_full", F.expr("IF(dividends > 0, day, NULL) AS payment_day"))
        .agg(
            F.expr("max(IF(dividends > 0, dividends, 0)) AS paid"),
            F.expr("max(IF(close > 0, date, NULL)) AS priced_at"),
            F.expr("max_by(close, IF(close > 0, date, NULL)) AS close"),
        )
    )
    return (
        payments_df.groupBy("ticker_full")
        .agg(
            F.max_by("close", "priced_at").alias("latest_close"),
            F.count("payment_day").alias("payments"),
            F.sum("paid").alias("dividends"),
            F.max("payment_day").alias("last_payment_day"),
        )
        .filter("latest_close > 0")
        .withColumn("yield_pct", F.expr("100 * dividends / latest_close"))
    )
