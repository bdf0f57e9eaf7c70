"""Per-bar performance metrics for a price series, rounded to two decimals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions.dates import DAY_MICROS
from closebell.functions.numeric import (
    round_from_hundredths,
    percent_change,
    round_two_decimals,
)
from closebell.functions.text import remove_words
from closebell.operators.trailing import with_trailing_means
from closebell.reports.prices import listing_window
from closebell.reports.rules import ESTABLISHED_RULES, ReportRules


def filter_reportable_prices(prices: DataFrame, rules: ReportRules) -> DataFrame:
    """Drop foreign-currency rows with no exchange rate if ``rules.converted_only`` is set."""
    return (
        prices.filter("currency = currency_converted OR rate IS NOT NULL")
        if rules.converted_only
        else prices
    )


def with_moves(prices: DataFrame, rules: ReportRules) -> DataFrame:
    """Add ``move_n`` for each offset: the price minus the listing's price ``n`` bars earlier."""
    window = listing_window()
    return prices.withColumns(
        {
            f"move_{offset}": F.col("price")
            - F.lag("price", offset, rules.price_before_history).over(window)
            for offset in rules.return_offsets.values()
        }
    )


def with_returns(moves: DataFrame, rules: ReportRules) -> DataFrame:
    """Add the percentage return for each horizon, or null where there is insufficient history."""
    return_cols = {
        f"r_{horizon}": percent_change("price", f"price - move_{offset}") * 100
        for horizon, offset in rules.return_offsets.items()
    }
    return moves.withColumns(return_cols).withColumns(
        {name: round_from_hundredths(name) for name in return_cols}
    )


def with_move_zscores(moves: DataFrame, rules: ReportRules) -> DataFrame:
    """Add z-scores: each absolute move divided by its trailing standard deviation, without mean-centring."""
    trailing_window = listing_window().rangeBetween(
        -rules.score_days * DAY_MICROS, Window.currentRow
    )
    stddev_cols = {
        name: F.stddev_pop(move_col).over(trailing_window)
        for name, move_col in _zscore_move_columns(rules).items()
    }
    return stddevs_to_zscores(moves.withColumns(stddev_cols), rules)


def stddevs_to_zscores(stddevs: DataFrame, rules: ReportRules) -> DataFrame:
    """Replace the trailing standard deviations held in the score columns with z-scores."""
    zscore_cols = {
        name: round_two_decimals(f"try_divide(abs({move_col}), {name})")
        for name, move_col in _zscore_move_columns(rules).items()
    }
    return stddevs.withColumns(zscore_cols)


def _zscore_move_columns(rules: ReportRules) -> dict[str, str]:
    return {
        f"z_{horizon}": f"move_{rules.return_offsets[horizon]}"
        for horizon in rules.scored_horizons
    }


def with_moving_average_distances(prices: DataFrame, rules: ReportRules) -> DataFrame:
    """Add the price's percentage difference from each moving average. Partial windows are included."""
    spans = {
        name: days * DAY_MICROS
        for name, days in zip(rules.average_columns, rules.average_days, strict=True)
    }
    return averages_to_distances(
        with_trailing_means(prices, "price", listing_window(), spans), rules
    )


def averages_to_distances(averages: DataFrame, rules: ReportRules) -> DataFrame:
    """Replace each moving average with the price's percentage difference from it."""
    scaled_df = averages.withColumns(
        {name: percent_change("price", name) * 100 for name in rules.average_columns}
    )
    return scaled_df.withColumns(
        {name: round_from_hundredths(name) for name in rules.average_columns}
    )


def with_metrics(
    prices: DataFrame, rules: ReportRules = ESTABLISHED_RULES
) -> DataFrame:
    """Add all metrics to the price series. Spark prunes any that are not selected downstream."""
    moves_df = with_moves(
        with_moving_average_distances(filter_reportable_prices(prices, rules), rules),
        rules,
    )
    return with_move_zscores(with_returns(moves_df, rules), rules)


def to_report_rows(
    metrics: DataFrame, rules: ReportRules, *extra_cols: str
) -> DataFrame:
    """Project to the report schema: ``date`` is the day, ``dt`` the timestamp, and descriptions omit brand words."""
    return metrics.select(
        "ticker",
        "ticker_full",
        F.col("day").alias("date"),
        F.col("date").alias("dt"),
        remove_words("description", rules.brand_words).alias("description"),
        "fund_type",
        *rules.metric_columns,
        *extra_cols,
    )


def performance_history(
    prices: DataFrame, rules: ReportRules = ESTABLISHED_RULES
) -> DataFrame:
    """Return all metrics for every bar. Later bars never change earlier rows."""
    return to_report_rows(with_metrics(prices, rules), rules)


def get_latest_per_day(prices: DataFrame) -> DataFrame:
    """Return the latest row for each listing and day."""
    with_next_day_df = prices.withColumn(
        "next_day", F.lead("day").over(listing_window())
    )
    return with_next_day_df.filter("next_day IS DISTINCT FROM day").drop("next_day")
