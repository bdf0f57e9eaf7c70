"""Time series reports on the metrics. Each function takes a price series with its metric columns added."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.operators.selection import top_n_per_key_with_count
from closebell.reports.performance import get_latest_per_day
from closebell.reports.prices import listing_window


def unusual_moves(
    metrics: DataFrame, min_score: float = 2.0, top_n: int = 10
) -> DataFrame:
    """Return each day's ``top_n`` outlier listings by one-day z-score, with that day's outlier count."""
    outliers = (
        get_latest_per_day(metrics)
        .filter((F.col("z_1d") >= min_score) & F.col("r_1d").isNotNull())
        .selectExpr("day AS date", "ticker_full", "fund_type", "r_1d", "z_1d")
    )
    ranked = top_n_per_key_with_count(
        outliers, ["date"], [F.desc("z_1d"), "ticker_full"], top_n, "unusual_listings"
    )
    return ranked.select(
        "date", "place", "ticker_full", "fund_type", "r_1d", "z_1d", "unusual_listings"
    )


def trend_spells(metrics: DataFrame, distance_col: str = "px_252_dma") -> DataFrame:
    """Find each listing's runs of consecutive bars above or below a moving average (gaps and islands).

    Bars exactly on the average, or without a price, are ignored and do not end a run.
    """
    cumulative_window = listing_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        metrics.filter(f"{distance_col} != 0")
        .withColumn("is_above", F.col(distance_col) > 0)
        .withColumns(
            {
                "was_above": F.lag("is_above").over(listing_window()),
                "next": F.lead("clock").over(listing_window()),
            }
        )
        .withColumn(
            "spell", F.expr("count_if(is_above != was_above)").over(cumulative_window)
        )
        .groupBy("ticker_full", "spell")
        .agg(
            F.min("date").alias("start_dt"),
            F.max("date").alias("end_dt"),
            F.expr("IF(max(is_above), 'above', 'below') AS side"),
            F.count("*").alias("bars"),
            F.expr(f"max_by({distance_col}, abs({distance_col})) AS extreme"),
            F.expr("bool_or(next IS NULL) AS is_open"),
        )
        .drop("spell")
    )


def market_breadth(metrics: DataFrame) -> DataFrame:
    """Compute advancers, decliners, counts above moving averages and the advance-decline line per fund type and day."""
    daily_counts = (
        get_latest_per_day(metrics)
        .filter("fund_type IS NOT NULL")
        .groupBy("fund_type", F.col("day").alias("date"))
        .agg(
            F.count("*").alias("listings"),
            F.expr("count_if(r_1d > 0) AS advancers"),
            F.expr("count_if(r_1d < 0) AS decliners"),
            F.expr("count_if(px_63_dma > 0) AS above_63_dma"),
            F.expr("count_if(px_252_dma > 0) AS above_252_dma"),
        )
    )
    cumulative_net_advances = F.expr("sum(advancers - decliners)").over(
        Window.partitionBy("fund_type").orderBy("date")
    )
    return daily_counts.withColumn("advance_decline_line", cumulative_net_advances)
