"""Return divergence between listings of the same ticker."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.operators.key_filters import apply_bloom_filter
from closebell.operators.lookup import lookup
from closebell.operators.ranks import compute_exact_medians
from closebell.operators.sequences import find_hot_keys
from closebell.operators.union import union_all
from closebell.storage.scratch import keeps_only_result, materialise

# Above this many returns per ticker, a single day's rows may be too large to sort in one task.
HOT_TICKER_ROWS = 20_000_000

_GROUP_KEY = ["ticker", "day"]


@keeps_only_result
def listing_divergence(
    daily: DataFrame, crowded_above: int = HOT_TICKER_ROWS
) -> DataFrame:
    """Compute each listing's mean and maximum absolute deviation from its ticker's daily median return."""
    returns = materialise(
        daily.filter("ret IS NOT NULL").select(*_GROUP_KEY, "ticker_full", "ret"),
        "returns",
    )
    hot_tickers = materialise(
        find_hot_keys(returns, "ticker", crowded_above), "crowded"
    )
    with_medians = _with_median_by_window(
        apply_bloom_filter(returns, hot_tickers, "ticker", rejects=True)
    )
    if not hot_tickers.isEmpty():
        with_medians = union_all(
            with_medians,
            _with_median_by_join(apply_bloom_filter(returns, hot_tickers, "ticker")),
        )
    return (
        with_medians.filter("listings > 1")
        .groupBy("ticker", "ticker_full")
        .agg(
            F.count("*").alias("days"),
            F.expr("avg(abs(ret - median_ret)) AS mean_gap"),
            F.expr("max(abs(ret - median_ret)) AS max_gap"),
            F.max("listings").alias("max_listings"),
        )
    )


def _with_median_by_window(returns: DataFrame) -> DataFrame:
    """Add the ``listings`` count and ``median_ret`` per ticker and day, using one shuffle and one sort."""
    ordered_window = Window.partitionBy(*_GROUP_KEY).orderBy("ret")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    median = F.expr(
        "avg(IF(2 * place BETWEEN listings AND listings + 2, ret, NULL))"
    ).over(full_window)
    ranked = returns.withColumns(
        {
            "place": F.row_number().over(ordered_window),
            "listings": F.count("*").over(full_window),
        }
    )
    return ranked.filter("listings > 1").withColumn("median_ret", median).drop("place")


def _with_median_by_join(returns: DataFrame) -> DataFrame:
    """Add ``listings`` and ``median_ret`` with a join, to avoid sorting a whole (ticker, day) group in one task."""
    listing_counts = returns.groupBy(_GROUP_KEY).agg(F.count("*").alias("listings"))
    return lookup(
        returns,
        listing_counts.join(
            compute_exact_medians(returns, _GROUP_KEY, ["ret"]), _GROUP_KEY
        ),
        _GROUP_KEY,
    )
