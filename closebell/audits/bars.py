"""Data quality checks for stored bars: validation, currency conversion and feed reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from closebell.functions.dates import HOUR_MICROS, to_local_date, floor_to_hours
from closebell.functions.numeric import positive_ratio
from closebell.settings import Settings
from closebell.sources import schemas
from closebell.sources.bars import (
    deduplicate,
    get_latest_deliveries,
    nullify_non_finite,
)
from closebell.storage.store import Store
from closebell.storage.table import Table

_ALL_PRICES_NOT_NULL = (
    "open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL"
)

# SQL predicates that flag a stored row as invalid, keyed by the reported fault name.
FAULT_CONDITIONS = {
    "undated": "date IS NULL",
    "missing_price": f"NOT ({_ALL_PRICES_NOT_NULL})",
    "non_positive_price": "least(open, high, low, close) <= 0",
    "broken_range": f"{_ALL_PRICES_NOT_NULL} AND (least(open, close) < low OR greatest(open, close) > high)",
}
_IS_INVALID = " OR ".join(f"({condition})" for condition in FAULT_CONDITIONS.values())

# A HyperLogLog sketch with 2 ** 14 registers estimates distinct counts with a standard error below 1%.
_HLL_LG_CONFIG_K = 14


def get_quarantine_table(store: Store) -> Table:
    """Return the store's quarantine table for invalid bars."""
    return store.table(
        "quarantined_bars",
        schemas.columns(*schemas.BARS, faults=ArrayType(schemas.STRING)),
    )


def find_invalid_bars(stored_bars: DataFrame) -> DataFrame:
    """Return the invalid rows, with a ``faults`` array naming the checks each one failed."""
    fault_names_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)"
        for name, condition in FAULT_CONDITIONS.items()
    )
    return (
        nullify_non_finite(stored_bars)
        .filter(_IS_INVALID)
        .withColumn("faults", F.expr(f"array_compact(array({fault_names_sql}))"))
    )


def count_faults(stored_bars: DataFrame) -> DataFrame:
    """Count the rows with each fault, untraded rows and duplicate bars (``surplus``) per ticker."""
    conditions = {
        "bars": "true",
        **FAULT_CONDITIONS,
        "untraded": "coalesce(volume, 0) <= 0",
        "faulty": _IS_INVALID,
    }
    counts_per_bar = (
        nullify_non_finite(stored_bars)
        .groupBy("ticker", *schemas.BAR_KEY)
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in conditions.items()
            )
        )
    )
    bar_count, undated_count, *other_counts = (
        F.sum(name).alias(name) for name in conditions
    )
    duplicate_count = F.expr("sum(IF(date IS NULL, 0, bars - 1)) AS surplus")
    return counts_per_bar.groupBy("ticker").agg(
        bar_count, undated_count, duplicate_count, *other_counts
    )


def audit_conversion(
    prices: DataFrame, settings: Settings, stale_after_hours: int = 96
) -> DataFrame:
    """Count each listing's prices by FX status: base currency, converted, or a missing, null or stale rate."""
    status = (
        F.when(F.col("currency") == settings.base_currency, "base")
        .when(F.isnull("age"), "no_rate")
        .when(F.isnull("rate"), "null_rate")
        .when(F.col("age") > stale_after_hours * HOUR_MICROS, "stale_rate")
        .otherwise("converted")
    )
    return (
        prices.withColumn("age", F.expr("instant - rate_instant"))
        .groupBy("ticker_full", status.alias("status"), "currency")
        .agg(
            F.count("*").alias("bars"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            floor_to_hours("max(age)").alias("max_age_hours"),
        )
    )


def reconcile_with_feed(
    stored_bars: DataFrame, feed: DataFrame, tolerance: float = 0.0001
) -> DataFrame:
    """Count each listing's unmatched bars and the closes that differ by more than the relative tolerance."""
    stored_closes = deduplicate(stored_bars).selectExpr(
        *schemas.BAR_KEY, "close AS ours", "true AS is_stored"
    )
    feed_closes = get_latest_deliveries(feed).selectExpr(
        *schemas.BAR_KEY, "close AS theirs", "true AS is_fed"
    )
    is_mismatch = f"isnull(ours) != isnull(theirs) OR abs(theirs - ours) > {tolerance!r}D * abs(ours)"
    return (
        stored_closes.join(feed_closes, schemas.BAR_KEY, "full")
        .withColumn(
            "differs_at",
            F.expr(f"IF(is_stored AND is_fed AND ({is_mismatch}), date, NULL)"),
        )
        .groupBy("ticker_full")
        .agg(
            F.expr("count_if(is_fed IS NULL) AS only_stored"),
            F.expr("count_if(is_stored IS NULL) AS only_feed"),
            F.expr("count_if(is_stored AND is_fed) AS matched"),
            F.count("differs_at").alias("differing"),
            F.min("differs_at").alias("first_differing"),
            F.max("differs_at").alias("last_differing"),
            F.median(positive_ratio("theirs", "ours")).alias("median_ratio"),
        )
    )


def estimate_traded_listings(stored_bars: DataFrame, settings: Settings) -> DataFrame:
    """Count traded bars per month, and estimate distinct listings for the month and the trailing 12 months.

    The bars are scanned once to build a HyperLogLog sketch per month. The 12-month estimate merges those sketches.
    """
    monthly_sketches = (
        stored_bars.filter("date IS NOT NULL AND volume > 0")
        .groupBy(F.trunc(to_local_date("date", settings.zone), "month").alias("month"))
        .agg(
            F.count("*").alias("bars"),
            F.hll_sketch_agg(F.xxhash64("ticker_full"), _HLL_LG_CONFIG_K).alias(
                "sketch"
            ),
        )
    )
    return (
        monthly_sketches.withColumn("age", F.expr("explode(sequence(0, 11))"))
        .groupBy(F.expr("add_months(month, age) AS month_start"))
        .agg(
            F.expr("max(IF(age = 0, bars, NULL)) AS bars"),
            F.expr("max(IF(age = 0, hll_sketch_estimate(sketch), NULL)) AS listings"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS listings_12m"),
        )
        .filter("bars IS NOT NULL")
    )
