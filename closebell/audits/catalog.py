"""Catalog audits: changes between versions, price coverage and symbol aliases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions.dates import to_local_date
from closebell.operators.components import connected_components
from closebell.operators.lookup import lookup
from closebell.settings import Settings
from closebell.sources.catalog import get_listing_details, get_distinct_listings

_DETAIL_COLUMNS = ("description", "currency", "fund_type")


def compare_catalogs(old_catalog: DataFrame, new_catalog: DataFrame) -> DataFrame:
    """Return the listings that were ``added``, ``removed`` or ``changed``, with their old and new details."""

    def select_details(catalog: DataFrame, alias: str) -> DataFrame:
        return get_listing_details(catalog).select(
            "ticker_full", F.struct(*_DETAIL_COLUMNS).alias(alias)
        )

    return (
        select_details(old_catalog, "old")
        .join(select_details(new_catalog, "new"), "ticker_full", "full")
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            "ticker_full",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
            *(
                f"{version}.{column} AS {version}_{column}"
                for column in _DETAIL_COLUMNS
                for version in ("old", "new")
            ),
        )
    )


def compute_coverage(
    stored_bars: DataFrame, catalog: DataFrame, settings: Settings
) -> DataFrame:
    """Return each listing's stored date range and ``status``: uncatalogued, empty, stale or current."""
    date_ranges = stored_bars.groupBy("ticker_full").agg(
        F.count("*").alias("bars"),
        to_local_date("min(date)", settings.zone).alias("first_day"),
        to_local_date("max(date)", settings.zone).alias("latest_day"),
    )
    catalog_counts = (
        catalog.filter("ticker_full IS NOT NULL")
        .groupBy("ticker_full")
        .agg(F.count("*").alias("catalog_rows"))
    )
    status = F.expr(f"""
        CASE WHEN catalog_rows = 0 THEN 'uncatalogued'
             WHEN latest_day IS NULL THEN 'empty'
             WHEN days_behind > {settings.stale_after_days} THEN 'stale'
             ELSE 'current' END""")
    return (
        date_ranges.join(catalog_counts, "ticker_full", "full")
        .fillna({"bars": 0, "catalog_rows": 0})
        .select("ticker_full", "bars", "catalog_rows", "first_day", "latest_day")
        .withColumn(
            "days_behind", F.datediff(F.lit(settings.today), "latest_day").cast("long")
        )
        .withColumn("status", status)
    )


def find_alias_groups(legacy_catalog: DataFrame) -> DataFrame:
    """Group listings into connected components, linked by their short and alternative symbols."""
    edges = legacy_catalog.select(
        "ticker_full", F.explode(F.array("ticker", "alt_ticker"))
    )
    components = connected_components(edges).withColumnRenamed("node", "ticker_full")
    members = get_distinct_listings(legacy_catalog).join(
        components, "ticker_full", "left"
    )
    members = members.withColumn("root", F.coalesce("root", "ticker_full"))
    groups = members.groupBy("root").agg(
        F.min("ticker_full").alias("group_symbol"), F.count("*").alias("group_listings")
    )
    return lookup(members, groups, "root").drop("root")
