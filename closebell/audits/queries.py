"""Named audit queries over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closebell.audits import backups, bars, catalog
from closebell.reports.prices import read_prices
from closebell.settings import PINNED_SETTINGS, Settings
from closebell.sources.catalog import LAYOUTS, parse_catalog
from closebell.sources.inputs import Inputs
from closebell.storage.store import Store
from closebell.storage.table import rebalance


def catalog_changes(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Report the listings that loading the edited catalog files would add, remove or change."""
    inputs = Inputs(spark, data_dir)
    return catalog.compare_catalogs(
        inputs["ticker_ref"], inputs.edited_catalog(settings)
    )


def listing_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Report each listing's stored date range and whether it is uncatalogued, empty, stale or current."""
    inputs = Inputs(spark, data_dir)
    return catalog.compute_coverage(
        inputs["historical_prices"], inputs["ticker_ref"], settings
    )


def symbol_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the legacy catalog's listings by shared symbol aliases."""
    return catalog.find_alias_groups(
        parse_catalog(
            Inputs(spark, data_dir)["legacy_catalog_lines"], LAYOUTS["legacy"]
        )
    )


def fx_conversion_audit(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Report which prices labelled as GBP were converted and which had a missing or stale FX rate."""
    return bars.audit_conversion(read_prices(spark, data_dir, settings), settings)


def feed_store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored histories with the provider's feed to find those that need a reload."""
    inputs = Inputs(spark, data_dir)
    return bars.reconcile_with_feed(inputs["historical_prices"], inputs.feed())


def approx_traded_listings(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Estimate the number of distinct listings traded in each month and in the trailing 12 months."""
    return bars.estimate_traded_listings(
        Inputs(spark, data_dir)["historical_prices"], settings
    )


def backup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which backups are missing, unlogged, incomplete or restorable."""
    inputs = Inputs(spark, data_dir)
    return backups.audit_backups(inputs["data_backups"], inputs["backup_files"])


def restatement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each backed-up history differs from the currently stored prices."""
    inputs = Inputs(spark, data_dir)
    return backups.measure_restatements(
        inputs["historical_prices"], inputs["data_backups"], inputs["backup_files"]
    )
