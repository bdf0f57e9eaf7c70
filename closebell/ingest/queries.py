"""Named queries that load and maintain prices from a folder of input tables.

Each query runs its job on a working copy of the store in the shared scratch folder, so the input
folder is never modified. To run a job on a persistent store, call it with ``Store(spark, root)`` instead.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.ingest import adjustments, intake, maintenance
from closebell.operators.key_filters import apply_bloom_filter
from closebell.operators.lookup import lookup
from closebell.plans.requests import get_ranges_to_fetch
from closebell.settings import PINNED_SETTINGS, Settings
from closebell.sources.bar_files import parse_bar_lines, parse_archive_files
from closebell.sources.bars import deduplicate
from closebell.sources.catalog import get_distinct_listings
from closebell.sources.inputs import Inputs
from closebell.storage.scratch import keeps_only_result, materialise, temporary_scratch
from closebell.storage.store import Store


def _get_refresh_inputs(
    inputs: Inputs, settings: Settings
) -> tuple[DataFrame, DataFrame, Settings]:
    """Return the catalog lines, provider bars and settings that every refresh job requires."""
    return inputs.catalog_lines(settings), inputs["provider_bars"], settings


def catalog_load(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Rebuild and return the catalog table from the manually edited CSV lines."""
    return intake.load_catalog(
        Store.empty(spark), Inputs(spark, data_dir).catalog_lines(settings), settings
    )


def legacy_catalog_load(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Rebuild and return the catalog table from CSV lines in the legacy six-column layout."""
    return catalog_load(spark, data_dir, replace(settings, catalog_layout="legacy"))


def normalised_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed provider deliveries and return the rest as typed bars."""
    inputs = Inputs(spark, data_dir)
    intake.quarantine_invalid_deliveries(Store.empty(spark), inputs["provider_bars"])
    return inputs.feed()


def archived_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all parseable bars from the archived CSV files."""
    return parse_archive_files(Inputs(spark, data_dir)["archive_batches"])


def deduplicated_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate stored bars by listing and timestamp. All reports build on this result."""
    return deduplicate(Inputs(spark, data_dir)["historical_prices"])


def archive_replay(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Serve user requests from the archive where possible, and fetch and archive the rest."""
    inputs = Inputs(spark, data_dir)
    ranges = get_ranges_to_fetch(inputs["fetch_requests"])
    return maintenance.serve_requests(
        Store.working_copy(inputs), ranges, inputs.feed(), settings.run_time
    )


def append_new_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full feed, verify that the load is idempotent, and return the appended bars."""
    inputs = Inputs(spark, data_dir)
    store = Store.working_copy(inputs)
    appended_bars = maintenance.append_new(store, inputs.feed())
    if not maintenance.append_new(store, inputs.feed()).isEmpty():
        raise RuntimeError(
            "Loading the same feed again added rows; it may have changed meanwhile"
        )
    return appended_bars


def upsert_revised_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed by key so that corrections replace stored bars, and return the price table."""
    inputs = Inputs(spark, data_dir)
    return maintenance.upsert(Store.working_copy(inputs), inputs.feed())


def gap_backfill(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return the bars that backfill gaps in stored histories, where the feed is still consistent with them."""
    inputs = Inputs(spark, data_dir)
    return maintenance.fill_gaps(Store.working_copy(inputs), inputs.feed(), settings)


def purge_dropped_listings(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Delete listings that are no longer in the catalog and return the price table."""
    inputs = Inputs(spark, data_dir)
    store = Store.working_copy(inputs)
    maintenance.purge_uncatalogued(store, inputs.edited_catalog(settings))
    return store.bars()


def rebuild_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the price table using only the archived provider responses."""
    store = Store.empty(spark)
    store.archive_files.clone(Inputs(spark, data_dir).path("archive_batches"))
    return maintenance.rebuild_from_archive(store)


def dividend_back_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust stored closes for dividends that the feed has since delivered."""
    inputs = Inputs(spark, data_dir)
    return adjustments.adjust_for_dividends(inputs["historical_prices"], inputs.feed())


def split_adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust stored closes to remove discontinuities caused by stock splits."""
    return adjustments.adjust_for_splits(Inputs(spark, data_dir)["historical_prices"])
