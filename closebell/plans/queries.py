"""Named read-only queries that plan a run from a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closebell.plans import requests
from closebell.settings import PINNED_SETTINGS, Settings
from closebell.sources.archive import Archive
from closebell.sources.inputs import Inputs
from closebell.sources.schemas import REQUEST_KEY


def missing_ranges(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return the date range to fetch for each catalogued listing, starting after its latest stored day."""
    inputs = Inputs(spark, data_dir)
    return requests.missing_ranges(
        inputs.edited_catalog(settings), inputs["historical_prices"], settings
    )


def full_reload_ranges(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return the date ranges for a full reload: the entire lookback period, regardless of stored data."""
    inputs = Inputs(spark, data_dir)
    return requests.missing_ranges(
        inputs.edited_catalog(settings),
        inputs["historical_prices"],
        settings,
        full=True,
    )


def aligned_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user requests aligned to weekdays, each with a status of ``invalid``, ``skip`` or ``fetch``."""
    aligned_df = requests.align_requests(Inputs(spark, data_dir)["fetch_requests"])
    return aligned_df.select("request_id", *REQUEST_KEY, "status")


def requested_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed bars covered by at least one user request."""
    inputs = Inputs(spark, data_dir)
    return requests.filter_bars_in_ranges(
        inputs.feed(), requests.get_ranges_to_fetch(inputs["fetch_requests"])
    )


def interior_gap_requests(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return fetch requests for gaps within stored histories, which the daily run never backfills."""
    return requests.find_interior_gaps(
        Inputs(spark, data_dir)["historical_prices"], settings
    )
