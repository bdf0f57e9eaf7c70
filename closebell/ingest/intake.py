"""Ingest catalog lines and feed rows into a store, quarantining malformed records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.operators.union import union_all
from closebell.session import run_concurrently
from closebell.settings import Settings
from closebell.sources.catalog import LAYOUTS, parse_catalog, rejected_lines
from closebell.sources.feed import rejected_deliveries
from closebell.storage.store import Store
from closebell.storage.table import rebalance


def load_catalog(store: Store, lines: DataFrame, settings: Settings) -> DataFrame:
    """Overwrite the catalog and rejected-lines tables, and return the catalog as written."""
    layout = LAYOUTS[settings.catalog_layout]
    run_concurrently(
        store.spark,
        lambda: store.rejected_lines.replace(rejected_lines(lines, layout)),
        lambda: store.catalog.replace(
            parse_catalog(lines, layout).to(store.catalog.schema)
        ),
    )
    return store.catalog.read().select(layout.columns)


def quarantine_invalid_deliveries(store: Store, deliveries: DataFrame) -> None:
    """Incrementally update the rejected-deliveries table.

    The latest rejected ``landed_at`` is the watermark. Older deliveries were validated by a previous run and are skipped.
    """
    existing_rejects = store.rejected_deliveries.read()
    watermark = (
        existing_rejects.agg(F.unix_micros(F.max("landed_at"))).first()[0]
        if store.rejected_deliveries.version()
        else None
    )
    needs_validation = F.expr(
        "true"
        if watermark is None
        else f"landed_at >= timestamp_micros({watermark}) OR landed_at IS NULL"
    )
    all_rejects = union_all(
        existing_rejects.filter(~needs_validation),
        rejected_deliveries(deliveries.filter(needs_validation)).to(
            existing_rejects.schema
        ),
    )
    store.rejected_deliveries.replace(rebalance(all_rejects))
