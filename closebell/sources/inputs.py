"""Read-only access to a folder of input tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from closebell.settings import Settings
from closebell.sources import schemas
from closebell.sources.catalog import LAYOUTS, parse_catalog
from closebell.sources.feed import normalise_deliveries
from closebell.storage.folders import Folder

INPUT_SCHEMAS = {
    "historical_prices": schemas.BARS,
    "provider_bars": schemas.DELIVERIES,
    "ticker_ref": schemas.CATALOG,
    "catalog_lines": schemas.CATALOG_LINES,
    "legacy_catalog_lines": schemas.CATALOG_LINES,
    "archive_batches": schemas.ARCHIVE_FILES,
    "fetch_requests": schemas.FETCH_REQUESTS,
    "data_backups": schemas.AUDIT_LOG,
    "backup_files": schemas.BACKUP_FILES,
    "volatility_specs": schemas.VOLATILITY_SPECS,
}


@dataclass(frozen=True)
class Inputs:
    """Reader for the tables in ``folder``, each a Parquet file or folder named ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def has(self, name: str) -> bool:
        """Return whether a table exists in the folder."""
        return Folder(self.spark, str(self.folder)).holds(f"{name}.parquet")

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(self.path(name))

    def catalog_lines(self, settings: Settings) -> DataFrame:
        """Read the raw catalog lines for the configured layout."""
        return self[LAYOUTS[settings.catalog_layout].input_name]

    def edited_catalog(self, settings: Settings) -> DataFrame:
        """Parse the current catalog files into the catalog that the next run will load."""
        return parse_catalog(
            self.catalog_lines(settings), LAYOUTS[settings.catalog_layout]
        )

    def feed(self) -> DataFrame:
        """Read the provider's valid deliveries as typed bars."""
        return normalise_deliveries(self["provider_bars"])
