"""The price store: all tables maintained by the jobs, under one root directory."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closebell.sources import schemas
from closebell.sources.archive import Archive
from closebell.sources.bars import nullify_non_finite
from closebell.sources.inputs import Inputs
from closebell.storage.scratch import new_checkpoint_path
from closebell.storage.table import Table

METRICS_VIEW = "job_metrics"


class Store:
    """The tables under ``root``. All state is persisted there, so any job can reopen the store.

    Attributes:
        prices: The daily bars of every listing.
        catalog: The listings to track, as last loaded.
        audit_log: One row per backed-up price history.
        manifests: The date range and row counts of each history in backups written by this library.
        archive_files: Provider responses archived as CSV text.
        archive_bars: Provider responses archived by this library as typed rows.
        rejected_lines: Catalog lines that failed to parse in the last load.
        rejected_deliveries: Feed rows that no refresh could parse.
        metrics: Metrics reported by jobs, such as row counts and accuracies.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.prices = self.table(
            "historical_prices",
            schemas.BARS,
            key=["ticker_full"],
            sort_by=schemas.BAR_KEY,
        )
        self.catalog = self.table("ticker_ref", schemas.STORED_CATALOG)
        self.audit_log = self.table("data_backups", schemas.AUDIT_LOG)
        self.manifests = self.table("backup_manifests", schemas.MANIFESTS)
        self.archive_files = self.table("archive_batches", schemas.ARCHIVE_FILES)
        self.archive_bars = self.table("archived_bars", schemas.ARCHIVED_BARS)
        self.rejected_lines = self.table("rejected_lines", schemas.REJECTED_LINES)
        self.rejected_deliveries = self.table(
            "rejected_deliveries", schemas.REJECTED_DELIVERIES
        )
        self.metrics = self.table(METRICS_VIEW, schemas.METRICS)

    @classmethod
    def empty(cls, spark: SparkSession) -> Store:
        """Create an empty store in shared scratch storage."""
        return cls(spark, new_checkpoint_path(spark, "store"))

    @classmethod
    def working_copy(cls, inputs: Inputs) -> Store:
        """Create a store in shared scratch storage, initialised from the input tables."""
        store = cls.empty(inputs.spark)
        store.adopt(inputs)
        return store

    def adopt(self, inputs: Inputs) -> None:
        """Initialise each missing table as a shallow clone of the input table with the same name, if any."""
        for table in (self.prices, self.catalog, self.audit_log, self.archive_files):
            name = table.path.rpartition("/")[2]
            if inputs.has(name) and not table.version():
                table.clone(inputs.path(name))

    def table(self, name: str, schema: StructType, **layout) -> Table:
        """Return a table in this store, forwarding ``layout`` to ``Table``."""
        return Table(self.spark, f"{self.root}/{name}", schema, **layout)

    def bars(self) -> DataFrame:
        """Read the price table, replacing NaN and infinite values with null."""
        return nullify_non_finite(self.prices.read())

    def archive(self) -> Archive:
        """Return the current snapshot of the archive."""
        return Archive(self.archive_files.read(), self.archive_bars.read())

    def report(
        self, job: str, run_time: datetime, metrics: Mapping[str, float | None]
    ) -> None:
        """Append a job's metrics to the metrics table and register it as the ``job_metrics`` temp view."""
        map_args = (
            arg
            for name, value in metrics.items()
            for arg in (F.lit(name), F.lit(value).cast("double"))
        )
        df = self.spark.range(1, numPartitions=1).select(
            F.explode(F.create_map(*map_args)).alias("metric", "value")
        )
        self.metrics.append(
            df.withColumns({"job": F.lit(job), "run_time": F.lit(run_time)})
        )
        self.metrics.read().createOrReplaceTempView(METRICS_VIEW)
