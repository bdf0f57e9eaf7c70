"""Base classes for streams, providing the file source, checkpointing and exactly-once writes.

Historical data can arrive years after its event time, so rows must never be dropped by a watermark.
Streams therefore keep their state in store tables rather than executor memory. Every write in a
micro-batch is tagged with the batch's label, so a batch that Spark replays after a failure skips
the writes it already committed.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from closebell.sources import schemas
from closebell.sources.feed import normalise_deliveries
from closebell.storage.scratch import new_checkpoint_path, temporary_scratch
from closebell.storage.store import Store
from closebell.storage.table import Table


class FeedStream(ABC):
    """A streaming job that incrementally updates a table from deliveries in a landing directory.

    Attributes:
        name: The namespace for the stream's checkpoint and tables within the store.
        compact_every: The number of batches between compactions, which keep small files
            from accumulating.
    """

    name: str
    compact_every = 100

    def __init__(self, store: Store) -> None:
        self.store = store
        self._tables: list[Table] = []

    @abstractmethod
    def process(self, deliveries: DataFrame, label: str) -> None:
        """Process one micro-batch. Must be idempotent for a given label."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current snapshot of the output table."""

    def own_table(self, name: str, schema: StructType, **layout) -> Table:
        """Register and return a table owned by this stream."""
        self._tables.append(
            self.store.table(f"streams/{self.name}/{name}", schema, **layout)
        )
        return self._tables[-1]

    def compact(self) -> None:
        """Compact each table that this stream writes."""
        for table in self._tables:
            table.compact()

    def start(
        self,
        landing: str,
        *,
        every: str | None = None,
        max_files_per_batch: int = 100_000,
    ) -> StreamingQuery:
        """Start streaming the Parquet files in ``landing``, resuming from the checkpoint if there is one.

        ``every`` is the trigger interval, such as ``"5 minutes"``. If it is omitted, the stream
        processes all available files and then stops.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with temporary_scratch():
                self.process(batch, f"{self.name}_{batch_id}")
            if (batch_id + 1) % self.compact_every == 0:
                self.compact()

        return (
            self.store.spark.readStream.schema(schemas.DELIVERIES)
            .option("maxFilesPerTrigger", max_files_per_batch)
            # By default, Spark ignores files more than a week older than the newest one.
            .option("maxFileAge", "36500d")
            .parquet(landing)
            .writeStream.foreachBatch(process_batch)
            .option(
                "checkpointLocation",
                f"{self.store.root}/streams/{self.name}/checkpoint",
            )
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .start()
        )

    def replay(self, path: str, num_batches: int = 3) -> DataFrame:
        """Replay the Parquet table of historical deliveries at ``path`` in batches and return the result.

        Rows are split by arrival time and copied unchanged to a new landing directory. The stream stops
        after each batch and resumes from its checkpoint for the next, simulating periodic scheduled
        runs. To stream a directory in place without copying it, call ``start``.
        """
        deliveries = self.store.spark.read.schema(schemas.DELIVERIES).parquet(path)
        landing = new_checkpoint_path(self.store.spark, "landing")
        for batch in _split_by_arrival(deliveries, num_batches):
            batch.write.mode("append").parquet(landing)
            self.start(landing).awaitTermination()
        return self.result()


def _split_by_arrival(deliveries: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split deliveries into batches of roughly equal size, ordered by arrival time."""
    arrival = F.expr("coalesce(unix_micros(landed_at), 0)")
    probs = [i / num_batches for i in range(1, num_batches)]
    quantiles = (
        deliveries.select(arrival.alias("arrival")).approxQuantile(
            "arrival", probs, 0.01
        )
        if probs
        else []
    )
    bounds = pairwise([-math.inf, *quantiles, math.inf])
    return [
        deliveries.filter((arrival > lower) & (arrival <= upper))
        for lower, upper in bounds
    ]


class UpsertStream(FeedStream):
    """A stream with last-write-wins semantics per bar, so any batch can update earlier results.

    Every valid delivery is appended to a log. Each batch recomputes only the affected results,
    using the latest delivery of each bar in that log.

    Attributes:
        log_order: The log's sort columns, which determine whether scans can skip data by time or by listing.
    """

    log_order = ("ticker_full", "date")

    def __init__(self, store: Store) -> None:
        super().__init__(store)
        self.log = self.own_table(
            "deliveries", schemas.FEED_BARS, sort_by=self.log_order
        )

    def process(self, deliveries: DataFrame, label: str) -> None:
        self.revise(self.log.append(normalise_deliveries(deliveries), label), label)

    @abstractmethod
    def revise(self, batch: DataFrame, label: str) -> None:
        """Update the result with a batch of typed bars that has already been appended to the log."""
