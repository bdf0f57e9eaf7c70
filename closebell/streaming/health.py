"""Data quality metrics for the feed, aggregated by arrival date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions.dates import (
    HOUR_MICROS,
    micros_between,
    to_utc_date,
    floor_to_hours,
)
from closebell.operators.key_filters import apply_bloom_filter
from closebell.operators.union import union_all
from closebell.sources.bars import filter_to_batch_time_range
from closebell.sources.feed import normalise_deliveries
from closebell.sources.schemas import BAR_KEY, LONG, DATE, TIMESTAMP, STRING, columns
from closebell.storage.store import Store
from closebell.streaming.feed_stream import FeedStream

LATE_AFTER_HOURS = 48

_ARRIVAL_SCHEMA = columns(
    ticker_full=STRING, date=TIMESTAMP, landed_at=TIMESTAMP, batch=STRING
)
_HEALTH_SCHEMA = columns(
    landing_day=DATE,
    deliveries=LONG,
    rejected=LONG,
    first_deliveries=LONG,
    redeliveries=LONG,
    late=LONG,
    max_delay_hours=LONG,
)
_COUNTER_COLUMNS = [
    "deliveries",
    "rejected",
    "first_deliveries",
    "redeliveries",
    "late",
]


class FeedHealthStream(FeedStream):
    """Counts deliveries, rejected rows, redeliveries and late bars per UTC arrival date.

    Each batch increments the counts in the table. Historical state is needed only to distinguish
    first deliveries from redeliveries, and only for the bars in the batch.
    """

    name = "health"

    def __init__(self, store: Store) -> None:
        super().__init__(store)
        self._arrivals = self.own_table(
            "arrivals", _ARRIVAL_SCHEMA, cluster_by=["date", "ticker_full"]
        )
        self.table = self.own_table("feed_health", _HEALTH_SCHEMA)

    def process(self, deliveries: DataFrame, label: str) -> None:
        accepted = self._arrivals.append(
            normalise_deliveries(deliveries).withColumn("batch", F.lit(label)), label
        )
        prior_arrivals = filter_to_batch_time_range(
            self._arrivals.read().filter(F.col("batch") != label), accepted
        )
        # Count every row as rejected, then use offsetting deltas to reclassify valid rows as
        # redeliveries and each bar's earliest arrival as a first delivery.
        deltas = [
            deliveries.selectExpr("landed_at", "1 AS deliveries", "1 AS rejected"),
            _compute_delays(accepted).selectExpr(
                "*", "-1 AS rejected", "1 AS redeliveries"
            ),
            _first_delivery_deltas(accepted, prior_arrivals).selectExpr(
                "*", "-first_deliveries AS redeliveries"
            ),
        ]
        dated_deltas = (
            delta.withColumn("landing_day", to_utc_date("landed_at"))
            for delta in deltas
        )
        combined = union_all(self.table.read(), *dated_deltas, fill_missing=True)
        totals = combined.groupBy("landing_day").agg(
            *(
                F.expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in _COUNTER_COLUMNS
            ),
            F.max("max_delay_hours").alias("max_delay_hours"),
        )
        self.table.replace(totals, label)

    def result(self) -> DataFrame:
        return self.table.read()


def _compute_delays(accepted: DataFrame) -> DataFrame:
    return accepted.withColumn("delay", micros_between("date", "landed_at")).select(
        "landed_at",
        F.expr(f"int(delay > {LATE_AFTER_HOURS * HOUR_MICROS}) AS late"),
        floor_to_hours("delay").alias("max_delay_hours"),
    )


def _first_delivery_deltas(accepted: DataFrame, prior_arrivals: DataFrame) -> DataFrame:
    """Emit +1 for each bar's new earliest arrival and -1 for the arrival it supersedes, if any.

    Uses a union and aggregation instead of a join. Arrivals compress so well that Spark would
    underestimate their size and broadcast millions of rows.
    """
    combined = union_all(
        accepted.selectExpr(*BAR_KEY, "landed_at AS first_now"),
        apply_bloom_filter(prior_arrivals, accepted, "ticker_full").selectExpr(
            *BAR_KEY, "landed_at AS first_before"
        ),
        fill_missing=True,
    )
    return (
        combined.groupBy(BAR_KEY)
        .agg(*(F.min(name).alias(name) for name in ("first_now", "first_before")))
        .filter("first_before IS NULL OR first_now < first_before")
        .selectExpr(
            "stack(2, first_now, 1, first_before, -1) AS (landed_at, first_deliveries)"
        )
        .filter("landed_at IS NOT NULL")
    )
