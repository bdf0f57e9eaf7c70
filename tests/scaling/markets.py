"""Synthetic market data with random prices that compress as poorly as real prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.sources import schemas
from closebell.storage.scratch import materialise
from tests.test_costs import generate_market


def generate_noisy_market(
    session: SparkSession, num_listings: int, num_days: int
) -> tuple[DataFrame, DataFrame]:
    """Return materialised bars with random prices and their catalog. The first listing is the risk-free fund."""
    bars, catalog = generate_market(
        session, num_listings, num_days, "IF(n = 0, 'ERNS', format_string('F%05d', n))"
    )
    prices = {
        name: 100 + F.rand(seed)
        for seed, name in zip(range(0, 40, 10), ("open", "high", "low", "close"))
    }
    return materialise(bars.withColumns(prices), "bars"), materialise(
        catalog, "catalog"
    )


def to_raw_bars(bars: DataFrame) -> DataFrame:
    """Convert bars to the provider's raw schema, using each bar's timestamp as its arrival time."""
    date_string = F.expr(
        "concat(date_from_unix_date(int(unix_seconds(date) DIV 86400)), ' 00:00:00+00:00')"
    )
    raw_bars = bars.withColumns(
        {"landed_at": F.col("date"), "date": date_string, "capital_gains": F.lit(0.0)}
    )
    return materialise(raw_bars.select(schemas.DELIVERIES.names), "deliveries")
