"""Parsing of the price provider's deliveries into typed bars and rejected rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions.text import (
    is_venue_timestamp,
    extract_ticker,
    parse_venue_date,
    parse_venue_timestamp,
)
from closebell.operators.union import union_all
from closebell.sources import schemas
from closebell.sources.bars import nullify_non_finite


def combine_deliveries(batches: Iterable[DataFrame]) -> DataFrame:
    """Union delivery batches whose columns differ in spelling, order and number.

    ``Stock Splits`` is read as ``stock_splits``. Unknown columns are dropped and missing ones are filled with null.
    """

    def conform_to_schema(batch_df: DataFrame) -> DataFrame:
        renamed_df = batch_df.toDF(
            *(name.lower().replace(" ", "_") for name in batch_df.columns)
        )
        exprs = {
            name: F.col(name) if name in renamed_df.columns else F.lit(None)
            for name in schemas.DELIVERIES.names
        }
        return renamed_df.select(
            *(
                exprs[field.name].try_cast(field.dataType).alias(field.name)
                for field in schemas.DELIVERIES
            )
        )

    conformed_dfs = [conform_to_schema(batch_df) for batch_df in batches]
    if not conformed_dfs:
        raise ValueError("There are no batches to combine")
    return union_all(*conformed_dfs)


def normalise_deliveries(deliveries_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert valid deliveries to bars with both symbol columns, a parsed timestamp and the venue's ``trade_day``.

    Columns in ``passthrough_cols`` are also retained.
    """
    valid_df = deliveries_df.filter(
        F.col("ticker_full").isNotNull() & is_venue_timestamp("date")
    )
    parsed_df = valid_df.withColumns(
        {
            "ticker": extract_ticker("ticker_full"),
            "trade_day": parse_venue_date("date"),
            "date": parse_venue_timestamp("date"),
        }
    )
    return nullify_non_finite(
        parsed_df.select(*schemas.FEED_BARS.names, *passthrough_cols)
    )


def rejected_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Return the raw deliveries that ``normalise_deliveries`` drops, with a rejection ``reason``."""
    reason = F.expr(
        "CASE WHEN ticker_full IS NULL THEN 'no symbol' WHEN date IS NULL THEN 'no date' ELSE 'unreadable date' END"
    )
    return deliveries_df.filter(
        F.col("ticker_full").isNull() | ~is_venue_timestamp("date")
    ).withColumn("reason", reason)
