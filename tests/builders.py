"""Builders for small test tables. All funds, symbols and prices are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from closebell.sources import schemas


def utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def build_arrow_table(
    rows: Iterable[Mapping | Sequence], schema: StructType
) -> pa.Table:
    """Build an Arrow table with the given schema from dicts or tuples. Missing fields are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def build_dataframe(
    spark: SparkSession, rows: Iterable[Mapping | Sequence], schema: StructType | str
) -> DataFrame:
    """Build a DataFrame from dicts or tuples. The schema may be a DDL string."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(build_arrow_table(rows, schema), schema)


def collect_records(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect a DataFrame as dicts, with timestamps in UTC."""
    return (df.orderBy(*order_by) if order_by else df).toArrow().to_pylist()


def values(df: DataFrame, column: str, *order_by: str) -> list:
    """Collect one column as a list, sorted by that column by default."""
    return [row[column] for row in collect_records(df, *(order_by or [column]))]


def make_bar(
    symbol: str,
    timestamp: str | datetime | None,
    close: float | None = 100.0,
    **overrides,
) -> dict:
    """Build a stored bar with nonzero volume and identical open, high, low and close prices."""
    return {
        "ticker": symbol.partition(".")[0],
        "ticker_full": symbol,
        "date": utc(timestamp) if isinstance(timestamp, str) else timestamp,
        **dict.fromkeys(("open", "high", "low", "close"), close),
        "volume": 10,
        "dividends": 0.0,
        "stock_splits": 0.0,
    } | overrides


def make_daily_bars(
    symbol: str, first_day: str, closes: Iterable[float | None]
) -> list[dict]:
    """Build one bar per calendar day, at midnight UTC."""
    return [
        make_bar(symbol, utc(first_day) + timedelta(days=index), close)
        for index, close in enumerate(closes)
    ]


def make_raw_bar(
    symbol: str | None, day: str, close: float | None = 100.0, **overrides
) -> dict:
    """Build a raw provider bar for an exchange in UTC, with an arrival time on the same evening."""
    delivery_fields = {
        "ticker_full": symbol,
        "date": f"{day} 00:00:00+00:00",
        "landed_at": utc(f"{day} 20:30"),
    }
    return make_bar("", None, close) | delivery_fields | overrides


def make_listing(
    symbol: str,
    currency: str | None = "GBP",
    description: str | None = "Fund",
    fund_type="shares",
) -> dict:
    """Build a catalog row."""
    return dict(
        zip(
            schemas.CATALOG.names,
            (symbol, description, currency, fund_type, symbol),
            strict=True,
        )
    )


def number_catalog_lines(
    lines: Iterable[str], file_name: str = "funds.csv"
) -> list[tuple]:
    """Prepend a header and return ``(file_name, line_number, line)`` tuples."""
    return [
        (file_name, line_number, line)
        for line_number, line in enumerate(["the,header,is,skipped", *lines], 1)
    ]


def catalog_lines(spark: SparkSession, *symbols: str) -> DataFrame:
    """Build a DataFrame of catalog file lines for the given symbols."""
    return build_dataframe(
        spark,
        number_catalog_lines(f"{symbol},Fund,GBP,shares" for symbol in symbols),
        schemas.CATALOG_LINES,
    )
