"""Explicit schemas for the input and stored tables. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

STRING = StringType()
DOUBLE = DoubleType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
TIMESTAMP_NTZ = TimestampNTZType()


def columns(*leading_fields: StructField, **column_types: DataType) -> StructType:
    """Build a schema from ``leading_fields``, followed by one nullable field per keyword argument."""
    return StructType(
        [
            *leading_fields,
            *(StructField(name, data_type) for name, data_type in column_types.items()),
        ]
    )


BAR_KEY = ["ticker_full", "date"]
BACKUP_KEY = ["ticker_full", "backup_save_path"]
REQUEST_KEY = ["ticker_full", "start_date", "end_date"]

BAR_VALUES = columns(
    open=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    close=DOUBLE,
    volume=LONG,
    dividends=DOUBLE,
    stock_splits=DOUBLE,
)
BARS = columns(*columns(ticker=STRING, ticker_full=STRING, date=TIMESTAMP), *BAR_VALUES)

DELIVERIES = columns(
    *columns(ticker_full=STRING, date=STRING),
    *BAR_VALUES,
    capital_gains=DOUBLE,
    landed_at=TIMESTAMP,
)
REJECTED_DELIVERIES = columns(*DELIVERIES, reason=STRING)
FEED_BARS = columns(*BARS, trade_day=DATE, landed_at=TIMESTAMP)

CATALOG_LINES = columns(file_name=STRING, line_no=LONG, line=STRING)
REJECTED_LINES = columns(*CATALOG_LINES, reason=STRING)
CATALOG = columns(
    ticker=STRING,
    description=STRING,
    currency=STRING,
    fund_type=STRING,
    ticker_full=STRING,
)
STORED_CATALOG = columns(*CATALOG, alt_ticker=STRING)

ARCHIVE_FILES = columns(
    path=STRING,
    ticker_full=STRING,
    start_date=DATE,
    end_date=DATE,
    saved_at=TIMESTAMP,
    content=STRING,
)
ARCHIVED_BARS = columns(*BARS, start_date=DATE, end_date=DATE, saved_at=TIMESTAMP)
FETCH_REQUESTS = columns(
    request_id=LONG,
    ticker_full=STRING,
    start_date=DATE,
    end_date=DATE,
    requested_at=TIMESTAMP,
)

AUDIT_LOG = columns(
    ticker_full=STRING, create_timestamp=TIMESTAMP, backup_save_path=STRING
)
MANIFESTS = columns(
    ticker_full=STRING,
    first_day=DATE,
    last_day=DATE,
    stored_rows=LONG,
    backup_rows=LONG,
    create_timestamp=TIMESTAMP,
    backup_save_path=STRING,
)
BACKUP_FILES = columns(backup_save_path=STRING, content=STRING)

VOLATILITY_SPECS = columns(
    spec_name=STRING, lag_rows=IntegerType(), window_rows=IntegerType()
)

METRICS = columns(job=STRING, run_time=TIMESTAMP, metric=STRING, value=DOUBLE)
