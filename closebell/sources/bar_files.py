"""Readers and parsers for CSV bar files with varying headers, stored as one file per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.functions.text import (
    try_parse_double,
    is_venue_timestamp,
    matches,
    extract_ticker,
    parse_venue_timestamp,
    try_parse_long,
)
from closebell.sources import schemas
from closebell.sources.bars import nullify_non_finite

_BAR_FILE_COLUMNS = ["date", *schemas.BAR_VALUES.names]


# File names in a listing's folder encode the requested date range (archives) or the first and last day (backups).
_ARCHIVE_NAME_PATTERN = r"\d{8}_\d{8}\.csv"
_BACKUP_NAME_PATTERN = r"\d{4}-\d\d-\d\d_\d{4}-\d\d-\d\d\.csv"


def read_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<folder>/<listing>/<start>_<end>.csv`` files (yyyyMMdd dates) as the archive input table."""
    files_df = _read_listing_files(spark, folder, _ARCHIVE_NAME_PATTERN).withColumns(
        {
            "start_date": F.expr("to_date(substr(file_name, 1, 8), 'yyyyMMdd')"),
            "end_date": F.expr("to_date(substr(file_name, 10, 8), 'yyyyMMdd')"),
        }
    )
    return files_df.select(schemas.ARCHIVE_FILES.names)


def read_backup_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<folder>/<listing>/<first>_<last>.csv`` files (yyyy-MM-dd dates) as the backup input table."""
    return _read_listing_files(spark, folder, _BACKUP_NAME_PATTERN).selectExpr(
        "path AS backup_save_path", "content"
    )


def _read_listing_files(
    spark: SparkSession, folder: str, name_pattern: str
) -> DataFrame:
    files_df = spark.read.text(
        folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.csv"
    ).selectExpr(
        "url_decode(replace(split_part(_metadata.file_path, '/', -2), '+', '%2B')) AS ticker_full",
        "_metadata.file_name",
        "_metadata.file_modification_time AS saved_at",
        "value AS content",
    )
    path = F.concat_ws("/", F.lit(folder.rstrip("/")), "ticker_full", "file_name")
    return files_df.filter(matches("file_name", name_pattern)).withColumn("path", path)


def parse_bar_files(files_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the ``parse_bar_lines`` rows that have a valid date, with that date parsed as a timestamp."""
    valid_df = parse_bar_lines(files_df, *passthrough_cols).filter(
        is_venue_timestamp("date")
    )
    return nullify_non_finite(
        valid_df.withColumn("date", parse_venue_timestamp("date"))
    )


def parse_bar_lines(files_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse each file's ``content`` into one row per line, with ``passthrough_cols``, the raw date and the bar values.

    Columns are matched by name, ignoring case and treating spaces as underscores. Lines whose
    field count differs from the header's, as in a truncated file, are skipped.
    """
    quoted_names = ", ".join(f"'{name}'" for name in _BAR_FILE_COLUMNS)
    with_header_df = files_df.withColumn(
        "_header",
        F.expr(
            r"split(replace(lower(substring_index(content, '\n', 1)), ' ', '_'), ',')"
        ),
    ).selectExpr(
        *passthrough_cols,
        "content",
        "size(_header) AS _width",
        f"transform(array({quoted_names}), name -> int(array_position(_header, name)) - 1) AS _places",
    )
    lines_df = (
        with_header_df.selectExpr(
            *passthrough_cols,
            "_width",
            "_places",
            r"posexplode(split(content, '\n')) AS (_index, _line)",
        ).filter("_index > 0")
        # A generator splits each line once; a projection would be inlined into every filter below.
        .withColumn("_fields", F.expr("explode(array(split(_line, ',')))"))
    )
    raw_fields_df = lines_df.filter("size(_fields) = _width").selectExpr(
        *passthrough_cols,
        *(
            f"get(_fields, _places[{i}]) AS {name}"
            for i, name in enumerate(_BAR_FILE_COLUMNS)
        ),
    )
    value_exprs = {name: try_parse_double(name) for name in schemas.BAR_VALUES.names}
    return raw_fields_df.withColumns(value_exprs | {"volume": try_parse_long("volume")})


def parse_archive_files(files_df: DataFrame) -> DataFrame:
    """Parse archived provider responses into bars, keeping the request key on each bar."""
    bars_df = parse_bar_files(files_df, *schemas.REQUEST_KEY, "saved_at")
    return bars_df.withColumn("ticker", extract_ticker("ticker_full")).select(
        *schemas.ARCHIVED_BARS.names
    )
