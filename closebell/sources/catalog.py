"""Parsing and validation of the manually maintained listing catalog, in either CSV layout."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.functions.text import matches
from closebell.operators.selection import first_per_key
from closebell.sources import schemas

# A field is either fully quoted, with inner quotes doubled, or contains no quotes. The quantifiers
# are possessive, so a description of any length is matched without backtracking.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'

# Spark's CSV parser drops some NUL characters, so escape them before parsing and unescape them afterwards.
_ESCAPE_NUL_SQL = "replace(replace({}, '%', '%25'), char(0), '%00')"
_UNESCAPE_NUL_SQL = "replace(replace({}, '%00', char(0)), '%25', '%')"

DETAIL_COLUMNS = ("currency", "description", "fund_type")


@dataclass(frozen=True)
class CatalogLayout:
    """The column layout of a catalog file.

    Attributes:
        input_name: The input table that holds lines in this layout.
        fields: The fields of a line, in order.
        symbol: The field that holds the listing's full symbol.
    """

    input_name: str
    fields: tuple[str, ...]
    symbol: str

    @property
    def columns(self) -> list[str]:
        """The columns of a catalog loaded from this layout."""
        return list(dict.fromkeys([*self.fields, "ticker_full"]))


LAYOUTS = {
    "current": CatalogLayout(
        "catalog_lines", ("ticker", "description", "currency", "fund_type"), "ticker"
    ),
    "legacy": CatalogLayout(
        "legacy_catalog_lines",
        ("ticker", "ticker_full", "currency", "description", "fund_type", "alt_ticker"),
        "ticker_full",
    ),
}


def read_catalog_files(spark: SparkSession, path: str) -> DataFrame:
    """Read catalog files as numbered lines, the input format for parsing and validation."""
    lines_df = spark.read.text(path, wholetext=True).select(
        "_metadata.file_name",
        F.posexplode(F.split("value", r"\r?\n")).alias("index", "line"),
    )
    return lines_df.selectExpr("file_name", "index + 1L AS line_no", "line")


def parse_catalog(lines_df: DataFrame, layout: CatalogLayout) -> DataFrame:
    """Parse each well-formed line into a catalog row. Text is preserved verbatim and empty fields become null."""
    fields = (
        F.expr(_UNESCAPE_NUL_SQL.format(f"fields.{name}")).alias(name)
        for name in layout.fields
    )
    valid_df = (
        _validate_lines(lines_df, layout).filter("reason IS NULL").select(*fields)
    )
    return valid_df.withColumn("ticker_full", F.col(layout.symbol))


def rejected_lines(lines_df: DataFrame, layout: CatalogLayout) -> DataFrame:
    """Return malformed lines with their file name, line number and ``reason``, ignoring headers and blank lines."""
    return (
        _validate_lines(lines_df, layout)
        .filter("reason IS NOT NULL")
        .select(*schemas.REJECTED_LINES.names)
    )


def get_distinct_listings(catalog_df: DataFrame) -> DataFrame:
    """Return the distinct non-null symbols in a catalog."""
    return catalog_df.filter("ticker_full IS NOT NULL").select("ticker_full").distinct()


def get_listing_details(catalog_df: DataFrame) -> DataFrame:
    """Deduplicate by listing, keeping the first row in ascending order of currency, description and fund type."""
    details_df = catalog_df.filter("ticker_full IS NOT NULL").select(
        "ticker_full", *DETAIL_COLUMNS
    )
    return first_per_key(
        details_df, ["ticker_full"], [F.asc_nulls_last(name) for name in DETAIL_COLUMNS]
    )


def _validate_lines(lines_df: DataFrame, layout: CatalogLayout) -> DataFrame:
    """Return data lines with their parsed ``fields`` and a rejection ``reason``, which is null for valid lines.

    The CSV parser silently repairs misplaced quotes, so lines are validated with a regex.
    """
    schema = ", ".join(f"{name} STRING" for name in layout.fields)
    reason = (
        F.when(
            ~matches("line", f"{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+"),
            "misplaced quote",
        )
        .when(
            ~matches(
                "line",
                f"{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{len(layout.fields) - 1}}}",
            ),
            "wrong number of fields",
        )
        .when(F.col(f"fields.{layout.symbol}").isNull(), "no symbol")
    )
    return (
        lines_df.filter("line_no != 1 AND trim(line) != ''")
        .withColumn(
            "fields",
            F.from_csv(F.expr(_ESCAPE_NUL_SQL.format("line")), schema, {"escape": '"'}),
        )
        .withColumn("reason", reason)
    )
