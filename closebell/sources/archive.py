"""Archive of provider responses, used to avoid fetching the same date range twice."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.operators.key_filters import apply_bloom_filter
from closebell.operators.lookup import lookup
from closebell.operators.union import union_all
from closebell.sources.bar_files import parse_archive_files
from closebell.sources.schemas import REQUEST_KEY


@dataclass(frozen=True)
class Archive:
    """Archived responses, keyed by request: listing, start date and exclusive end date.

    Attributes:
        files: Responses stored as one CSV string per request. These responses may be empty.
        rows: Responses stored as typed bars. New responses use this format because it needs
            no parsing and never collects a request's bars into a single value.
    """

    files: DataFrame
    rows: DataFrame | None = None

    def mark(self, requests_df: DataFrame) -> DataFrame:
        """Add ``is_archived``, true on an exact request key match. A wider archived date range does not match."""
        archived_keys_df = self.files.select(REQUEST_KEY)
        if self.rows is not None:
            archived_keys_df = union_all(
                archived_keys_df, self.rows.select(REQUEST_KEY)
            )
        flags_df = archived_keys_df.distinct().withColumn("is_archived", F.lit(True))
        return requests_df.join(flags_df, REQUEST_KEY, "left").fillna(
            {"is_archived": False}
        )

    def bars(self, requests_df: DataFrame | None = None) -> DataFrame:
        """Return the archived bars for the given requests, or all bars by default. Only requested files are parsed."""

        def filter_to_requests(archived_df: DataFrame) -> DataFrame:
            if requests_df is None:
                return archived_df
            return lookup(
                apply_bloom_filter(archived_df, requests_df, REQUEST_KEY),
                requests_df,
                REQUEST_KEY,
                "left_semi",
            )

        parsed_df = parse_archive_files(filter_to_requests(self.files))
        return (
            parsed_df
            if self.rows is None
            else union_all(parsed_df, filter_to_requests(self.rows))
        )
