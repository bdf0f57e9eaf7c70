"""Backup integrity checks. Each per-listing backup file is named after the date range it covers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions.dates import to_utc_date
from closebell.functions.numeric import positive_ratio
from closebell.operators.key_filters import apply_bloom_filter
from closebell.operators.lookup import lookup
from closebell.operators.union import union_all
from closebell.sources.bar_files import parse_bar_files
from closebell.sources.bars import deduplicate
from closebell.sources.schemas import BACKUP_KEY, BAR_KEY

_BACKUP_PATH_COLUMN = "backup_save_path"


def audit_backups(audit_log: DataFrame, files: DataFrame) -> DataFrame:
    """Reconcile backup files with the audit log, returning one row per path with its ``status``.

    A file is ``ok`` if its bars span exactly the date range in its name and ``incomplete`` otherwise,
    for example if it was truncated. The other statuses are ``missing_file`` and ``unlogged``.
    """
    log_stats = audit_log.groupBy(_BACKUP_PATH_COLUMN).agg(
        F.count("*").alias("audit_rows"), F.max("create_timestamp").alias("last_logged")
    )
    # Add one null-date row per file so that files with no parseable bars appear with a count of 0.
    file_dates = union_all(
        parse_bar_files(files, _BACKUP_PATH_COLUMN),
        files.select(_BACKUP_PATH_COLUMN),
        fill_missing=True,
    )
    file_stats = file_dates.groupBy(_BACKUP_PATH_COLUMN).agg(
        F.count("date").alias("file_rows"),
        to_utc_date("min(date)").alias("first_day"),
        to_utc_date("max(date)").alias("last_day"),
    )
    status = F.expr(f"""
        CASE WHEN file_rows IS NULL THEN 'missing_file'
             WHEN audit_rows = 0 THEN 'unlogged'
             WHEN endswith({_BACKUP_PATH_COLUMN}, concat('/', string(first_day), '_', string(last_day), '.csv')) THEN 'ok'
             ELSE 'incomplete' END""")
    return (
        log_stats.join(file_stats, _BACKUP_PATH_COLUMN, "full")
        .fillna({"audit_rows": 0})
        .withColumn("status", status)
    )


def measure_restatements(
    stored_bars: DataFrame, audit_log: DataFrame, files: DataFrame
) -> DataFrame:
    """Report how many closes in each logged backup file differ from the stored closes, and by what ratio."""
    backups = (
        audit_log.select(BACKUP_KEY)
        .distinct()
        .join(files, _BACKUP_PATH_COLUMN, "left_semi")
    )
    return compare_closes(
        stored_bars,
        backups,
        parse_bar_files(files.join(backups, _BACKUP_PATH_COLUMN), *BACKUP_KEY),
    )


def compare_closes(
    stored_bars: DataFrame, backups: DataFrame, backup_bars: DataFrame
) -> DataFrame:
    """Compare ``backup_bars`` with the stored bars for each listing and path in ``backups``.

    ``matched`` counts the bars still in the store and ``restated`` counts those whose close has changed.
    Ratios are the new close divided by the old. Listings without a backup are filtered out before any shuffle.
    """
    old_closes = backup_bars.selectExpr(*BACKUP_KEY, "date", "close AS old_close")
    current_bars = deduplicate(apply_bloom_filter(stored_bars, backups, "ticker_full"))
    comparison_stats = (
        old_closes.join(
            current_bars.selectExpr(*BAR_KEY, "close", "true AS is_matched"),
            BAR_KEY,
            "left",
        )
        .withColumn("ratio", positive_ratio("close", "old_close"))
        .groupBy(BACKUP_KEY)
        .agg(
            F.count("*").alias("backup_rows"),
            F.count("is_matched").alias("matched"),
            F.expr(
                "count_if(is_matched AND close IS DISTINCT FROM old_close) AS restated"
            ),
            F.min("ratio").alias("min_ratio"),
            F.median("ratio").alias("median_ratio"),
            F.max("ratio").alias("max_ratio"),
        )
    )
    return backups.join(comparison_stats, BACKUP_KEY, "left").fillna(
        {"backup_rows": 0, "matched": 0, "restated": 0}
    )
