"""Streams that aggregate the feed directly, without catalog lookups or currency conversion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.functions.dates import (
    DAY_MICROS,
    HOUR_MICROS,
    local_micros_to_date,
    week_start,
)
from closebell.functions.numeric import percent_change
from closebell.operators.key_filters import (
    build_key_range_predicate,
    apply_bloom_filter,
)
from closebell.operators.lookup import lookup
from closebell.operators.selection import top_n_per_key
from closebell.operators.union import union_all
from closebell.sources.bars import get_latest_deliveries, filter_to_batch_time_range
from closebell.sources.schemas import LONG, DATE, TIMESTAMP, DOUBLE, STRING, columns
from closebell.storage.scratch import materialise
from closebell.storage.store import Store
from closebell.streaming.feed_stream import UpsertStream

_QUOTE_SCHEMA = columns(
    ticker_full=STRING,
    date=TIMESTAMP,
    close=DOUBLE,
    volume=LONG,
    previous_date=TIMESTAMP,
    previous_close=DOUBLE,
    change_pct=DOUBLE,
)
_WEEKLY_BAR_SCHEMA = columns(
    ticker_full=STRING,
    week_start=DATE,
    bars=LONG,
    open=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    close=DOUBLE,
    volume=LONG,
    dividends=DOUBLE,
)
_WEEK_KEY = ["ticker_full", "week_start"]

# Upper bound on any venue's absolute UTC offset.
_MAX_OFFSET_MICROS = 18 * HOUR_MICROS
_RECENT_DAYS = 14


def latest_quotes(deduped_bars: DataFrame) -> DataFrame:
    """Return each listing's latest traded bar and its percent change from the previous traded bar."""
    latest_two = top_n_per_key(
        deduped_bars.filter("volume > 0 AND close > 0"),
        ["ticker_full"],
        [F.desc("date")],
        2,
    )
    quotes = latest_two.groupBy("ticker_full").agg(
        *(
            F.expr(f"max(IF(place = 1, {name}, NULL)) AS {name}")
            for name in ("date", "close", "volume")
        ),
        *(
            F.expr(f"max(IF(place = 2, {name}, NULL)) AS previous_{name}")
            for name in ("date", "close")
        ),
    )
    return quotes.withColumn("change_pct", percent_change("close", "previous_close"))


def weekly_bars(deduped_bars: DataFrame, week_col: str | None = None) -> DataFrame:
    """Aggregate bars by listing and Monday-to-Sunday week in the venue's local time.

    If the bars are already partitioned by listing and a week-start column, pass that column as
    ``week_col`` to avoid a shuffle.
    """
    week_start_expr = F.col(week_col) if week_col else week_start("trade_day")
    return deduped_bars.groupBy("ticker_full", week_start_expr.alias("week_start")).agg(
        F.count("*").alias("bars"),
        F.expr("min_by(open, IF(open IS NULL, NULL, date)) AS open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.expr("max_by(close, IF(close IS NULL, NULL, date)) AS close"),
        F.expr("sum(coalesce(volume, 0)) AS volume"),
        F.expr("sum(coalesce(dividends, 0)) AS dividends"),
    )


class QuoteBoardStream(UpsertStream):
    """Incrementally maintains ``latest_quotes``, falling back to an older quote when a correction retracts one."""

    name = "quotes"

    def __init__(self, store: Store) -> None:
        super().__init__(store)
        self.table = self.own_table("latest_quotes", _QUOTE_SCHEMA, key=["ticker_full"])

    def revise(self, batch: DataFrame, label: str) -> None:
        # Bars older than the current quote's two bars are needed only if the batch may retract one of those two.
        last_untraded = F.expr(
            "max(IF(volume > 0 AND close > 0, NULL, date)) AS last_untraded"
        )
        affected = (
            batch.groupBy("ticker_full")
            .agg(last_untraded)
            .join(self.table.read(), "ticker_full", "left")
            .selectExpr(
                "ticker_full",
                "IF(last_untraded >= previous_date, NULL, previous_date) AS needed_from",
            )
        )
        affected = materialise(affected, "touched")
        # Most listings need only the last few days, and that cutoff is pushed down to the scan.
        max_start_micros = (
            affected.agg(F.unix_micros(F.max("needed_from"))).first()[0] or 0
        )
        cutoff = f"timestamp_micros({max_start_micros - _RECENT_DAYS * DAY_MICROS})"
        lagging = affected.filter(f"needed_from IS NULL OR needed_from < {cutoff}")
        log_rows = union_all(
            self._logged(affected).filter(f"date >= {cutoff}"),
            self._logged(lagging).filter(f"date < {cutoff}"),
        )
        candidates = lookup(log_rows, affected, "ticker_full").filter(
            "needed_from IS NULL OR date >= needed_from"
        )
        self.table.merge(
            latest_quotes(get_latest_deliveries(candidates)), affected, label
        )

    def _logged(self, listings: DataFrame) -> DataFrame:
        return apply_bloom_filter(
            self.log.read().filter(build_key_range_predicate(listings, "ticker_full")),
            listings,
            "ticker_full",
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("previous_date")


class WeeklyBarStream(UpsertStream):
    """Incrementally maintains ``weekly_bars``, recomputing only the weeks affected by each batch."""

    name = "weeks"
    log_order = ("date", "ticker_full")

    def __init__(self, store: Store) -> None:
        super().__init__(store)
        self.table = self.own_table("weekly_bars", _WEEKLY_BAR_SCHEMA, key=_WEEK_KEY)

    def revise(self, batch: DataFrame, label: str) -> None:
        affected = materialise(
            _explode_candidate_weeks(batch).select(_WEEK_KEY).distinct(), "touched"
        )
        log_rows = filter_to_batch_time_range(
            self.log.read(), batch, 7 * DAY_MICROS + 2 * _MAX_OFFSET_MICROS
        )
        # Shuffle the bars once by week; the join, deduplication and aggregation all reuse that partitioning.
        versions = apply_bloom_filter(
            _explode_candidate_weeks(log_rows), affected, _WEEK_KEY
        )
        versions = versions.join(affected.hint("merge"), _WEEK_KEY, "left_semi")
        deduped = get_latest_deliveries(versions, "week_start").filter(
            F.col("week_start") == week_start("trade_day")
        )
        # Write tombstones only for weeks already in the table, so new weeks add no merge-on-read overhead.
        existing = apply_bloom_filter(
            self.table.read(), affected, "ticker_full"
        ).filter(_build_week_range_predicate(affected))
        delete_keys = existing.select(_WEEK_KEY).join(
            affected.hint("merge"), _WEEK_KEY, "left_semi"
        )
        self.table.merge(weekly_bars(deduped, "week_start"), delete_keys, label)

    def result(self) -> DataFrame:
        return self.table.read()


def _build_week_range_predicate(weeks: DataFrame) -> Column:
    """Build a min/max filter on ``week_start`` covering ``weeks``. Literal bounds allow predicate pushdown."""
    bounds = weeks.agg(
        F.unix_date(F.min("week_start")), F.unix_date(F.max("week_start"))
    ).first()
    return F.col("week_start").between(
        *(F.date_from_unix_date(F.lit(day)) for day in bounds)
    )


def _explode_candidate_weeks(bars: DataFrame) -> DataFrame:
    """Explode each bar into one row per week that its timestamp could fall in.

    A correction may report the same instant with a different UTC offset, moving the bar to another week.
    """
    date_bounds = {
        "_west": local_micros_to_date(f"(unix_micros(date) - {_MAX_OFFSET_MICROS})"),
        "_east": local_micros_to_date(f"(unix_micros(date) + {_MAX_OFFSET_MICROS})"),
    }
    weeks = F.array_distinct(F.array(*map(week_start, date_bounds)))
    return (
        bars.withColumns(date_bounds)
        .withColumn("week_start", F.explode(weeks))
        .drop(*date_bounds)
    )
