"""Incremental updates of the stored rolling volatility table, with the same result as a full rebuild."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions.dates import DAY_MICROS
from closebell.operators.key_filters import apply_bloom_filter
from closebell.operators.lookup import lookup
from closebell.operators.selection import top_n_per_key
from closebell.operators.union import union_all
from closebell.reports.rolling import (
    CLOSE_SCHEMA,
    ORDER_COLUMNS,
    STANDARD_SPECS,
    TickerSeries,
    VolatilitySpec,
    max_lookback_rows,
    rolling_volatility,
)
from closebell.session import small_splits
from closebell.sources.bars import PRECEDENCE, clean_bars, deduplicate
from closebell.sources.census import profile_from_counts, profile_bars
from closebell.sources.schemas import LONG, TIMESTAMP, DOUBLE, STRING, columns
from closebell.storage.scratch import materialise, temporary_scratch
from closebell.storage.store import Store

_SYMBOL_COLUMNS = ["ticker", "ticker_full"]
_WATERMARK_SCHEMA = columns(
    ticker=STRING, ticker_full=STRING, date=TIMESTAMP, high_sum=LONG, low_sum=LONG
)
_USUAL_DELAY_DAYS = 31


class VolatilityTable:
    """A store's rolling volatility table, supporting full rebuilds and incremental updates."""

    def __init__(
        self, store: Store, specs: Sequence[VolatilitySpec] = STANDARD_SPECS
    ) -> None:
        self._specs = specs
        schema = columns(
            ticker=STRING,
            close=DOUBLE,
            date=TIMESTAMP,
            **{spec.name: DOUBLE for spec in specs},
        )
        self.table = store.table("historical_volatility", schema, key=["ticker"])
        # Each ticker's latest bars: the only history needed to compute volatilities for new bars.
        self._tails = store.table("historical_volatility_tails", CLOSE_SCHEMA)
        # Each listing's watermark (latest date) and bar checksum, labelled with the corresponding table version.
        self._marks = store.table("historical_volatility_marks", _WATERMARK_SCHEMA)

    def rebuild(self, bars: DataFrame) -> DataFrame:
        """Recompute and overwrite the table, and return the written rows."""
        with temporary_scratch():
            return self.table.replace(rolling_volatility(bars, self._specs))

    def extend(self, bars: DataFrame, since: datetime | None = None) -> DataFrame:
        """Atomically update the table to match a full rebuild, and return the written rows.

        Tickers that only gained newer bars have their rows appended. Tickers with late, backfilled,
        restated or deleted bars are recomputed, and all others are unchanged. Changes are detected by
        checksums, from a scan that shuffles no bars. If the checksums are out of sync with the table,
        e.g. after a rebuild or a failure, all rows are recomputed and compared with the stored ones.

        Args:
            bars: The full price table.
            since: Start of the scan for new bars; defaults to a month before the latest watermark.
                A ticker whose new bars predate it is recomputed instead, with the same result.
        """
        bar_versions = clean_bars(bars)
        lookback_rows = max_lookback_rows(self._specs)
        with temporary_scratch(), small_splits(bars.sparkSession):
            watermarks = materialise(_compute_watermarks(bar_versions), "marks")
            if self._marks.last_label() == f"version_{self.table.version()}":
                closes, stale, existing = self._changes(bar_versions, watermarks, since)
                computed = rolling_volatility(closes, self._specs, ["close"])
                tails = top_n_per_key(
                    closes,
                    ["ticker"],
                    [F.desc(name) for name in ORDER_COLUMNS],
                    lookback_rows,
                )
            else:
                series, existing = (
                    TickerSeries(
                        bar_versions, profile_from_counts(watermarks, "ticker")
                    ),
                    self.table.read(),
                )
                computed, tails = series.volatility(self._specs), series.tails(
                    lookback_rows
                )
                stale = (
                    materialise(self._contradicted(computed), "stale")
                    if self.table.version()
                    else existing
                )
            written = self.table.merge(
                _filter_after_watermark(
                    computed, lookup(existing, stale, "ticker", "left_anti"), "ticker"
                ),
                stale,
            )
            self._tails.replace(tails)
            self._marks.replace(watermarks, f"version_{self.table.version()}")
        return written

    def _changes(
        self, bar_versions: DataFrame, watermarks: DataFrame, since: datetime | None
    ) -> list[DataFrame]:
        """Return the closes to process, the tickers whose history has changed, and the previous watermarks."""
        old_watermarks = self._marks.read()
        latest_micros = old_watermarks.agg(F.unix_micros(F.max("date"))).first()[0] or 0
        default_since = F.timestamp_micros(
            F.lit(latest_micros - _USUAL_DELAY_DAYS * DAY_MICROS)
        )
        recent = bar_versions.filter(F.col("date") >= (since or default_since))
        new_bars = materialise(
            _filter_after_watermark(
                _filter_after_watermark(recent, old_watermarks, "ticker"),
                old_watermarks,
                "ticker_full",
            ),
            "later",
        )

        negated = watermarks.withColumns(
            {name: -F.col(name) for name in ("high_sum", "low_sum")}
        )
        checksums = union_all(
            old_watermarks, _compute_watermarks(new_bars), negated, fill_missing=True
        )
        reconciliation = checksums.groupBy(_SYMBOL_COLUMNS).agg(
            F.expr("sum(high_sum) = 0 AND sum(low_sum) = 0 AS is_explained")
        )
        stale = reconciliation.join(
            reconciliation.filter("NOT is_explained"), "ticker_full", "left_semi"
        )
        stale = materialise(stale.select("ticker").distinct(), "stale")

        full_history = _deduplicate_closes(
            apply_bloom_filter(
                bar_versions,
                lookup(watermarks, stale, "ticker", "left_semi"),
                "ticker_full",
            ),
            watermarks,
        )
        incremental_closes = union_all(
            self._tails.read(), deduplicate(new_bars).select(CLOSE_SCHEMA.names)
        )
        closes = union_all(
            lookup(full_history, stale, "ticker", "left_semi"),
            lookup(incremental_closes, stale, "ticker", "left_anti"),
        )
        return [materialise(closes, "closes"), stale, old_watermarks]

    def _contradicted(self, computed: DataFrame) -> DataFrame:
        """Return the tickers whose stored rows are not a prefix of ``computed``, within floating-point tolerance."""
        stored = self.table.read()
        overlapping = (
            _with_watermarks(computed, stored, "ticker")
            .filter("date <= mark")
            .select(computed.columns)
        )
        signed = union_all(
            stored.withColumn("sign", F.lit(1)),
            overlapping.withColumn("sign", F.lit(-1)),
        )
        abs_diffs = (
            F.abs(F.sum(F.col("sign") * F.col(spec.name))) for spec in self._specs
        )
        bar_diffs = signed.groupBy("ticker", "date", "close").agg(
            F.greatest(F.abs(F.sum("sign")), *abs_diffs).alias("gap")
        )
        return bar_diffs.filter("gap > 1e-12").select("ticker").distinct()


def _deduplicate_closes(bar_versions: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Keep one close per listing and timestamp. Other prices are only read and shuffled if a ticker is mismatched."""
    return deduplicate(
        bar_versions, profile_bars(watermarks, "ticker_full").tie_breakers(PRECEDENCE)
    ).select(CLOSE_SCHEMA.names)


def _compute_watermarks(bar_versions: DataFrame) -> DataFrame:
    """Compute each listing's latest date, bar count and checksums. Checksums are additive over any split of the bars."""
    hash_inputs = (
        expr for name in PRECEDENCE for expr in (F.isnull(name), F.col(name))
    )
    grouped = bar_versions.withColumn("hash", F.xxhash64("date", *hash_inputs)).groupBy(
        _SYMBOL_COLUMNS
    )
    return grouped.agg(
        F.max("date").alias("date"),
        F.count("*").alias("bars"),
        F.expr("sum(shiftright(hash, 40)) AS high_sum"),
        F.expr("sum(hash & 16777215) AS low_sum"),
    )


def _with_watermarks(df: DataFrame, reference_df: DataFrame, key: str) -> DataFrame:
    return lookup(
        df, reference_df.groupBy(key).agg(F.max("date").alias("mark")), key, "left"
    )


def _filter_after_watermark(
    df: DataFrame, reference_df: DataFrame, key: str
) -> DataFrame:
    """Keep rows dated after their key's latest date in ``reference_df``, or whose key is absent from it."""
    return (
        _with_watermarks(df, reference_df, key)
        .filter("mark IS NULL OR date > mark")
        .select(df.columns)
    )
