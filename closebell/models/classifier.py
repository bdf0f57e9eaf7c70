"""Nearest-centroid fund type classifier: predicts the type whose mean daily return best tracks a listing.

Each listing's contribution is subtracted exactly from its own type's daily totals before scoring.
No prediction therefore uses the listing's own label, and the accuracy over all labelled
listings is a leave-one-out estimate.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from closebell.functions.numeric import RETURN_UNIT
from closebell.models.vectors import MIN_RETURNS
from closebell.operators.union import union_all
from closebell.storage.scratch import keeps_only_result, materialise

# Fund types whose daily totals are broadcast per pass over the listings. Each has at most one total per day.
_TYPES_PER_PASS = 128

# Fixed-point return totals are split into high and low parts at this bit, so they stay exact in 64 bits.
_SPLIT_BIT = 26

# Squared errors are summed as integer multiples of this unit, so predictions do not depend on row order.
_ERROR_UNIT = 2.0**-40

# A type's odds are inversely proportional to this power of its squared error: 7% more error halves the odds.
_SHARPNESS = 10


class Accuracy(NamedTuple):
    """Counts of labelled listings, correct predictions, and listings in the majority class."""

    labelled: int
    correct: int
    commonest: int


@keeps_only_result
def classify_fund_types(daily: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Return a ``predicted_type`` and a ``confidence`` in [0, 1] for each listing with enough returns.

    Each listing is aggregated into one return vector and scored locally against every type's daily means.
    """
    histories = (
        daily.where("ret IS NOT NULL")
        .groupBy("ticker_full", "fund_type")
        .agg(
            F.count("*").alias("days"),
            F.expr("collect_list(struct(unix_date(day) AS day, ret)) AS history"),
        )
    )
    listings = materialise(histories.where(F.col("days") >= min_returns), "histories")
    vectors = listings.selectExpr(
        "ticker_full", "fund_type", "days", "history.day AS day", "history.ret AS ret"
    )
    schema = "ticker_full STRING, fund_type STRING, days BIGINT, error BIGINT, candidate STRING, odds DOUBLE"
    scores = []
    remaining_types = _aggregate_returns_by_type(listings).toLocalIterator()
    while (types := list(islice(remaining_types, _TYPES_PER_PASS))) or not scores:
        scores.append(
            vectors.mapInPandas(
                partial(
                    _score_listings, daily.sparkSession.sparkContext.broadcast(types)
                ),
                schema,
            )
        )
    best_matches = (
        union_all(*scores)
        .groupBy("ticker_full", "days", "fund_type")
        .agg(
            F.expr(
                "min(IF(error IS NULL, NULL, struct(error, candidate))).candidate AS tracked_type"
            ),
            F.expr(
                f"round(pow(min(error), -{_SHARPNESS}) / sum(odds), 6) AS confidence"
            ),
        )
    )
    predictions = best_matches.withColumn(
        "predicted_type",
        F.coalesce("tracked_type", _leave_one_out_majority_label(listings)),
    )
    return predictions.selectExpr(
        "ticker_full",
        "days",
        "fund_type",
        "predicted_type",
        "CASE WHEN tracked_type IS NOT NULL THEN confidence WHEN predicted_type IS NOT NULL THEN 0 END AS confidence",
    )


def compute_held_out_accuracy(predictions: DataFrame) -> Accuracy:
    """Evaluate the leave-one-out predictions against the true labels."""
    per_label = predictions.where("fund_type IS NOT NULL").groupBy("fund_type")
    counts = per_label.agg(
        F.count("*").alias("listings"),
        F.expr("count_if(predicted_type = fund_type) AS correct"),
    )
    return Accuracy(
        *counts.agg(F.sum("listings"), F.sum("correct"), F.max("listings"))
        .fillna(0)
        .first()
    )


def _aggregate_returns_by_type(listings: DataFrame) -> DataFrame:
    """Return one row per type, whose ``totals`` hold each day, its listing count, and its high and low return sums."""
    fixed_point_expr = f"bigint(ret / {RETURN_UNIT!r}D)"
    sums_expr = f"array(count(*), sum(shiftright({fixed_point_expr}, {_SPLIT_BIT})), sum({fixed_point_expr} & {2**_SPLIT_BIT - 1}))"
    returns = listings.where("fund_type IS NOT NULL").select(
        "fund_type", F.inline("history")
    )
    daily_totals = returns.groupBy("fund_type", "day").agg(
        F.expr(f"array_prepend({sums_expr}, day) AS total")
    )
    return materialise(
        daily_totals.groupBy("fund_type").agg(F.collect_list("total").alias("totals")),
        "totals",
    )


def _score_listings(
    types: Broadcast[list[Row]], batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Yield each listing's minimum ``error``, best type and total ``odds`` across types with overlapping days."""
    type_names = np.array([name for name, _ in types.value], object)
    calendar = np.unique([day for _, totals in types.value for day, *_ in totals])
    # The extra last day is an all-zero sentinel for days on which no type has data.
    totals_by_type = np.zeros((3, len(type_names), len(calendar) + 1), np.int64)
    for type_index, (_, totals) in enumerate(types.value):
        days, *sums = np.transpose(totals)
        totals_by_type[:, type_index, np.searchsorted(calendar, days)] = sums

    def score_listing(
        own_type: str | None, days: np.ndarray, returns: np.ndarray
    ) -> tuple:
        fixed_point_returns = (returns / RETURN_UNIT).astype(np.int64)
        totals = totals_by_type[
            :, :, np.where(np.isin(days, calendar), np.searchsorted(calendar, days), -1)
        ]
        totals[:, type_names == own_type] -= np.array(
            [
                np.ones_like(fixed_point_returns),
                *np.divmod(fixed_point_returns, 2**_SPLIT_BIT),
            ]
        )[:, None]
        peer_counts, high, low = totals
        means = (
            (high * 2.0**_SPLIT_BIT + low) / np.maximum(peer_counts, 1) * RETURN_UNIT
        )
        has_overlap = peer_counts.any(axis=1)
        errors = np.maximum(
            ((returns - means[has_overlap]) ** 2 / _ERROR_UNIT)
            .astype(np.int64)
            .sum(axis=1),
            1,
        )
        if not len(errors):
            return None, None, None
        return *min(zip(errors.tolist(), type_names[has_overlap], strict=True)), np.sum(
            errors.astype(float) ** -_SHARPNESS
        )

    for batch in batches:
        scores = map(score_listing, batch["fund_type"], batch["day"], batch["ret"])
        scores = pd.DataFrame(
            scores, batch.index, ["error", "candidate", "odds"], dtype=object
        )
        yield batch[["ticker_full", "fund_type", "days"]].join(scores)


def _leave_one_out_majority_label(listings: DataFrame) -> Column:
    """Return the most frequent label, excluding the listing itself from the counts.

    This is the fallback for a listing that shares no day with any other labelled listing.
    """
    counts = listings.where("fund_type IS NOT NULL").groupBy("fund_type").count()
    ranked = [
        (-count, label)
        for label, count in counts.orderBy(F.desc("count"), "fund_type").take(2)
    ]
    if not ranked:
        return F.lit(None).cast("string")
    (negated_count, majority_label), *runner_up = ranked
    leave_one_out_candidates = runner_up + (
        [(negated_count + 1, majority_label)] if negated_count < -1 else []
    )
    return F.when(
        F.col("fund_type") == majority_label,
        min(leave_one_out_candidates, default=(0, None))[1],
    ).otherwise(majority_label)
