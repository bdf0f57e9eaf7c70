"""Cross-sectional rankings and summary statistics for the funds in a snapshot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.operators.ranks import compute_exact_medians, with_counts_below
from closebell.operators.selection import top_n_per_key
from closebell.settings import Settings
from closebell.storage.scratch import materialise

# A score is defined by a query over the report views. Columns named <name>_criterion are
# ranking criteria (higher is better); all other columns are passed through.
DEFAULT_SCORE_SQL = """
SELECT ticker,
       fund_type,
       r_3mo   AS momentum_criterion,
       r_6mo_s AS ratio_criterion,
       -vol_1y AS calm_criterion
FROM latest_performance_sharpe
WHERE date >= :current_since
"""

_CRITERION_SUFFIX = "_criterion"


def filter_active_funds(snapshot: DataFrame, settings: Settings) -> DataFrame:
    """Filter out funds that have stopped trading."""
    return snapshot.filter(F.col("date") >= settings.current_since)


def composite_score(
    spark: SparkSession, settings: Settings, score_sql: str = DEFAULT_SCORE_SQL
) -> DataFrame:
    """Rank funds by user-defined criteria, given as SQL over the published views.

    For each criterion, a fund gets one point per fund with a lower value. Funds with a missing
    criterion are dropped. ``score`` is the fraction of the maximum possible points, and ties share a
    ``score_rank``. The SQL only selects the criteria, because an unpartitioned ``rank()`` would run
    in a single task.
    """
    candidates = spark.sql(score_sql, {"current_since": settings.current_since})
    criteria = {
        f"{name.removesuffix(_CRITERION_SUFFIX)}_points": name
        for name in candidates.columns
        if name.endswith(_CRITERION_SUFFIX)
    }
    if not criteria:
        raise ValueError(
            f"The definition has no column whose name ends in {_CRITERION_SUFFIX}"
        )
    funds = materialise(candidates.dropna(subset=list(criteria.values())), "criteria")
    max_points = len(criteria) * (funds.count() - 1)
    points = with_counts_below(funds, criteria).drop(*criteria.values())
    total_sql = " + ".join(criteria)
    scored = points.selectExpr(
        "*",
        f"try_divide({total_sql}, {max_points}) AS score",
        f"-({total_sql}) AS deficit",
    )
    ranked = with_counts_below(materialise(scored, "scores"), {"score_rank": "deficit"})
    return ranked.withColumn("score_rank", F.col("score_rank") + 1).drop("deficit")


def leaderboard(
    funds: DataFrame,
    horizons: Sequence[str] = ("1w", "1mo", "3mo", "1y"),
    top_n: int = 5,
) -> DataFrame:
    """Return the ``top_n`` best and worst performers per fund type and horizon."""
    map_entries_sql = ", ".join(f"'{horizon}', r_{horizon}" for horizon in horizons)
    unpivoted = (
        funds.selectExpr(
            "fund_type",
            "ticker",
            "description",
            f"explode(map({map_entries_sql})) AS (horizon, return_pct)",
        )
        .filter("fund_type IS NOT NULL AND return_pct IS NOT NULL")
        .withColumn("side", F.expr("explode(array('best', 'worst'))"))
    )
    group_cols = ["fund_type", "horizon", "side"]
    ranked = top_n_per_key(
        unpivoted,
        group_cols,
        [F.expr("IF(side = 'best', -return_pct, return_pct)"), "ticker"],
        top_n,
    )
    return ranked.select(*group_cols, "place", "ticker", "description", "return_pct")


def fund_type_summary(funds: DataFrame) -> DataFrame:
    """Compute counts, exact medians and min/max one-year returns, per fund type and overall."""
    group_cols = ["is_total", "fund_type"]
    metric_cols = ["r_1mo", "r_1y", "vol_1y"]
    stacked = materialise(funds.select("fund_type", *metric_cols), "funds").selectExpr(
        "stack(2, false, coalesce(fund_type, 'unclassified'), true, 'all') AS (is_total, fund_type)",
        *metric_cols,
    )
    aggregates = stacked.groupBy(group_cols).agg(
        F.count("*").alias("funds"),
        F.expr("count_if(r_1mo > 0) AS rising_1mo"),
        F.min("r_1y").alias("worst_r_1y"),
        F.max("r_1y").alias("best_r_1y"),
    )
    return aggregates.join(
        compute_exact_medians(stacked, group_cols, metric_cols), group_cols, "left"
    ).select(
        *group_cols,
        "funds",
        "rising_1mo",
        *(f"median_{name}" for name in metric_cols),
        "worst_r_1y",
        "best_r_1y",
    )
