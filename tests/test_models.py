"""Test the fitted models against dense linear algebra, synthetic data with known structure and held-out data."""

from __future__ import annotations

from datetime import date, timedelta
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from closebell.functions.dates import DAY_MICROS
from closebell.models import classifier, clusters, peers, portfolios, queries, regimes
from closebell.operators.array_sums import sum_over_batches
from closebell.registry import discover_queries
from closebell.settings import PINNED_SETTINGS
from tests.builders import build_dataframe, collect_records, values
from tests.comparison import assert_same_rows, get_expected_rows

MODELS = [
    name
    for name, query in discover_queries().items()
    if query.__module__ == queries.__name__
]
VECTOR_SCHEMA = (
    "ticker_full STRING, fund_type STRING, slots ARRAY<INT>, rets ARRAY<DOUBLE>"
)
RETURNS_SCHEMA = "ticker_full STRING, fund_type STRING, day DATE, ret DOUBLE"


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def daily(folder):
    return (
        get_expected_rows("daily_returns", folder)
        .to_pandas()
        .dropna(subset="ret")
        .sort_values(["ticker_full", "day"])
    )


@pytest.fixture(scope="module")
def centred(daily):
    """Return mean-centred returns with one row per eligible listing and one column per day."""
    returns = daily[
        daily["day"].between(PINNED_SETTINGS.year_start, PINNED_SETTINGS.today)
    ]
    returns = returns.pivot(index="ticker_full", columns="day", values="ret")
    returns = returns[(returns.count(axis=1) >= 120) & (returns.nunique(axis=1) > 1)]
    return returns.sub(returns.mean(axis=1), axis=0).fillna(0)


@pytest.fixture
def small_daily(spark, data_root):
    returns_df = spark.createDataFrame(
        get_expected_rows("daily_returns", data_root / "sf0.01")
    )
    return returns_df.withColumn("clock", F.expr(f"unix_date(day) * {DAY_MICROS}"))


def generate_factor_vectors(count: int, noise: float, seed: int = 5) -> pd.DataFrame:
    """Generate centred vectors of widely varying scale, with positive or negative loadings on a few common factors."""
    rng = np.random.default_rng(seed)
    factors = rng.standard_normal((3, 130))[rng.integers(3, size=count)] * rng.choice(
        [-1, 1, 1], (count, 1)
    )
    returns = (factors + noise * rng.standard_normal((count, 130))) * 10 ** rng.uniform(
        -5, -2, (count, 1)
    )
    return pd.DataFrame(
        returns - returns.mean(axis=1, keepdims=True),
        [f"L{i:04d}" for i in range(count)],
    )


def read_job_metrics(spark, job_name: str) -> dict[str, float]:
    return dict(
        spark.table("job_metrics")
        .where(F.col("job") == job_name)
        .select("metric", "value")
        .collect()
    )


def build_vectors_df(spark, matrix: pd.DataFrame):
    rows = [
        (ticker, "shares", list(range(len(returns))), returns.tolist())
        for ticker, returns in matrix.iterrows()
    ]
    return build_dataframe(spark, rows, VECTOR_SCHEMA)


def check_portfolio(members: pd.DataFrame, centred: pd.DataFrame, strategy) -> None:
    vectors = centred.loc[members["ticker_full"]].to_numpy()
    weights = members["weight"].to_numpy()
    gram_matrix = vectors @ vectors.T
    marginal_risk = (
        0.9 * gram_matrix + 0.1 * np.diag(gram_matrix.diagonal())
    ) @ weights
    variance = weights @ marginal_risk
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1, abs=1e-10)
    np.testing.assert_allclose(members["portfolio_vol"], np.sqrt(variance), rtol=1e-9)
    if strategy is portfolios.risk_parity:
        np.testing.assert_allclose(
            weights * marginal_risk, variance / len(weights), rtol=1e-7
        )
    else:
        assert marginal_risk.min() >= variance * (1 - 1e-5)


@pytest.mark.parametrize(
    "strategy", [portfolios.risk_parity, portfolios.minimum_variance]
)
@pytest.mark.parametrize(
    ("count", "members_per_task"), [(1, 10), (3_000, 3_000), (40, 10)]
)
def test_portfolio_weights_are_optimal_in_single_task_and_distributed_runs(
    spark, strategy, count, members_per_task
):
    matrix = generate_factor_vectors(count, noise=1)
    weights = portfolios.portfolio_weights(
        build_vectors_df(spark, matrix), strategy, members_per_task
    ).toPandas()
    assert len(weights) == count
    check_portfolio(weights, matrix, strategy)


def test_large_fund_types_share_aggregation_passes(spark, monkeypatch):
    matrix = generate_factor_vectors(30, noise=1)
    pass_counts = []
    for fund_types in (["a"], ["a", "b", "c", "d"]):
        monkeypatch.setattr(
            portfolios, "sum_over_batches", sum_spy := Mock(wraps=sum_over_batches)
        )
        vectors_df = (
            build_vectors_df(spark, matrix)
            .coalesce(2)
            .withColumn("fund_type", F.explode(F.lit(fund_types)))
        )
        weights = portfolios.portfolio_weights(
            vectors_df, portfolios.risk_parity, members_per_task=10
        ).toPandas()
        pass_counts.append(sum_spy.call_count)
    assert pass_counts[0] == pass_counts[1] and len(weights) == 120
    for _, members in weights.groupby("fund_type"):
        check_portfolio(members, matrix, portfolios.risk_parity)


def peer_recall(actual: pd.DataFrame, centred: pd.DataFrame) -> float:
    unit_vectors = centred.div(np.linalg.norm(centred, axis=1), axis=0)
    similarities = (
        (unit_vectors @ unit_vectors.T)
        .round(12)
        .rename_axis(index="ticker_full", columns="peer")
    )
    pairs = similarities[similarities >= 0.9].stack()
    candidates = pairs.reset_index(name="true").query(
        "ticker_full != peer and true >= 0.9"
    )
    expected = (
        candidates.sort_values(["true", "peer"], ascending=[False, True])
        .groupby("ticker_full")
        .head(3)
    )
    joined = actual.merge(candidates, how="left", validate="one_to_one")
    np.testing.assert_allclose(joined["similarity"], joined["true"], atol=1e-11)
    assert actual["ticker_full"].value_counts().max() <= 3
    return len(expected.merge(actual)) / len(expected)


def test_peer_recall_stays_high_with_skewed_buckets_and_duplicate_vectors(spark):
    matrix = generate_factor_vectors(300, noise=0.33)
    matrix.iloc[::3] = matrix.iloc[0]
    assert (
        peer_recall(
            peers.correlated_peers(build_vectors_df(spark, matrix)).toPandas(), matrix
        )
        >= 0.98
    )


def test_finds_exact_peers_in_large_dense_cluster(spark, monkeypatch):
    monkeypatch.setitem(vars(peers), "TILE_ROWS", 1_000)
    rng = np.random.default_rng(4)
    dense_cluster = rng.standard_normal(130) + 0.2 * rng.standard_normal((6_000, 130))
    returns = np.vstack([dense_cluster, rng.standard_normal((300, 130))])
    matrix = pd.DataFrame(
        returns - returns.mean(axis=1, keepdims=True),
        [f"L{i:04d}" for i in range(len(returns))],
    )
    unit_vectors = matrix.to_numpy() / np.linalg.norm(matrix, axis=1, keepdims=True)
    similarities = unit_vectors[: len(dense_cluster)] @ unit_vectors.T
    np.fill_diagonal(similarities, -1)
    top_peers = np.argpartition(similarities, -3, axis=1)[:, -3:]
    expected = {
        (matrix.index[row], matrix.index[peer])
        for row, indices in enumerate(top_peers)
        for peer in indices
    }
    actual = {
        (row.ticker_full, row.peer)
        for row in peers.correlated_peers(build_vectors_df(spark, matrix)).collect()
    }
    match_count = len(actual & expected)
    assert (
        match_count == len(actual) == len(expected)
    ), f"{match_count} of {len(expected)} peers were found"


def test_comparisons_grow_linearly_despite_a_strong_common_factor(spark):
    rng = np.random.default_rng(3)
    pairs_per_listing = []
    for count in (400, 1_200, 3_600):
        pair_factors = np.repeat(rng.standard_normal((count // 2, 130)), 2, axis=0)
        returns = (
            1.7 * rng.standard_normal(130)
            + pair_factors
            + 0.45 * rng.standard_normal((count, 130))
        )
        matrix = pd.DataFrame(
            returns - returns.mean(axis=1, keepdims=True),
            [f"L{i:04d}" for i in range(count)],
        )
        vectors_df = build_vectors_df(spark, matrix)
        block_sizes_df = (
            peers.build_candidate_blocks(vectors_df).groupBy("order", "block").count()
        )
        pairs_per_listing.append(
            block_sizes_df.selectExpr("sum(count * (count - 1) / 2)").first()[0] / count
        )
    assert max(pairs_per_listing) < 1.2 * min(pairs_per_listing)
    assert peer_recall(peers.correlated_peers(vectors_df).toPandas(), matrix) >= 0.95


def test_clusters_ignore_row_order_and_handle_few_distinct_points(spark):
    rows = [(f"T{i}", i % 3, 1, i % 3) for i in range(30)]
    funds_df = build_dataframe(
        spark, rows, "ticker STRING, r_1mo DOUBLE, r_3mo DOUBLE, vol_1y DOUBLE"
    )
    clusters_df = clusters.risk_profile_clusters(funds_df)
    assert values(clusters_df, "cluster", "rank_vol") == [0] * 10 + [1] * 10 + [2] * 10
    assert_same_rows(
        clusters.risk_profile_clusters(funds_df.repartition(3)), clusters_df
    )


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        (["a", None], [None, "a"]),
        (["b", "b", "a"], ["a", "a", "b"]),
        ([None, None], [None, None]),
    ],
)
def test_listings_without_overlapping_days_fall_back_to_leave_one_out_majority_label(
    spark, labels, expected
):
    rows = [
        (f"L{i}", label, date(2024, 1, 1 + i), 0.5**7) for i, label in enumerate(labels)
    ]
    actual = collect_records(
        classifier.classify_fund_types(
            build_dataframe(spark, rows, RETURNS_SCHEMA), min_returns=1
        ),
        "ticker_full",
    )
    assert [(row["predicted_type"], row["confidence"]) for row in actual] == [
        (label, label and 0) for label in expected
    ]


def test_recovers_known_regimes_from_synthetic_returns(spark):
    is_turbulent = np.arange(1_500) % 300 >= 220
    series = {
        "switching": np.random.default_rng(2).normal(
            0, np.where(is_turbulent, 0.03, 0.01)
        ),
        "flat": np.zeros(100),
        "one jump": np.eye(2_000)[700] * 0.3,
        "short": [0.1, -0.3],
        "short shock": np.resize([1, -1], 59)
        * np.where(np.arange(59) < 30, 0.0003, 0.03),
    }
    start = date(2020, 1, 1)
    rows = [
        (None, name, start + timedelta(days=i), ret)
        for name in series
        for i, ret in enumerate(series[name])
    ]
    actual = (
        regimes.volatility_regimes(build_dataframe(spark, rows, RETURNS_SCHEMA))
        .toPandas()
        .sort_values("day")
        .groupby("fund_type")
    )
    switching = actual.get_group("switching")
    assert ((switching["regime"] == "turbulent") == is_turbulent).mean() > 0.97
    assert sorted(set(switching["regime_vol"])) == pytest.approx([15.9, 47.6], rel=0.1)
    assert (
        set(actual.get_group("flat")["regime"])
        == set(actual.get_group("short")["regime"])
        == {"calm"}
    )
    assert actual.get_group("one jump")["regime"].eq("turbulent").to_numpy().nonzero()[
        0
    ].tolist() == [700]
    assert actual.get_group("short shock")["regime"].tolist() == 30 * ["calm"] + 29 * [
        "turbulent"
    ]


@pytest.fixture(scope="module")
def odd_results(start_cases, awkward_dir, empty_dir):
    def run_model(session, name):
        return [
            getattr(queries, name)(session, str(data_dir)).toArrow()
            for data_dir in (awkward_dir, empty_dir)
        ]

    return start_cases(test_models_cope_with_awkward_and_empty_tables, run_model)


@pytest.mark.parametrize("name", MODELS)
def test_models_cope_with_awkward_and_empty_tables(odd_results, name):
    edge_case_result, empty_result = odd_results[name,].result()
    assert (edge_case_result.schema.types, empty_result.num_rows) == (
        empty_result.schema.types,
        0,
    )
    numeric_values = (
        edge_case_result.to_pandas()
        .select_dtypes("number")
        .drop(columns="realised_vol", errors="ignore")
    )
    assert np.isfinite(numeric_values.to_numpy()).all()
