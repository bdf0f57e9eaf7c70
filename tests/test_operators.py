"""Tests comparing generic DataFrame operators with brute-force results on skewed random data."""

from __future__ import annotations

import random
import statistics
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from closebell.functions.dates import DAY_MICROS
from closebell.operators.array_sums import sum_over_batches
from closebell.operators.components import connected_components
from closebell.operators.intervals import asof_join, merge_ranges, range_join
from closebell.operators.key_filters import (
    build_key_range_predicate,
    apply_bloom_filter,
)
from closebell.operators.lookup import lookup
from closebell.operators.ranks import compute_exact_medians, with_counts_below
from closebell.operators.selection import find_new_rows, top_n_per_key_with_count
from closebell.operators.sequences import (
    find_hot_keys,
    split_into_blocks,
    with_previous_row,
)
from closebell.operators.trailing import with_trailing_means, with_trailing_variances
from tests.builders import build_dataframe, collect_records, values
from tests.comparison import assert_same_rows


@pytest.fixture
def chance():
    return random.Random(11)


@pytest.fixture
def skewed(spark, chance):
    """Return one series per key, with most rows under the ``hot`` key and many rows sharing a period."""
    keys = ["hot"] * 72 + ["warm"] * 18 + [f"cold{i}" for i in range(9)]
    rows = [
        (chance.choice(keys), step // 25, step, chance.choice([None, 1, 2, step]))
        for step in range(600)
    ]
    return build_dataframe(
        spark,
        chance.sample(rows, len(rows)),
        "key STRING, period INT, step INT, value INT",
    )


@pytest.mark.parametrize("bucket_days", [1, 4, 5_000])
def test_asof_join_matches_latest_row_at_or_before_timestamp(
    spark, chance, bucket_days
):
    timestamps = [
        day * DAY_MICROS // 2
        for day in (*range(-9, 60), -90_000, 73_048, 73_050, 200_000, 200_001)
    ]
    right = [
        (key, ts, chance.choice([None, ts]))
        for key in "ab"
        for ts in chance.sample(timestamps, 20)
    ]
    left = [
        (key, ts) for key in ("a", "a", "b", "c", None) for ts in (*timestamps, None)
    ]

    def find_latest_match(key, ts):
        candidates = [
            row[1:]
            for row in right
            if row[0] == key and ts is not None and row[1] <= ts
        ]
        return max(candidates, default=(None, None))

    quotes = build_dataframe(spark, right, "key STRING, since BIGINT, value BIGINT")
    joined = asof_join(
        build_dataframe(spark, left, "key STRING, at BIGINT"),
        quotes,
        "key",
        "at",
        "since",
        bucket_days,
    )
    assert Counter(map(tuple, joined.collect())) == Counter(
        (*row, *find_latest_match(*row)) for row in left
    )


def test_range_join_covers_same_days_after_merging_ranges(spark, chance):
    days = [date(2024, 1, 1) + timedelta(days=offset) for offset in range(200)]
    ranges = [
        ("a", start, start + timedelta(days=chance.randint(-2, 9)))
        for start in chance.choices(days, k=40)
    ]
    ranges += [
        ("b", date(1, 1, 1), date(9999, 1, 1)),
        ("c", None, days[9]),
        ("c", days[0], None),
    ]
    points = [
        (key, day)
        for key in "abc"
        for day in (*days, date(1950, 1, 1), date(2200, 1, 1))
    ]
    expected = Counter(
        (key, day)
        for key, day in points
        for range_key, start, end in ranges
        if range_key == key != "c" and start <= day < end
    )
    points = build_dataframe(spark, points, "key STRING, day DATE")
    ranges = build_dataframe(
        spark, ranges, "key STRING, start_date DATE, end_date DATE"
    )

    def count_matches(ranges_df):
        return Counter(
            (row.key, row.day)
            for row in range_join(points, ranges_df, "key", "day").collect()
        )

    assert count_matches(ranges) == expected
    assert count_matches(merge_ranges(ranges, "key")) == Counter(expected.keys())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_uses_skew_join_even_between_aggregations(spark, capsys, how):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    df = session.range(0, 50_000, 1, 8).selectExpr(
        "IF(id % 10 = 0, id, 7) AS key", "id"
    )
    lookup_df = df.filter("key < 999").groupBy("key").agg(F.max("id").alias("last"))

    actual = lookup(df, lookup_df, "key", how).groupBy("key").sum()
    assert sorted(actual.collect()) == sorted(
        df.join(lookup_df, "key", how).groupBy("key").sum().collect()
    )
    actual.explain()
    assert "skew=true" in capsys.readouterr().out


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        lookup(spark.range(3), spark.range(3).selectExpr("int(id) AS id"), "id")


def test_find_new_rows_uses_null_safe_equality(spark):
    existing_df = build_dataframe(
        spark, [(1, None), (3, 2.5), (3, 2.5)], "a INT, b DOUBLE"
    )
    batch_df = build_dataframe(
        spark,
        [(1, None), (2, 1.0), (2, 1.0), (3, 2.0), (None, None)],
        "a INT, b DOUBLE",
    )
    assert Counter(
        map(tuple, find_new_rows(batch_df, existing_df).collect())
    ) == Counter([(2, 1.0), (3, 2.0), (None, None)])


def test_salted_top_n_matches_unsalted_window(skewed):
    order_by = [F.desc("value"), "step"]
    window = Window.partitionBy("key")
    ranked = skewed.withColumns(
        {
            "place": F.row_number().over(window.orderBy(*order_by)),
            "rows": F.count("*").over(window),
        }
    )
    assert_same_rows(
        top_n_per_key_with_count(skewed, ["key"], order_by, 2, "rows"),
        ranked.filter("place <= 2"),
    )


def test_with_previous_row_matches_lag(skewed):
    expected = skewed.withColumn(
        "was",
        F.lag(F.struct("step", "value")).over(
            Window.partitionBy("key").orderBy("step")
        ),
    )
    actual = with_previous_row(
        skewed, "key", "period", ["step"], ["step", "value"], "was"
    )
    columns = ["key", "step", "was.step AS last_step", "was.value"]
    assert_same_rows(actual.selectExpr(columns), expected.selectExpr(columns))


@pytest.mark.parametrize(("reach", "block_rows"), [(7, 40), (30, 10)])
def test_blocks_have_bounded_size_and_include_lookback_rows(skewed, reach, block_rows):
    def with_rolling_sum(df, *keys):
        window = Window.partitionBy(*keys).orderBy("step").rowsBetween(-reach, 0)
        return df.withColumn("total", F.sum("value").over(window))

    session = skewed.sparkSession.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.createDataFrame(skewed.toArrow())
    assert values(find_hot_keys(df, "key", above=50), "key") == ["hot", "warm"]
    blocks = split_into_blocks(df, "key", ["step"], reach, block_rows)
    assert (
        max(values(blocks.groupBy("key", "block").count(), "count"))
        == max(block_rows, reach) + reach
    )
    assert_same_rows(
        with_rolling_sum(blocks, "key", "block")
        .filter("is_own")
        .drop("block", "is_own"),
        with_rolling_sum(df, "key"),
    )


def test_trailing_means_are_accurate_after_outlier(spark, chance):
    series = {
        step: chance.choice([None, chance.uniform(0.001, 0.002)])
        for step in chance.sample(range(1, 400), 200)
    }
    series[0] = 1e200
    df = build_dataframe(
        spark,
        [("k", *row) for row in series.items()],
        "key STRING, step BIGINT, value DOUBLE",
    )
    for row in collect_records(
        with_trailing_means(
            df, "value", Window.partitionBy("key").orderBy("step"), {"mean": 9}
        )
    ):
        frame_values = [
            value
            for step, value in series.items()
            if row["step"] - 9 <= step <= row["step"] and value
        ]
        assert row["mean"] == (
            pytest.approx(statistics.fmean(frame_values), rel=1e-13, abs=0)
            if frame_values
            else None
        )


@pytest.mark.parametrize("length", [3, 25])
def test_trailing_variance_is_accurate_after_outliers_and_zero_when_constant(
    spark, chance, length
):
    series = [
        400.0,
        -400.0,
        *(chance.gauss(0, 1e-5) for _ in range(80)),
        *[0.1, None] * 30,
        *[None] * 30,
        0.3,
        0.1,
    ]
    df = build_dataframe(
        spark,
        [("k", *row) for row in enumerate(series)],
        "key STRING, step INT, value DOUBLE",
    )
    actual = with_trailing_variances(
        df, Window.partitionBy("key").orderBy("step"), {"last": ("value", length)}
    )
    for row in collect_records(actual):
        frame_values = [
            value for value in series[: row["step"] + 1][-length:] if value is not None
        ]
        variance = (
            pytest.approx(statistics.pvariance(frame_values), rel=1e-10, abs=0)
            if frame_values
            else None
        )
        assert row["last"] == {"n": len(frame_values), "variance": variance}


def test_counts_below_and_medians_are_exact(spark, chance):
    value_pool = [
        0.0,
        -0.0,
        1e-9,
        -1e300,
        1e300,
        5.0,
        5.0,
        5.0001,
        *(chance.gauss(0, 3) for _ in range(40)),
    ]
    rows = [
        (chance.choice("aaab"), chance.choice(value_pool), chance.randint(0, 5))
        for _ in range(301)
    ]
    df = build_dataframe(spark, rows, "key STRING, x DOUBLE, y INT")
    ranked = collect_records(with_counts_below(df, {"x_below": "x", "y_below": "y"}))
    assert len(ranked) == len(rows)
    for row in ranked:
        assert row["x_below"] == sum(x < row["x"] for _, x, _ in rows)
        assert row["y_below"] == sum(y < row["y"] for _, _, y in rows)

    df_with_nulls = df.union(
        build_dataframe(spark, [("a", None, None), ("c", None, 4)], df.schema)
    )
    expected = [
        (
            key,
            *(
                statistics.median(row[i] for row in rows if row[0] == key)
                for i in (1, 2)
            ),
        )
        for key in "ab"
    ]
    assert sorted(
        map(tuple, compute_exact_medians(df_with_nulls, ["key"], ["x", "y"]).collect())
    ) == [*expected, ("c", None, 4)]


def test_connected_components_merges_chains_cycles_and_stars_across_batches(
    spark, chance
):
    nodes = [f"n{i}" for i in chance.sample(range(1_000), 130)]
    chain = nodes[:60]
    cycle = nodes[60:80]
    star = nodes[80:]
    edges = [*zip(chain, chain[1:]), *zip(cycle, cycle[1:] + cycle[:1]), ("lone", None)]
    edges += [(leaf, star[0]) for leaf in star * 2]
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    actual = connected_components(
        build_dataframe(session, chance.sample(edges, len(edges)), "a STRING, b STRING")
    )
    expected = [
        (node, min(component))
        for component in (chain, cycle, star)
        for node in component
        if node != min(component)
    ]
    assert sorted(map(tuple, actual.collect())) == sorted(expected)


def test_sum_over_batches_aggregates_all_partitions(spark):
    def compute_histogram(batch):
        return np.bincount(batch["id"] % 100, minlength=100).astype(float)

    assert (
        sum_over_batches(spark.range(0, 1_050, 1, 5), compute_histogram).tolist()
        == [11] * 50 + [10] * 50
    )
    assert sum_over_batches(spark.range(0), compute_histogram) is None


def test_outlier_outside_window_frame_does_not_affect_mean_of_large_values(spark):
    df = build_dataframe(
        spark,
        [(0, 1e30), (60, 2e9), (61, 3e9), (62, 1.0), (90, 4.0)],
        "step BIGINT, value DOUBLE",
    )
    means = with_trailing_means(
        df, "value", Window.partitionBy(F.lit(0)).orderBy("step"), {"mean": 21}
    )
    assert values(means, "mean", "step") == [1e30, 2e9, 2.5e9, (5e9 + 1) / 3, 4]


def test_connected_components_handles_numeric_ids_over_multiple_iterations(
    spark, chance
):
    chain = chance.sample(range(1, 500), 60)
    edges = [
        *zip(chain, chain[1:], strict=False),
        (600, 601),
        (601, None),
        (7_000, 7_000),
    ]
    actual = connected_components(
        build_dataframe(spark, chance.sample(edges, len(edges)), "a BIGINT, b BIGINT"),
        links_per_task=4,
    )
    assert dict(actual.collect()) == {
        node: min(chain) for node in chain if node != min(chain)
    } | {601: 600}


def test_bloom_filter_splits_rows_by_key_without_data_loss(spark):
    df = spark.range(20_000).selectExpr("IF(id = 0, NULL, string(id % 5000)) AS key")
    filter_keys = df.filter("key IS NULL OR key LIKE '%7'")
    passed = apply_bloom_filter(df, filter_keys, "key")
    rejected = apply_bloom_filter(df, filter_keys, "key", rejects=True)
    assert (
        filter_keys.exceptAll(passed).isEmpty() and passed.intersect(rejected).isEmpty()
    )
    assert passed.count() + rejected.count() == 20_000 and passed.count() < 2_100


def test_key_range_predicate_matches_all_keys_with_few_false_positives(spark):
    df = build_dataframe(spark, zip(["A", "A.L", "AB", "M", "M.T", "Z"]), "key STRING")
    assert values(
        df.filter(
            build_key_range_predicate(df.filter("key IN ('A', 'Z')"), "key", "/")
        ),
        "key",
    ) == ["A", "A.L", "Z"]
    assert df.filter(build_key_range_predicate(df.limit(0), "key")).isEmpty()
