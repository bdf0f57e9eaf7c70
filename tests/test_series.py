"""Tests for vectorised operations on sorted series."""

from __future__ import annotations

import numpy as np
import pytest

from closebell.operators.series import map_series, sliding_variances
from tests.builders import values


@pytest.mark.parametrize("length", [2, 5, 21, 100, 101])
def test_sliding_variances_preserve_precision_after_outlier(length):
    series = np.r_[
        1e9, 3 + np.random.default_rng(0).normal(0, 1e-6, 69), np.full(30, 0.1)
    ]
    windows = [series[end - length : end] for end in range(length, len(series) + 1)]
    expected = np.r_[
        np.full(length - 1, np.nan), [(window - window[0]).var() for window in windows]
    ]
    np.testing.assert_allclose(sliding_variances(series, length), expected, rtol=1e-12)


def test_map_series_preserves_groups_and_order_across_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    input_df = session.range(100).selectExpr(
        "nullif(id % 5, 4) AS key", "99 - id AS step"
    )

    def collect_steps_by_key(table):
        return table.group_by("key", use_threads=False).aggregate([("step", "list")])

    schema = input_df.selectExpr("array(nullif(step, -1)) AS step_list").schema
    result_df = map_series(
        input_df,
        ["key"],
        ["step"],
        ["step"],
        collect_steps_by_key,
        schema,
        table_bytes=1,
    )
    assert values(result_df, "step_list") == [
        list(range(start, 100, 5)) for start in range(5)
    ]
