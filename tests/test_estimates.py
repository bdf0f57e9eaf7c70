"""Tests comparing sketch-based approximate queries with exact results."""

from __future__ import annotations

import math

import pytest

from closebell.audits.queries import approx_traded_listings
from closebell.risk.queries import approx_return_quantiles
from tests.builders import collect_records
from tests.comparison import get_expected_rows


@pytest.fixture(params=["usual", "awkward", "empty"])
def folder(request, data_root, awkward_dir, empty_dir):
    return str(
        {"usual": data_root / "sf0.1", "awkward": awkward_dir, "empty": empty_dir}[
            request.param
        ]
    )


def test_listing_counts_are_within_five_percent(spark, folder):
    exact_rows = (
        get_expected_rows("exact_traded_listings", folder)
        .sort_by("month_start")
        .to_pylist()
    )
    for actual, expected in zip(
        collect_records(approx_traded_listings(spark, folder), "month_start"),
        exact_rows,
        strict=True,
    ):
        approx_counts = {
            name: pytest.approx(expected[name], rel=0.05, abs=2)
            for name in ("listings", "listings_12m")
        }
        assert actual == expected | approx_counts
