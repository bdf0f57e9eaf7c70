"""What the refresh and the maintenance jobs leave in the store besides prices, and how they fail."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from closebell.ingest import intake, maintenance
from closebell.plans.requests import missing_ranges, get_ranges_to_fetch
from closebell.settings import PINNED_SETTINGS, Settings
from closebell.sources import schemas
from closebell.sources.feed import normalise_deliveries
from closebell.sources.inputs import Inputs
from closebell.storage.store import Store
from tests.builders import (
    make_bar,
    catalog_lines,
    make_raw_bar,
    build_dataframe,
    make_listing,
    collect_records,
    utc,
    values,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def run_inputs(spark, store):
    """PAYS.L pays a dividend. REPAYS.L, whose symbol contains it, does not, and NEW has no history."""
    stored = [
        make_bar("PAYS.L", "2025-04-09"),
        make_bar("PAYS.L", None),
        make_bar("REPAYS.L", "2025-04-09"),
    ]
    store.prices.replace(build_dataframe(spark, stored, schemas.BARS))
    deliveries = [
        make_raw_bar("PAYS.L", "2025-04-09", 99.0),
        make_raw_bar("PAYS.L", "2025-04-10", dividends=1.0),
        make_raw_bar("REPAYS.L", "2025-04-10"),
        make_raw_bar("NEW", "2025-04-10", dividends=1.0),
        make_raw_bar(None, "2025-04-10"),
    ]
    return (
        catalog_lines(spark, "PAYS.L", "REPAYS.L", "NEW", ""),
        build_dataframe(spark, deliveries, schemas.DELIVERIES),
        PINNED_SETTINGS,
    )


@pytest.fixture
def awkward(spark, awkward_dir):
    return Inputs(spark, str(awkward_dir))


def test_rejected_deliveries_are_kept_once_and_old_ones_not_checked_again(spark, store):
    first, second, third = (make_raw_bar(None, f"2025-04-0{day}") for day in (1, 2, 3))
    for feed in ([first, second], [second, third], [first, first, second, third]):
        intake.quarantine_invalid_deliveries(
            store, build_dataframe(spark, feed, schemas.DELIVERIES)
        )
    assert [text[:10] for text in values(store.rejected_deliveries.read(), "date")] == [
        f"2025-04-0{day}" for day in (1, 2, 3)
    ]


def test_a_gap_is_filled_only_where_the_feed_agrees_with_the_history(spark, store):
    store.prices.replace(
        build_dataframe(
            spark,
            [
                make_bar(name, day)
                for name in "AB"
                for day in ("2025-03-03", "2025-03-10")
            ],
            schemas.BARS,
        )
    )
    deliveries = [
        make_raw_bar("A", "2025-03-03", 100.005),
        make_raw_bar("B", "2025-03-03", 99.0),
    ]
    deliveries += [
        make_raw_bar(name, day, 5.0)
        for name in "AB"
        for day in ("2025-03-04", "2025-03-10")
    ]
    feed = normalise_deliveries(build_dataframe(spark, deliveries, schemas.DELIVERIES))
    (added,) = collect_records(maintenance.fill_gaps(store, feed, PINNED_SETTINGS))
    assert added == make_bar("A", "2025-03-04", 5.0) | {"start_date": date(2025, 3, 4)}
    assert (
        maintenance.fill_gaps(store, feed, PINNED_SETTINGS).isEmpty()
        and store.bars().count() == 5
    )


def test_served_requests_come_from_the_archive_the_second_time(awkward):
    store = Store.working_copy(awkward)
    ranges = get_ranges_to_fetch(awkward["fetch_requests"])
    first = maintenance.serve_requests(
        store, ranges, awkward.feed(), PINNED_SETTINGS.run_time
    )
    second = maintenance.serve_requests(
        store, ranges, awkward.feed().limit(0), PINNED_SETTINGS.run_time
    )
    assert_same_rows(second.drop("source"), first.drop("source"))
    assert second.filter("bars > 0 AND source = 'feed'").isEmpty()


@pytest.mark.parametrize(
    ("run_time", "last_bar", "expected"),
    [
        ("2024-03-13 21:00", None, [("2014-03-14", "2024-03-14")]),
        ("2024-03-11 21:00", "2024-03-08", [("2024-03-11", "2024-03-12")]),
        ("2024-03-10 21:00", "2024-03-08", []),
        ("2024-03-10 21:00", "2024-03-06 23:00", [("2024-03-08", "2024-03-09")]),
        ("2024-03-12 23:30", "2024-03-12", [("2024-03-13", "2024-03-14")]),
    ],
)
def test_ranges_follow_the_run_time(spark, run_time, last_bar, expected):
    catalog = build_dataframe(spark, [make_listing("A")], schemas.CATALOG)
    stored = build_dataframe(spark, [make_bar("A", last_bar)], schemas.BARS)
    found = collect_records(missing_ranges(catalog, stored, Settings(utc(run_time))))
    assert [(str(row["start_date"]), str(row["end_date"])) for row in found] == expected
