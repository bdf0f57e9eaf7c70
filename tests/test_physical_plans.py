"""Tests for the physical plan properties that determine whether a job scales."""

from __future__ import annotations

import re

import pytest

from closebell.registry import discover_queries

QUERIES = discover_queries()


@pytest.fixture
def plan_of(spark, data_root, capsys):
    """Return a function that explains a named query, with auto-broadcast disabled to simulate large input tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")

    def explain(name, mode="simple"):
        QUERIES[name](session, str(data_root / "sf0.001")).explain(mode)
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain


def get_bar_plan_operators(plan: str) -> str:
    """Return the operators from the plan root through the first file scan, which reads the fund bars."""
    return re.match(r".*?FileScan[^\n]*", plan, re.DOTALL)[0]


@pytest.mark.parametrize(
    "name",
    [
        "performance_history",
        "trend_spells",
        "daily_returns",
        "max_drawdown",
        "growth_panel",
    ],
)
def test_bars_are_shuffled_and_sorted_once_without_python_udfs(plan_of, name):
    plan = plan_of(name)
    bar_operators = get_bar_plan_operators(plan)
    assert re.findall(r"Exchange hashpartitioning\((\w+), \d+\)", bar_operators) == [
        "ticker_full"
    ]
    assert (bar_operators.count("Exchange"), bar_operators.count("Sort [")) == (1, 1)
    assert bar_operators.endswith(
        "struct<ticker:string,ticker_full:string,date:timestamp,close:double,volume:bigint>"
    )
    assert plan.count("BroadcastExchange") == 1
    assert not re.search("Python|Pandas|Arrow", plan)


def test_rolling_volatilities_use_one_shuffle_and_one_sort(plan_of):
    plan = plan_of("custom_volatility_specs")
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)


@pytest.mark.parametrize(
    "name",
    [
        "risk_adjusted_history",
        "rebased_price_series",
        "unusual_moves",
        "requested_bars",
    ],
)
def test_plan_has_no_cartesian_product_nested_loop_join_or_single_partition(
    plan_of, name
):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition", plan_of(name)
    )


@pytest.mark.parametrize("name", ["deduplicated_bars"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_bar_plan_operators(plan_of(name))
    )


@pytest.mark.parametrize("name", ["trailing_dividend_yield"])
def test_trailing_year_filter_is_pushed_down_to_scan(plan_of, name):
    assert re.search(
        r"PushedFilters: [^\n]*GreaterThanOrEqual\(date",
        get_bar_plan_operators(plan_of(name)),
    )


@pytest.mark.parametrize(
    "name", ["performance_history", "custom_volatility_specs", "archived_bars"]
)
def test_generated_methods_stay_below_jit_size_limit(plan_of, name):
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan_of(name, "codegen"))))
        < 8_000
    )
