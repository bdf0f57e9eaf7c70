"""Trailing means and variances in constant time per row.

Spark recomputes a sliding frame for every row, so a 252-row window costs 252 operations per
row. A running total costs one, and a trailing sum is the difference of two totals. A naive
subtraction would lose precision on small values that follow a large outlier, so each value
is split into components whose totals are either exact or very small.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Up to this many rows, Spark's sliding frame is as cheap as running totals.
_SHORT_FRAME_ROWS = 10

# Values of at least this magnitude are excluded from the running totals and summed per frame.
_OUTLIER_MAGNITUDE = 2**30


def _quantise(expr: str, bits: int) -> str:
    """Build SQL that rounds ``expr`` to a multiple of 2 ** -bits. Such multiples sum without rounding error."""
    return f"rint(({expr}) * {2**bits}D) / {2**bits}D"


def _running_totals(
    value_col: str, components: Mapping[str, str], window: WindowSpec
) -> Column:
    """Return a struct with the running non-null count ``n`` and the running sum of each component."""
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = (
        F.expr(f"sum(coalesce({expr}, 0D))").over(cumulative_window).alias(name)
        for name, expr in components.items()
    )
    return F.struct(F.count(value_col).over(cumulative_window).alias("n"), *sums)


def _running_total_delta(current_col: str, previous_col: str, *fields: str) -> str:
    """Build SQL for the combined change in the given running totals. A null ``previous_col`` counts as 0."""
    return (
        "("
        + " + ".join(
            f"({current_col}.{name} - coalesce({previous_col}.{name}, 0))"
            for name in fields
        )
        + ")"
    )


def with_trailing_means(
    df: DataFrame, value_col: str, window: WindowSpec, spans: Mapping[str, int]
) -> DataFrame:
    """Add one column per span with the trailing mean of the non-null values in that span.

    ``window`` must be ordered by one integer column without ties. Spans are in that column's
    units, and both bounds are inclusive.
    """
    is_outlier = f"abs({value_col}) >= {_OUTLIER_MAGNITUDE}"
    inlier_value = f"IF({is_outlier}, 0D, {value_col})"
    components = {
        "coarse": _quantise(inlier_value, 12),
        "fine": f"{inlier_value} - {_quantise(inlier_value, 12)}",
        "wild": f"double({is_outlier})",
    }
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running_cols = {
        "_totals": _running_totals(value_col, components, window),
        "_wild": F.expr(f"collect_list(IF({is_outlier}, {value_col}, NULL))").over(
            cumulative_window
        ),
    }
    previous_totals, means = {}, {}
    for name, span in spans.items():
        outlier_count = f"int({_running_total_delta('_totals', name, 'wild')})"
        outlier_sum = f"IF({outlier_count} = 0, 0D, aggregate(slice(_wild, -{outlier_count}, {outlier_count}), 0D, (total, one) -> total + one))"
        total = (
            f"{outlier_sum} + {_running_total_delta('_totals', name, 'coarse', 'fine')}"
        )
        previous_totals[name] = F.last("_totals").over(
            window.rangeBetween(Window.unboundedPreceding, -span - 1)
        )
        means[name] = F.expr(
            f"try_divide({total}, {_running_total_delta('_totals', name, 'n')})"
        )
    return (
        df.withColumns(running_cols)
        .withColumns(previous_totals)
        .withColumns(means)
        .drop(*running_cols)
    )


def with_trailing_variances(
    df: DataFrame, window: WindowSpec, frames: Mapping[str, tuple[str, int]]
) -> DataFrame:
    """Add one struct per ``name: (column, length)`` with statistics over the column's last ``length`` rows.

    ``n`` is the non-null count. ``variance`` is the population variance of the non-null values, and is
    exactly 0 if they are all equal. Values are expected to be similar in magnitude to log returns.
    """
    short_frames = {
        name: frame for name, frame in frames.items() if frame[1] <= _SHORT_FRAME_ROWS
    }
    long_frames = {
        name: frame for name, frame in frames.items() if name not in short_frames
    }
    if short_frames:
        df = df.withColumns(
            {
                name: _sliding_variance(*frame, window)
                for name, frame in short_frames.items()
            }
        )
    return _with_running_variances(df, window, long_frames) if long_frames else df


def _sliding_variance(value_col: str, length: int, window: WindowSpec) -> Column:
    frame = window.rowsBetween(1 - length, Window.currentRow)
    return F.struct(
        F.count(value_col).over(frame).alias("n"),
        F.var_pop(value_col).over(frame).alias("variance"),
    )


def _with_running_variances(
    df: DataFrame, window: WindowSpec, frames: Mapping[str, tuple[str, int]]
) -> DataFrame:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running_cols, run_offsets = {}, {}
    for value_col in dict.fromkeys(value_col for value_col, _ in frames.values()):
        square = f"{value_col} * {value_col}"
        components = {
            "total": value_col,
            "coarse": _quantise(square, 30),
            "fine": f"{square} - {_quantise(square, 30)}",
        }
        running_cols[f"_totals_{value_col}"] = _running_totals(
            value_col, components, window
        )
        running_cols[f"_last_{value_col}"] = F.last(value_col, ignorenulls=True).over(
            preceding_window
        )
        # Number of non-null values before the current run of equal values.
        count_before_change = (
            f"IF({value_col} != _last_{value_col}, _totals_{value_col}.n - 1, 0)"
        )
        run_offsets[f"_unlike_{value_col}"] = F.expr(
            f"max({count_before_change})"
        ).over(cumulative_window)

    previous_totals, variances = {}, {}
    for name, (value_col, length) in frames.items():
        totals_col = f"_totals_{value_col}"
        count = _running_total_delta(totals_col, name, "n")
        total = _running_total_delta(totals_col, name, "total")
        sum_squares = _running_total_delta(totals_col, name, "coarse", "fine")
        all_equal = f"_unlike_{value_col} <= coalesce({name}.n, 0)"
        sum_squared_deviations = f"IF({all_equal}, 0D, greatest({sum_squares} - {total} * {total} / {count}, 0D))"
        previous_totals[name] = F.lag(totals_col, length).over(window)
        variances[name] = F.expr(
            f"named_struct('n', {count}, 'variance', try_divide({sum_squared_deviations}, {count}))"
        )
    return (
        df.withColumns(running_cols)
        .withColumns(run_offsets | previous_totals)
        .withColumns(variances)
        .drop(*running_cols, *run_offsets)
    )
