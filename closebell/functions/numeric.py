"""Rounding, ratio and aggregation helpers that are robust to dirty price data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any double computed as ratio - 1, with the ratio between 0.5 and 2, is an integer multiple of this unit.
RETURN_UNIT = 2.0**-53


def finite_or_null(value: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.expr(f"IF(abs({value}) < double('inf'), {value}, NULL)")


def round_two_decimals(value: str) -> Column:
    """Round to two decimals: scale by 100 in double precision, round half away from zero, and scale back.

    ``round(value, 2)`` uses the double's decimal string representation. It is ten times slower, and
    returns 1.01 for 1.005, whose binary value is below the midpoint.
    """
    return round_from_hundredths(f"(({value}) * 100)")


def round_from_hundredths(scaled: str) -> Column:
    """Round like ``round_two_decimals``, given a value that is already scaled by 100."""
    return F.expr(round_from_hundredths_sql(scaled))


def round_from_hundredths_sql(scaled: str) -> str:
    """Return the ``round_from_hundredths`` expression as a SQL string."""
    return f"IF(abs({scaled} - rint({scaled})) = 0.5D, round({scaled}), rint({scaled}) + 0D) / 100"


def percent_change(value: str, base: str) -> Column:
    """Return the percentage change from ``base`` to ``value``, or null if ``base`` is 0."""
    return F.expr(f"(try_divide({value}, {base}) - 1) * 100")


def positive_ratio(value: str, base: str) -> Column:
    """Return ``value / base`` if both are positive, otherwise null."""
    return F.expr(f"IF({value} > 0 AND {base} > 0, {value} / {base}, NULL)")


def log_return(value: str, base: str) -> Column:
    """Return ``ln(value / base)`` if both are positive, otherwise null."""
    return F.log(positive_ratio(value, base))


def to_return_units(daily_return: str) -> Column:
    """Convert a daily return to fixed point, as an exact count of ``RETURN_UNIT``.

    Sums of these values are independent of row order, and subtracting a row from a sum
    leaves no rounding error.
    """
    return F.expr(
        f"CAST(CAST({daily_return} / {RETURN_UNIT!r}D AS BIGINT) AS DECIMAL(18, 0))"
    )


def correlation(x: str, y: str) -> Column:
    """Return the Pearson correlation aggregate, clamped to [-1, 1], or null if either series is constant."""
    both_vary = f"min({x}) < max({x}) AND min({y}) < max({y})"
    stddev_product = f"sqrt(var_pop({x}) * var_pop({y}))"
    clamped_corr = f"greatest(-1D, least(1D, covar_pop({x}, {y}) / {stddev_product}))"
    return F.expr(f"IF({both_vary} AND {stddev_product} > 0, {clamped_corr}, NULL)")
