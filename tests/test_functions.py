"""Tests comparing column expressions and settings with plain Python results. Malformed strings are synthetic."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest

from closebell.functions import dates, numeric, text
from closebell.settings import PINNED_SETTINGS, Settings
from tests.builders import build_dataframe, utc, values


def evaluate(spark, data_type, inputs, column):
    df = build_dataframe(spark, enumerate(inputs), f"place INT, x {data_type}")
    return values(df.withColumn("result", column), "result", "place")


def test_round_two_decimals_rounds_exact_binary_ties_away_from_zero(spark):
    cases = {
        1.005: 1.0,
        0.125: 0.13,
        -0.125: -0.13,
        0.375: 0.38,
        0.004999999999999999: 0.0,
        1e300: 1e300,
        None: None,
    }
    assert evaluate(spark, "DOUBLE", cases, numeric.round_two_decimals("x")) == list(
        cases.values()
    )


def test_round_two_decimals_never_returns_negative_zero(spark):
    assert (
        math.copysign(
            1, *evaluate(spark, "DOUBLE", [-0.001], numeric.round_two_decimals("x"))
        )
        == 1
    )


def test_finite_or_null_returns_null_for_nan_and_infinities(spark):
    inputs = [math.nan, math.inf, -math.inf, None, -1.7e308]
    assert evaluate(spark, "DOUBLE", inputs, numeric.finite_or_null("x")) == [
        None,
        None,
        None,
        None,
        -1.7e308,
    ]


def test_to_return_units_is_lossless(spark):
    returns = [price / 97.3 - 1 for price in (59.0, 97.2999, 97.3, 97.31, 136.0)]
    units = evaluate(spark, "DOUBLE", returns, numeric.to_return_units("x"))
    assert [int(count) * numeric.RETURN_UNIT for count in units] == returns


def test_local_time_conversion_handles_daylight_saving(spark):
    instants = [
        utc(ts)
        for ts in (
            "2024-03-31 00:59",
            "2024-03-31 01:00",
            "2024-06-30 22:00",
            "1969-12-31 22:59:59.5",
        )
    ]
    local_times = [
        instant.astimezone(ZoneInfo("Europe/Paris")).replace(tzinfo=None)
        for instant in instants
    ]
    local_micros = evaluate(
        spark, "TIMESTAMP", instants, dates.to_local_micros("x", "Europe/Paris")
    )
    assert (
        evaluate(
            spark, "BIGINT", local_micros, dates.local_micros_to_timestamp_ntz("x")
        )
        == local_times
    )
    local_dates = evaluate(
        spark, "TIMESTAMP", instants, dates.to_local_date("x", "Europe/Paris")
    )
    assert local_dates == [local_time.date() for local_time in local_times]


def test_floor_to_hours_rounds_negative_durations_down(spark):
    durations = [-1, 0, dates.HOUR_MICROS - 1, dates.HOUR_MICROS]
    assert evaluate(spark, "BIGINT", durations, dates.floor_to_hours("x")) == [
        -1,
        0,
        0,
        1,
    ]


def test_counts_weekdays_before_and_after_unix_epoch(spark):
    days = [date(1969, 12, 20) + timedelta(days=offset) for offset in range(25)]
    intervals = [
        {"low": low, "high": high} for low in days for high in days if low <= high
    ]
    expected = [
        sum(
            interval["low"] <= day < interval["high"] and day.weekday() < 5
            for day in days
        )
        for interval in intervals
    ]
    assert (
        evaluate(
            spark,
            "STRUCT<low: DATE, high: DATE>",
            intervals,
            dates.count_weekdays("x.low", "x.high"),
        )
        == expected
    )


def test_venue_timestamp_validation_is_strict(spark):
    valid = [
        "2024-02-29 23:59:59+18:00",
        "2024-01-01T00:00:00-00:00",
        "0001-01-01 00:00:00-05:30",
    ]
    invalid = [
        None,
        "2023-02-29 00:00:00+00:00",
        "2024-01-01 24:00:00+00:00",
        "2024-01-01 00:00:60+00:00",
        "2024-01-01 00:00:00+18:01",
        "2024-01-01 00:00:00+05:60",
        "2024-01-01 00:00:00Z",
        "2024-01-01t00:00:00+00:00",
        "2024-01-01 00:00:00.5+00:00",
        " 2024-01-01 00:00:00+00:00",
        "2024-01-01 00:00:00+00:00\n",
        "2024-1-1 00:00:00+00:00",
        "２０２４-01-01 00:00:00+00:00",
    ]
    assert evaluate(spark, "STRING", valid + invalid, text.is_venue_timestamp("x")) == [
        True
    ] * len(valid) + [False] * len(invalid)


def test_numeric_parsing_is_strict(spark):
    double_cases = {"1": 1.0, "-.5": -0.5, "+2.": 2.0, "1E-2": 0.01} | dict.fromkeys(
        ["1d", " 1", "0x1p3", "NaN", ""]
    )
    long_cases = {
        "-7": -7,
        "+7": 7,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "7.0": None,
        "1e3": None,
        "7 ": None,
    }
    assert evaluate(spark, "STRING", double_cases, text.try_parse_double("x")) == list(
        double_cases.values()
    )
    assert evaluate(spark, "STRING", long_cases, text.try_parse_long("x")) == list(
        long_cases.values()
    )


def test_words_are_removed_sequentially(spark):
    cases = {
        "a b Fund": "Fund",
        "ba  Fund": "Fund",
        "ab  Fund": "a Fund",
        "A Fund": "A Fund",
        None: None,
    }
    assert evaluate(
        spark, "STRING", cases, text.remove_words("x", ["a ", "b "])
    ) == list(cases.values())


def test_settings_derive_dates_from_run_time():
    assert (PINNED_SETTINGS.today, PINNED_SETTINGS.lookback_start) == (
        date(2025, 4, 11),
        date(2015, 4, 12),
    )
    assert (PINNED_SETTINGS.year_start, PINNED_SETTINGS.current_since) == (
        date(2024, 4, 12),
        date(2025, 3, 28),
    )
    leap_day_settings = Settings(utc("2024-02-28 23:30"))
    assert (leap_day_settings.today, leap_day_settings.lookback_start) == (
        date(2024, 2, 29),
        date(2014, 3, 1),
    )


def test_run_time_requires_time_zone():
    with pytest.raises(ValueError, match="time zone"):
        Settings(datetime(2025, 1, 1))
