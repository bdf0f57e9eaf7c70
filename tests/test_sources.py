"""Tests for parsing catalog lines and feed rows. The malformed inputs are synthetic."""

from __future__ import annotations

import math
import random

import pytest

from closebell.sources import schemas
from closebell.sources.bar_files import (
    parse_archive_files,
    read_archive_files,
    read_backup_files,
)
from closebell.sources.catalog import (
    LAYOUTS,
    parse_catalog,
    read_catalog_files,
    rejected_lines,
)
from closebell.sources.feed import (
    combine_deliveries,
    normalise_deliveries,
    rejected_deliveries,
)
from tests.builders import (
    make_raw_bar,
    build_dataframe,
    number_catalog_lines,
    collect_records,
    utc,
    values,
)


def split_by_hand(line: str) -> list[str | None] | None:
    """Split a CSV line into fields, character by character. Return ``None`` if a quote is misplaced."""
    fields, state = [""], "start"
    for character in line:
        if character == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif character == '"' and state != "plain":
            fields[-1] += '"' * (state == "closed")
            state = "closed" if state == "quoted" else "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1] += character
            state = "plain" if state == "start" else state
    return None if state == "quoted" else [field or None for field in fields]


def test_parse_catalog_matches_reference_parser_on_random_lines(spark):
    rng = random.Random(3)
    tokens = [
        "a",
        "B",
        " ",
        "\t",
        "\r",
        "\\",
        "#",
        "é",
        "\ufeff",
        "\0",
        "%00",
        "'",
        ",",
        '""',
        '""',
        '"',
        "null",
    ]

    def make_random_field():
        text = "".join(rng.choices(tokens, k=rng.choice([0, 1, 1, 2, 3])))
        return rng.choice([text, f'"{text}"', f'"{text}"'])

    lines = [
        ",".join(make_random_field() for _ in range(rng.choice([3, 4, 4, 4, 4, 5])))
        for _ in range(6_000)
    ]
    expected = [
        fields
        for fields in map(split_by_hand, lines)
        if fields and len(fields) == 4 and fields[0]
    ]
    lines_df = build_dataframe(
        spark, number_catalog_lines([*lines, "", "   "]), schemas.CATALOG_LINES
    )
    parsed = [
        list(row[:4]) for row in parse_catalog(lines_df, LAYOUTS["current"]).collect()
    ]
    assert sorted(parsed, key=repr) == sorted(expected, key=repr)
    assert rejected_lines(lines_df, LAYOUTS["current"]).count() == len(lines) - len(
        expected
    )


def test_rejected_lines_include_location_and_reason(spark):
    lines_df = build_dataframe(
        spark,
        number_catalog_lines(["A,b,c,d", 'A,"b,c,d', "A,b,c", ",b,c,d"]),
        schemas.CATALOG_LINES,
    )
    rejected = collect_records(rejected_lines(lines_df, LAYOUTS["current"]), "line_no")
    assert [(row["file_name"], row["line_no"], row["reason"]) for row in rejected] == [
        ("funds.csv", 3, "misplaced quote"),
        ("funds.csv", 4, "wrong number of fields"),
        ("funds.csv", 5, "no symbol"),
    ]


def test_long_description_is_not_truncated(spark):
    lines_df = build_dataframe(
        spark,
        number_catalog_lines(['A,"' + 'x, ""y"" ' * 50_000 + '",GBP,shares']),
        schemas.CATALOG_LINES,
    )
    assert values(parse_catalog(lines_df, LAYOUTS["current"]), "description") == [
        'x, "y" ' * 50_000
    ]


def test_catalog_files_are_read_from_disk(spark, tmp_path):
    (tmp_path / "one.csv").write_bytes(
        "header\r\n\r\nA,A.L,GBP,Fund®,paying,\r\n".encode()
    )
    (tmp_path / "two.csv").write_text("header\nalias,B.L,USD,Fund,paying,A.L")
    catalog_df = parse_catalog(
        read_catalog_files(spark, str(tmp_path)), LAYOUTS["legacy"]
    )
    assert sorted(map(tuple, catalog_df.collect())) == [
        ("A", "A.L", "GBP", "Fund®", "paying", None),
        ("alias", "B.L", "USD", "Fund", "paying", "A.L"),
    ]


def test_raw_files_are_classified_as_archive_or_backup(spark, tmp_path):
    ticker_dir = tmp_path / "A+ B=X"
    ticker_dir.mkdir()
    for file_name in (
        "20250407_20250412.csv",
        "20250407_20250412.other",
        "2025-04-07_2025-04-07.csv",
    ):
        (ticker_dir / file_name).write_text(
            "Date,Close\n2025-04-07 00:00:00+00:00,1.5\n"
        )
    (archived_bar,) = collect_records(
        parse_archive_files(read_archive_files(spark, str(tmp_path)))
    )
    assert (archived_bar["ticker_full"], archived_bar["close"]) == (
        ticker_dir.name,
        1.5,
    )
    assert (archived_bar["start_date"].day, archived_bar["end_date"].day) == (7, 12)
    backups_df = read_backup_files(spark, str(tmp_path))
    assert values(backups_df, "backup_save_path") == [
        str(ticker_dir / "2025-04-07_2025-04-07.csv")
    ]


def test_deliveries_are_normalised_or_rejected_unchanged(spark):
    rows = [
        make_raw_bar("A.B.C", "2025-04-07", math.nan, date="2025-04-07T00:00:00+09:00"),
        make_raw_bar(None, "2025-04-07", math.inf),
        make_raw_bar("A", "2025-04-07", date=None),
        make_raw_bar("A", "2025-04-07", date="07/04/2025", capital_gains=1.5),
    ]
    deliveries_df = build_dataframe(spark, rows, schemas.DELIVERIES)
    (normalised,) = collect_records(normalise_deliveries(deliveries_df))
    assert (normalised["ticker"], normalised["close"]) == ("A", None)
    assert (normalised["date"], normalised["trade_day"].day) == (
        utc("2025-04-06 15:00"),
        7,
    )
    rejected = collect_records(rejected_deliveries(deliveries_df), "reason")
    assert [row["reason"] for row in rejected] == [
        "no date",
        "no symbol",
        "unreadable date",
    ]
    assert (
        rejected[1]["close"],
        rejected[2]["date"],
        rejected[2]["capital_gains"],
    ) == (math.inf, "07/04/2025", 1.5)


def test_combines_batches_with_different_schemas(spark):
    first_df = build_dataframe(
        spark,
        [("A", 2, "x")],
        "Ticker_Full STRING, `Stock Splits` INT, `Adj Close` STRING",
    )
    second_df = build_dataframe(spark, [(1.5, "B")], "Close DOUBLE, ticker_full STRING")
    combined_df = combine_deliveries([first_df, second_df, second_df.limit(0)])
    assert combined_df.schema == schemas.DELIVERIES
    assert values(combined_df, "close", "ticker_full") == [None, 1.5]
    assert values(combined_df, "stock_splits", "ticker_full") == [2.0, None]
    with pytest.raises(ValueError, match="no batches"):
        combine_deliveries([])
