"""A small market dataset covering the edge cases and data quality issues that the jobs must handle.

All data is synthetic, including the deliberately corrupted lines and files.
"""

from __future__ import annotations

import math
import random
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq

from closebell.sources.catalog import LAYOUTS
from closebell.sources.inputs import INPUT_SCHEMAS
from tests.builders import (
    build_arrow_table,
    make_bar,
    make_daily_bars,
    make_raw_bar,
    make_listing,
    number_catalog_lines,
    utc,
)

_LONDON, _NEW_YORK, _PARIS, _TOKYO = map(
    ZoneInfo, ("Europe/London", "America/New_York", "Europe/Paris", "Asia/Tokyo")
)

# Symbol, exchange time zone, currency, fund type, calendar days of history.
_FUNDS = [
    ("ERNS.L", _LONDON, "GBP", "cash", 900),
    ("ERNS.A", _LONDON, "EUR", "cash", 40),
    ("OLD", _NEW_YORK, "USD", "shares", 2000),
    ("BOLD", _NEW_YORK, "USD", "shares", 500),
    ("UMB.A.L", _LONDON, "GBP", "shares", 450),
    ("UMB.B.L", _LONDON, "USD", "bonds", 450),
    ("UMB.C.P", _PARIS, "EUR", "bonds", 420),
    ("UMB.Ａ", _PARIS, "GBP", "Bonds", 300),
    ("UMB.\U0001d400", _PARIS, "GBP", None, 300),
    ("EAST.T", _TOKYO, "JPY", "shares", 420),
    ("EASTUSD.T", _TOKYO, "USD", "unclassified", 250),
    (' pad, "quote" ', _NEW_YORK, "usd", "all", 60),
    (".DOT", _PARIS, None, "", 30),
    ("EURGBP=X", _LONDON, "GBP", "rate", 380),
    ("GBP=X", _LONDON, "GBP", "rate", 1900),
]
_STORED_UNTIL = utc("2025-04-04 12:00")
_SPECS = [
    ("short", 1, 2),
    ("same", 1, 2),
    ("a `b`.c", 3, 40),
    ("no lag", 0, 5),
    ("no window", 1, 1),
]
_DIRTY_VALUES = (None, math.nan, math.inf, -math.inf, 0.0, -1.0)

# Day of January 2025, close and split ratio: unadjusted, adjusted, and an unadjusted reverse split.
_SPLITS = [(4, 30, 3), (6, 31, 2), (7, 62, 0.5)]


def write_edge_case_market(output_dir: Path) -> None:
    """Generate the edge-case dataset and write all input tables to ``output_dir``."""
    rng = random.Random(7)
    histories = {
        symbol: _generate_history(symbol, exchange_tz, days, rng)
        for symbol, exchange_tz, _, _, days in _FUNDS
    }
    backups, audit_log = _build_backups(histories["BOLD"])
    tables = {
        "historical_prices": _stored(histories, rng),
        "provider_bars": _generate_deliveries(histories, rng),
        "ticker_ref": _catalog(),
        "catalog_lines": _build_catalog_lines(),
        "legacy_catalog_lines": _build_legacy_lines(),
        "archive_batches": _build_archive_files(),
        "fetch_requests": _requests(rng),
        "data_backups": audit_log,
        "backup_files": backups,
        "volatility_specs": _SPECS,
    }
    write_tables(
        output_dir, {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
    )


def write_tables(output_dir: Path, tables: dict[str, list]) -> None:
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            build_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )


def _generate_history(
    symbol: str, exchange_tz: ZoneInfo, days: int, rng: random.Random
) -> list[dict]:
    is_rate = symbol.endswith("=X")
    close = 0.8 if is_rate else rng.uniform(5, 200)
    bars = []
    for days_ago in range(days, -1, -1):
        day = date(2025, 4, 11) - timedelta(days=days_ago)
        close *= 1 + rng.gauss(0, 0.01)
        if day.weekday() < 5 and not 100 < days_ago < 110:
            volume = 0 if is_rate else rng.choice([1, 500, 2**33])
            bars.append(
                make_bar(
                    symbol,
                    datetime.combine(day, time(), exchange_tz),
                    close,
                    volume=volume,
                    high=close * 1.01,
                )
            )
    return bars


def _corrupt_bars(bars: list[dict], rng: random.Random) -> list[dict]:
    """Return a copy of the bars with random invalid values, duplicate rows and conflicting versions."""
    corrupted_bars = []
    for original in bars:
        row = dict(original)
        if rng.random() < 0.04:
            row[rng.choice(["open", "high", "low", "close", "close", "dividends"])] = (
                rng.choice(_DIRTY_VALUES)
            )
        if rng.random() < 0.02:
            row["volume"] = rng.choice([0, None, -5])
        corrupted_bars.append(row)
        if rng.random() < 0.06:
            corrupted_bars.append(
                row
                | rng.choice(
                    [
                        {},
                        {"volume": 1},
                        {"close": original["close"] * 1.001},
                        {"open": None},
                    ]
                )
            )
    return corrupted_bars


def _stored(histories: dict[str, list[dict]], rng: random.Random) -> list[dict]:
    rows = _corrupt_bars(
        [
            row
            for bars in histories.values()
            for row in bars
            if row["date"] < _STORED_UNTIL
        ],
        rng,
    )
    base_bars = histories["OLD"]
    return [
        *rows,
        *[base_bars[-20]] * 2_000,
        *make_daily_bars("FLAT", "2024-01-01", [0.1] * 465),
        *make_daily_bars(
            "WILD",
            "2024-01-01",
            [1e15 if day == 30 else 3 + day % 7 / 9 for day in range(465)],
        ),
        *make_daily_bars("SPLIT", "2025-01-01", [90, 91, None, 30, 31, 31, 62]),
        *(
            make_bar("SPLIT", f"2025-01-0{day}", close, volume=11, stock_splits=ratio)
            for day, close, ratio in _SPLITS
        ),
        # Bars with a mismatched ticker: lower precedence, higher precedence, and a tie on all other columns.
        base_bars[-30] | {"ticker": "GBP=X", "volume": -9},
        base_bars[-31] | {"ticker": "EURGBP=X", "volume": 2**40, "close": 0.9},
        base_bars[-32] | {"ticker": "UMB", "volume": 2**40},
        base_bars[-32] | {"volume": 2**40},
        base_bars[-300] | {"ticker": "STRAY", "volume": 2**40},
        histories["GBP=X"][-40] | {"ticker_full": "A.GBP", "close": 0.7},
        # When daylight saving time ends, 00:30 and 01:30 UTC are both 02:30 in Paris.
        make_bar("BOLD", "2024-10-27 00:30", 50),
        make_bar("BOLD", "2024-10-27 01:30", 51),
        make_bar("OLD", "2024-10-27 00:30", 52),
        make_bar("OLD", "2024-10-27 01:30", 53, volume=0),
        make_bar("OLD", "2024-10-27 01:10", 54),
        make_bar("GBP=X", "2024-10-27 00:45", 0.81, volume=0),
        make_bar("AGES", "1965-03-01 12:00:00.000001", 1),
        make_bar("AGES", "2075-03-01 12:00", 2),
        make_bar("UNDATED", None),
        make_bar("OLD", None),
        make_bar("", "2025-01-01"),
        make_bar("UNLISTED", "2025-04-11"),
    ]


def _generate_deliveries(
    histories: dict[str, list[dict]], rng: random.Random
) -> list[dict]:
    rows = [
        row
        | {
            "date": row["date"].isoformat(rng.choice(" T")),
            "landed_at": _random_arrival_time(row["date"], rng),
        }
        for symbol, bars in histories.items()
        if symbol != "UMB.C.P"
        for row in _corrupt_bars(bars[-400:], rng)
    ]
    invalid_timestamps = [
        None,
        "",
        "2025-02-30 00:00:00+00:00",
        "2025-04-09 00:00:00",
        "2025-04-09 00:00:00+18:01",
    ]
    return [
        *rows,
        *[rows[-1]] * 1_000,
        *(make_raw_bar("OLD", "2025-04-09", date=text) for text in invalid_timestamps),
        *(
            make_raw_bar(symbol, "2025-04-09")
            for symbol in (None, "old", " OLD", "", "UNDATED")
        ),
        *(
            make_raw_bar("BOLD", day, 60, dividends=0.5)
            for day in ("2025-04-08", "2025-04-10", "2015-04-10", "2025-04-14")
        ),
        *(
            make_raw_bar("NEW", day, dividends=1.0)
            for day in ("2015-04-12", "2015-04-13", "2025-04-11", "2025-04-12")
        ),
        # A correction with the same instant but a different UTC offset, which moves the bar to the previous week.
        make_raw_bar("MOVED", "2025-03-03", 7),
        make_raw_bar("MOVED", "2025-04-10", 8, date="2025-03-02 23:00:00-01:00"),
        make_raw_bar("WITHDRAWN", "2024-01-02"),
        make_raw_bar("WITHDRAWN", "2024-01-02", volume=0, landed_at=utc("2025-04-11")),
        make_raw_bar("FLAT", "2024-10-27", 0.2, date="2024-10-27 02:30:00+01:00"),
        make_raw_bar("FLAT", "2025-04-10", 0.3, date="2024-10-27 02:30:00+02:00"),
    ]


def _random_arrival_time(event_time: datetime, rng: random.Random) -> datetime:
    return event_time.astimezone(UTC) + timedelta(
        hours=rng.choice([20, 20, 20, 48, 49, -0.5, 3_000])
    )


def _catalog() -> list[dict]:
    return [
        *(
            make_listing(symbol, currency, f"iShares MSCI SPDR® {symbol}", fund_type)
            for symbol, _, currency, fund_type, _ in _FUNDS
        ),
        *(
            make_listing(symbol, fund_type="cash")
            for symbol in ("FLAT", "FLAT", "SPLIT", "UNDATED", "GONE", "WITHDRAWN")
        ),
        make_listing("WILD", description="MSiShares CI " + "long " * 2_000),
        make_listing("AGES", "USD", None),
        make_listing("BOLD", None),
        make_listing("BOLD", "EUR", None, None),
        {"currency": "GBP"},
    ]


def _quote_csv_field(text: str | None) -> str:
    return '"' + (text or "").replace('"', '""') + '"'


def _build_catalog_lines() -> list[tuple]:
    listings = [
        row for row in _catalog() if row.get("ticker_full") not in ("GONE", ".DOT")
    ]
    lines = [
        ",".join(_quote_csv_field(row.get(name)) for name in LAYOUTS["current"].fields)
        for row in listings
    ]
    edge_case_lines = [
        "",
        "  ",
        "NEW,,,",
        "OLD,Renamed,USD,shares",
        "A,b,c",
        "A,b,c,d,e",
        'A,"b,c,d',
        'A,b"x,c,d',
        '"",b,c,d',
    ]
    return number_catalog_lines(lines) + number_catalog_lines(
        edge_case_lines, "more.csv"
    )


def _build_legacy_lines() -> list[tuple]:
    fund_lines = [
        f"alias,{_quote_csv_field(symbol)},{currency or ''},Fund,paying,"
        for symbol, _, currency, _, _ in _FUNDS[2:7]
    ]
    cycle_lines = [
        f",R{index * 7 % 30},GBP,Fund,paying,R{(index + 1) * 7 % 30}"
        for index in range(30)
    ]
    return number_catalog_lines(
        [
            *fund_lines,
            *cycle_lines,
            "X,,GBP,Fund,paying,R1",
            ",SELF,GBP,,,SELF",
            "0,Z1,,,,",
            "Z2,Z2,,,,0",
        ]
    )


def _build_archive_files() -> list[tuple]:
    week = (date(2025, 4, 7), date(2025, 4, 12))
    lines = "2025-04-07 00:00:00+01:00,1e1,7,0.5\n2025-04-08T00:00:00+01:00,inf,7.0,\n2025-04-09,1,1,1\n2025-04-10 00:0"
    files = [
        ("UMB.A.L", *week, "Date,Close,Volume,Dividends\n" + lines),
        ("UMB.A.L", *week, "DATE,Stock Splits,volume,stock_splits\n" + lines + "\n\n"),
        ("UMB.B.L", *week, ""),
        (
            "OLD",
            date(2025, 4, 1),
            week[1],
            "date,close\n2025-04-07 00:00:00-04:00, 1\n2025-04-08 00:00:00-04:00,1d\n",
        ),
        (
            "SPLIT",
            date(2015, 4, 13),
            week[1],
            ",date,close,volume\n0,2025-01-01 00:00:00+00:00,.5,9223372036854775808",
        ),
        ("ERNS.L", date(2024, 1, 1), date(2024, 1, 6), "close\n1\n"),
    ]
    return [
        (
            f"raw/{index}.csv",
            *request,
            utc("2025-04-11") + timedelta(hours=index // 2),
            content,
        )
        for index, (*request, content) in enumerate(files)
    ]


def _requests(rng: random.Random) -> list[tuple]:
    days = [None, *(date(2025, 3, 20) + timedelta(days=offset) for offset in range(25))]
    ranges = [
        (rng.choice(["OLD", "OLD", "EAST.T", "old", None]), *rng.choices(days, k=2))
        for _ in range(80)
    ]
    ranges += [
        (symbol, date(2025, 4, 5), date(2025, 4, 14))
        for symbol in ("UMB.A.L", "UMB.A.L", "UMB.B.L")
    ]
    ranges += [
        ("BOLD", date(1900, 1, 1), date(9999, 1, 1)),
        *[("NEW", date(2025, 4, 10), date(2025, 4, 10))] * 2,
    ]
    return [
        (
            request_id,
            *bounds,
            utc("2025-04-10 19:59:59") + timedelta(seconds=request_id % 2),
        )
        for request_id, bounds in enumerate(ranges)
    ]


def _build_backups(history: list[dict]) -> tuple[list[tuple], list[tuple]]:
    bars = history[-30:-10]
    lines = (
        f"{index},X,{row['date']},{row['close'] * (1 + index % 2)}\n"
        for index, row in enumerate(bars)
    )
    content = ",ticker,date,close\n" + "".join(lines)
    file_name = f"{bars[0]['date'].date()}_{bars[-1]['date'].date()}.csv"
    files = {
        "a": content,
        "b": content,
        "cut": content[:200],
        "empty": "",
        "unlogged": content,
    }
    audit_entries = [
        ("GONE", 1, "a"),
        ("GONE", 1, "b"),
        ("GONE", 1, "b"),
        ("GONE", 2, "cut"),
        ("GONE", 3, "lost"),
    ]
    audit_entries += [
        ("BOLD", 1, "a"),
        ("BOLD", 2, "cut"),
        ("BOLD", 3, "empty"),
        ("ALSO.GONE", 1, "a"),
        ("NEVER", 1, "empty"),
    ]
    return (
        [(f"raw/{name}/{file_name}", text) for name, text in files.items()],
        [
            (symbol, utc(f"2025-04-0{day}"), f"raw/{name}/{file_name}")
            for symbol, day, name in audit_entries
        ],
    )
