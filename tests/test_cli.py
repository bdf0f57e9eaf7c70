"""End-to-end CLI tests, from ingesting catalog files and raw bars to writing reports."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from closebell.cli import main
from closebell.registry import discover_queries
from closebell.reports.stored_volatility import VolatilityTable
from closebell.sources import schemas
from tests.awkward_market import write_tables
from tests.builders import build_arrow_table, make_daily_bars, make_raw_bar, values

RUN_TIME_ARGS = ["--run-time", "2025-04-11T21:00Z"]


def test_store_lifecycle(spark, store, tmp_path, capsys):
    history = make_daily_bars("A.L", "2024-08-01", [100] * 253) + make_daily_bars(
        "PAYS", "2025-04-10", [5]
    )
    raw_bars = [
        make_raw_bar("A.L", "2025-04-11", 110),
        make_raw_bar("PAYS", "2025-04-11", dividends=1.0),
    ]
    write_tables(tmp_path, {"historical_prices": history, "provider_bars": raw_bars})
    (tmp_path / "funds.csv").write_text(
        "header\nA.L,Fund,GBP,shares\nPAYS,Fund,GBP,shares\n"
    )
    store_args = ["--store", store.root]

    main(
        [
            "refresh",
            *store_args,
            *RUN_TIME_ARGS,
            "--inputs",
            str(tmp_path),
            "--catalog-files",
            str(tmp_path / "funds.csv"),
        ]
    )
    statements = [
        "CREATE TEMP VIEW risers AS SELECT * FROM latest_performance WHERE r_1d > 0",
        "TABLE risers",
    ]
    main(
        [
            "sql",
            *store_args,
            *RUN_TIME_ARGS,
            *statements,
            "--output",
            str(tmp_path / "report"),
        ]
    )
    assert values(spark.read.parquet(str(tmp_path / "report")), "r_1d") == [10]

    main(["restore", *store_args, *values(store.audit_log.read(), "backup_save_path")])
    assert "Restored 1 bars" in capsys.readouterr().out

    main(["audit-backups", *store_args, "--output", str(tmp_path / "audit")])
    assert values(spark.read.parquet(str(tmp_path / "audit")), "status") == ["ok"]
    main(["restatements", *store_args, "--output", str(tmp_path / "restatements")])
    assert values(
        spark.read.parquet(str(tmp_path / "restatements")), "median_ratio"
    ) == [1]
    main(
        [
            "snapshot",
            *store_args,
            *RUN_TIME_ARGS,
            "--output",
            str(tmp_path / "snapshot"),
        ]
    )
    assert values(spark.read.parquet(str(tmp_path / "snapshot")), "ticker") == [
        "A",
        "PAYS",
    ]
    main(["backfill", *store_args, "--inputs", str(tmp_path)])
    assert "Appended 0 bars" in capsys.readouterr().out

    main(["volatility", *store_args])
    (tmp_path / "landing").mkdir()
    pq.write_table(
        build_arrow_table([make_raw_bar("A.L", "2025-04-14")], schemas.DELIVERIES),
        tmp_path / "landing" / "1.parquet",
    )
    main(["stream", "append", *store_args, "--landing", str(tmp_path / "landing")])
    main(["compact", *store_args])
    main(["volatility", *store_args, "--extend"])
    assert (store.bars().count(), VolatilityTable(store).table.read().count()) == (
        256,
        4,
    )


def test_queries_can_be_listed_and_run(spark, data_root, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_queries()
    )
    main(
        [
            "query",
            "missing_ranges",
            "--inputs",
            str(data_root / "sf0.001"),
            "--run-time",
            "2025-05-06T21:00Z",
        ]
    )
    assert "2025-05-07" in capsys.readouterr().out


def test_rejects_run_time_without_utc_offset(capsys):
    with pytest.raises(SystemExit):
        main(["sql", "--store", "unused", "--run-time", "2025-04-11T21:00", "SELECT 1"])
    assert "needs an offset" in capsys.readouterr().err
