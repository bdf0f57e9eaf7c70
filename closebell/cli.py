"""Command-line interface, with one subcommand per scheduled or manual job."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from closebell.ingest.backup import audit_folders, folder_restatements, restore_folder
from closebell.ingest.maintenance import fill_gaps
from closebell.ingest.refresh import run_nightly
from closebell.registry import discover_queries
from closebell.reports.rules import CORRECTED_RULES, ESTABLISHED_RULES
from closebell.reports.stored_snapshot import SnapshotTable
from closebell.reports.stored_volatility import VolatilityTable
from closebell.reports.views import publish_live_views
from closebell.session import build_session
from closebell.settings import PINNED_SETTINGS, Settings
from closebell.sources.catalog import LAYOUTS, read_catalog_files
from closebell.sources.feed import combine_deliveries
from closebell.sources.inputs import Inputs
from closebell.storage.database import Database
from closebell.storage.scratch import temporary_scratch
from closebell.storage.store import Store
from closebell.streaming.health import FeedHealthStream
from closebell.streaming.loading import AppendStream, RefreshStream
from closebell.streaming.market_data import QuoteBoardStream, WeeklyBarStream
from closebell.streaming.reporting import ConvertedPriceStream, SnapshotStream

# JDBC credentials are read from environment variables to keep them out of process listings.
_CREDENTIAL_ENV_VARS = {
    "user": "CLOSEBELL_DB_USER",
    "password": "CLOSEBELL_DB_PASSWORD",
}

_PLAIN_STREAMS = {
    stream.name: stream
    for stream in (AppendStream, QuoteBoardStream, WeeklyBarStream, FeedHealthStream)
}
_CATALOG_STREAMS = {
    stream.name: stream
    for stream in (RefreshStream, ConvertedPriceStream, SnapshotStream)
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("closebell").setLevel(logging.INFO)
    with temporary_scratch():
        options.run(options)


def _build_parser() -> argparse.ArgumentParser:
    time_args, store_args, input_args, output_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    time_args.add_argument(
        "--run-time",
        type=_parse_timestamp,
        help="the time to treat as now, such as 2025-04-11T21:00Z",
    )
    store_args.add_argument(
        "--store", required=True, help="the folder of the price store"
    )
    input_args.add_argument(
        "--inputs", required=True, help="the folder of input tables"
    )
    input_args.add_argument(
        "--layout",
        choices=LAYOUTS,
        default="current",
        help="the layout of the catalog files",
    )
    output_args.add_argument(
        "--output",
        help="a new folder for the whole result as Parquet; else its first rows are shown",
    )

    parser = argparse.ArgumentParser(
        prog="closebell", description="End-of-day fund prices on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    refresh = add_command("refresh", _cmd_refresh, store_args, input_args, time_args)
    refresh.add_argument(
        "--catalog-files",
        help="catalog CSV files to load instead of the lines among the inputs",
    )
    refresh.add_argument(
        "--answers",
        nargs="+",
        help="raw Parquet answers, with any columns, to use as the feed",
    )
    refresh.add_argument(
        "--rewrite-all", action="store_true", help="treat every history as stale"
    )
    refresh.add_argument(
        "--skip-backup",
        action="store_true",
        help="with --rewrite-all, replace histories at once",
    )
    refresh.add_argument(
        "--reload",
        action="store_true",
        help="reload stale histories now, not in the next run",
    )
    refresh.add_argument(
        "--export-url", help="the JDBC address of a database to export the snapshot to"
    )

    volatility = add_command("volatility", _cmd_volatility, store_args)
    volatility.add_argument(
        "--extend", action="store_true", help="recompute only what changed bars affect"
    )
    add_command("snapshot", _cmd_snapshot, store_args, time_args, output_args)

    sql = add_command("sql", _cmd_sql, store_args, time_args, output_args)
    sql.add_argument(
        "statements",
        nargs="+",
        help="the last gives the result; earlier ones may define views",
    )
    sql.add_argument(
        "--corrected",
        action="store_true",
        help="define the views by the corrected rules",
    )

    stream = add_command("stream", _stream, store_args, time_args)
    stream.add_argument("name", choices=[*_PLAIN_STREAMS, *_CATALOG_STREAMS])
    stream.add_argument(
        "--landing",
        required=True,
        help="the folder in which deliveries land as Parquet files",
    )
    stream.add_argument(
        "--every",
        help="how often to poll, such as '5 minutes'; else stop when caught up",
    )

    add_command("backfill", _cmd_backfill, store_args, input_args)
    add_command("audit-backups", _cmd_audit_backups, store_args, output_args)
    add_command("restatements", _cmd_restatements, store_args, output_args)
    add_command("restore", _cmd_restore, store_args).add_argument(
        "backup", help="a backup_save_path from the audit log"
    )
    add_command("compact", _cmd_compact, store_args)
    add_command("query", _cmd_query, input_args, time_args, output_args).add_argument(
        "name", choices=discover_queries(), metavar="name"
    )
    add_command("list", _cmd_list)
    return parser


def _cmd_refresh(options: argparse.Namespace) -> None:
    """Refresh the store. Missing tables are initialised from the input tables of the same name."""
    store = _store(options)
    settings = replace(_settings(options), catalog_layout=options.layout)
    inputs = Inputs(store.spark, options.inputs)
    store.adopt(inputs)
    catalog_files = options.catalog_files
    response_paths = options.answers
    credentials = {
        key: os.environ[env_var]
        for key, env_var in _CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    run_nightly(
        store,
        (
            read_catalog_files(store.spark, catalog_files)
            if catalog_files
            else inputs.catalog_lines(settings)
        ),
        (
            combine_deliveries(map(store.spark.read.parquet, response_paths))
            if response_paths
            else inputs["provider_bars"]
        ),
        settings,
        rewrite_all=options.rewrite_all,
        skip_backup=options.skip_backup,
        reload=options.reload,
        export_to=(
            Database(options.export_url, credentials) if options.export_url else None
        ),
    )


def _cmd_volatility(options: argparse.Namespace) -> None:
    """Rebuild the store's table of rolling volatilities."""
    store = _store(options)
    table = VolatilityTable(store)
    update = table.extend if options.extend else table.rebuild
    update(store.prices.read())


def _cmd_snapshot(options: argparse.Namespace) -> None:
    """Update the store's snapshot, recomputing only the tickers that have changed."""
    _write_or_show(SnapshotTable(_store(options)).update(_settings(options)), options)


def _cmd_sql(options: argparse.Namespace) -> None:
    """Run SQL over the store's four report views."""
    store = _store(options)
    rules = CORRECTED_RULES if options.corrected else ESTABLISHED_RULES
    publish_live_views(store, _settings(options), rules)
    results = [store.spark.sql(statement) for statement in options.statements]
    _write_or_show(results[-1], options)


def _stream(options: argparse.Namespace) -> None:
    """Start or resume a stream over a landing folder."""
    store = _store(options)
    if options.name in _PLAIN_STREAMS:
        stream = _PLAIN_STREAMS[options.name](store)
    else:
        stream = _CATALOG_STREAMS[options.name](
            store, store.catalog.read(), _settings(options)
        )
    stream.start(options.landing, every=options.every).awaitTermination()


def _cmd_backfill(options: argparse.Namespace) -> None:
    """Backfill gaps in stored histories from the feed."""
    store = _store(options)
    print(
        f"Appended {fill_gaps(store, Inputs(store.spark, options.inputs).feed(), Settings()).count()} bars"
    )


def _cmd_audit_backups(options: argparse.Namespace) -> None:
    """Re-read the store's backups and report which are restorable."""
    _write_or_show(audit_folders(_store(options)), options)


def _cmd_restatements(options: argparse.Namespace) -> None:
    """Measure how much each backed-up history differs from the currently stored prices."""
    _write_or_show(folder_restatements(_store(options)), options)


def _cmd_restore(options: argparse.Namespace) -> None:
    """Restore listings that currently have no bars, using the given backup."""
    print(f"Restored {restore_folder(_store(options), options.backup).count()} bars")


def _cmd_compact(options: argparse.Namespace) -> None:
    """Compact the price table into one folder, clustered by listing and time."""
    _store(options).prices.compact()


def _cmd_query(options: argparse.Namespace) -> None:
    """Run a named query over the input tables without modifying them."""
    query = discover_queries()[options.name]
    settings = replace(
        PINNED_SETTINGS,
        run_time=options.run_time or PINNED_SETTINGS.run_time,
        catalog_layout=options.layout,
    )
    query_kwargs = (
        {"settings": settings}
        if "settings" in inspect.signature(query).parameters
        else {}
    )
    _write_or_show(
        query(_get_or_create_session(), options.inputs, **query_kwargs), options
    )


def _cmd_list(options: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in discover_queries().items():
        print(f"{name:31}{query.__doc__.splitlines()[0]}")


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    if timestamp.tzinfo is None:
        raise argparse.ArgumentTypeError(
            "the time needs an offset, such as Z or +02:00"
        )
    return timestamp


def _settings(options: argparse.Namespace) -> Settings:
    return Settings(options.run_time) if options.run_time else Settings()


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _store(options: argparse.Namespace) -> Store:
    return Store(_get_or_create_session(), options.store)


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show()
