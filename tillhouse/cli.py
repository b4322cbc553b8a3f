"""Run the warehouse's jobs and reports. Locations come from the spark.tillhouse.* settings."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tillhouse import audits, models, reports, streaming
from tillhouse.days import Days, parse_date
from tillhouse.functions.calendar import CALENDAR_END, CALENDAR_START
from tillhouse.jobs.backfill import backfill, backfill_in_steps
from tillhouse.jobs.dimensions import (
    load_calendar,
    load_product_history,
    load_products,
    merge_channel_day,
)
from tillhouse.jobs.exchange import (
    ORDER_EXTRACT,
    export_sources,
    extract_orders,
    publish_statements,
    publish_tables,
)
from tillhouse.jobs.facts import compact_months, load_fact, repair_product_keys
from tillhouse.jobs.incremental import apply_corrections, catch_up
from tillhouse.jobs.ingest import FRANCHISE_ORDERS, ingest_orders, ingest_products
from tillhouse.jobs.masters import (
    ORDERS,
    STORE_DAILY,
    add_recorded_orders,
    correct_orders,
    merge_order_log,
    update_customer_totals,
)
from tillhouse.jobs.orders import FACT_ORDERS, load_orders
from tillhouse.jobs.staging import STAGING_JOBS, run_staging
from tillhouse.jobs.warehouse import load_from_staging, run_warehouse_load
from tillhouse.session import build_session
from tillhouse.settings import (
    CONFIG_PREFIX,
    Settings,
    get_configured_database,
    get_source_location,
    get_staging_location,
)
from tillhouse.sources import CsvFolder, ParquetFolder, Sources
from tillhouse.storage import ConcurrentLoad
from tillhouse.streaming.runner import StreamOptions
from tillhouse.tables import FACT_SALES, STAGING_TABLES, STAR_TABLES

Command = Callable[[SparkSession, argparse.Namespace], None]


def _collect_exports(*packages: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: getattr(package, name) for package in packages for name in package.__all__
    }


REPORTS = _collect_exports(reports, audits, models)
STREAMS = _collect_exports(streaming)
DATED_TABLES = (
    *STAGING_TABLES,
    FACT_SALES,
    FACT_ORDERS,
    ORDERS,
    STORE_DAILY,
    ORDER_EXTRACT,
    FRANCHISE_ORDERS,
    *streaming.DATED_TABLES,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exit with a one-line error message on invalid arguments, settings or data."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        args.command(build_session(config=dict(args.conf)), args)
    except (ValueError, ConcurrentLoad) as error:
        raise SystemExit(f"tillhouse: {error}") from error


def _stage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage one day's sales lines, channel metrics, or both."""
    run_staging(spark, Settings.from_session(spark), args.date, args.job)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage one day, load the dimension and fact tables, and commit them together."""
    calendar_range = (args.calendar_start, args.calendar_end)
    run_warehouse_load(
        spark,
        Settings.from_session(spark),
        args.date,
        *calendar_range,
        restage=args.restage,
    )


def _load_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a single dimension or fact table for a day that is already staged."""
    settings = Settings.from_session(spark)
    jobs_by_table = {
        "dim_channel": (merge_channel_day, args.date, settings.channel_rules),
        "dim_product": (load_products, settings.sources(spark)),
        "dim_date": (load_calendar, args.calendar_start, args.calendar_end),
        "fact_sales": (load_fact, Days.one(args.date)),
    }
    settings.store(spark).run(*jobs_by_table[args.table])


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill a date range (default: all dates)."""
    settings = Settings.from_session(spark)
    date_filter = Days.between(args.first, args.last)
    if args.name:
        backfill_in_steps(
            settings.store(spark),
            settings.sources(spark),
            args.name,
            date_filter,
            settings.channel_rules,
        )
    else:
        settings.store(spark).run(
            backfill, settings.sources(spark), date_filter, settings.channel_rules
        )


def _load_staged(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a date range (default: all dates) from external staging tables."""
    settings = Settings.from_session(spark)
    date_filter = Days.between(args.first, args.last)
    staging = get_staging_location(spark)
    catalog = settings.sources(spark)
    settings.store(spark).run(
        load_from_staging, staging, catalog, date_filter, settings.channel_rules
    )


def _load_orders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the customer, store and employee dimensions, and a date range of the order fact table."""
    settings = Settings.from_session(spark)
    settings.store(spark).run(
        load_orders, settings.sources(spark), Days.between(args.first, args.last)
    )


def _catch_up(spark: SparkSession, _: argparse.Namespace) -> None:
    """Reload the dates with new orders or lines since the last catch-up."""
    settings = Settings.from_session(spark)
    settings.store(spark).run(
        catch_up, settings.sources(spark), rules=settings.channel_rules
    )


def _correct(spark: SparkSession, _: argparse.Namespace) -> None:
    """Reload the dates affected by new order corrections."""
    settings = Settings.from_session(spark)
    settings.store(spark).run(
        apply_corrections, settings.sources(spark), settings.channel_rules
    )


def _repair(spark: SparkSession, _: argparse.Namespace) -> None:
    """Assign a valid product key to fact rows whose dimension lookup failed."""
    settings = Settings.from_session(spark)
    settings.store(spark).run(repair_product_keys, settings.sources(spark))


def _compact(spark: SparkSession, _: argparse.Namespace) -> None:
    """Compact the months fragmented by daily loads and streams."""
    store = Settings.from_session(spark).store(spark)
    for table in DATED_TABLES:
        store.run(compact_months, table)


def _ingest(spark: SparkSession, _: argparse.Namespace) -> None:
    """Ingest order and product files, and quarantine invalid records."""
    settings = Settings.from_session(spark)
    for job in (ingest_orders, ingest_products):
        settings.store(spark).run(job, settings.sources(spark))


def _merge(spark: SparkSession, _: argparse.Namespace) -> None:
    """Update the stored orders, store and customer totals, and product history."""
    settings = Settings.from_session(spark)
    sources = settings.sources(spark)
    store = settings.store(spark)
    change_log = sources.table("order_changes")
    for job in (add_recorded_orders, update_customer_totals, load_product_history):
        store.run(job, sources)
    store.run(correct_orders, change_log)
    # Merge only the changes already applied to the store totals, even if the change log has grown since.
    store.run(merge_order_log, change_log.limit(0))


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract one day's orders from the source into typed files."""
    settings = Settings.from_session(spark)
    settings.store(spark).run(
        extract_orders, settings.sources(spark), Days.one(args.date)
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the source orders, lines, products and channels as CSV folders."""
    export_sources(Sources(spark, get_source_location(spark)), CsvFolder(args.output))


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy a date range of the star schema or staging tables to the target database."""
    database = get_configured_database(spark, "target")
    if database is None:
        raise ValueError(f"set {CONFIG_PREFIX}target.url to the database to publish to")
    date_filter = Days.between(args.first, args.last)
    tables = STAGING_TABLES if args.staging else STAR_TABLES
    if args.show:
        print(*publish_statements(database, date_filter, tables), sep=";\n")
    else:
        publish_tables(
            Settings.from_session(spark).store(spark).release(),
            database,
            date_filter,
            tables,
        )


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report, audit or model on the sources, and write it as Parquet or show its first rows."""
    result = REPORTS[args.name](spark, get_source_location(spark))
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a stream into the warehouse, resuming where it stopped."""
    settings = Settings.from_session(spark)
    if not isinstance(settings.source, ParquetFolder):
        raise ValueError("streams read a folder of Parquet tables")
    options = StreamOptions(
        settings.store(spark),
        interval=args.interval,
        current_channels=settings.current_channels,
    )
    STREAMS[args.name](spark, settings.source.path, options)


def _status(spark: SparkSession, _: argparse.Namespace) -> None:
    """Show the latest release, and the row count and date coverage of each dated table."""
    release = Settings.from_session(spark).store(spark).release()
    print(f"release {release.number}")
    for table in DATED_TABLES:
        counts = release.row_counts(table)
        if days := counts.keys() - {None}:
            print(
                f"{table.name}: {counts.total()} rows on {len(days)} days from {min(days)} to {max(days)}"
            )


def _unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders that recent releases no longer reference."""
    for folder in (
        Settings.from_session(spark).store(spark).unused_folders(args.keep_releases)
    ):
        print(folder)


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.add_argument(
            "--conf",
            type=_parse_setting,
            action="append",
            default=[],
            metavar="KEY=VALUE",
        )
        subparser.set_defaults(command=command)
        return subparser

    single_date = argparse.ArgumentParser(add_help=False)
    single_date.add_argument(
        "--date", type=parse_date, required=True, help="yyyy-mm-dd or yyyymmdd"
    )
    calendar = argparse.ArgumentParser(add_help=False)
    calendar.add_argument(
        "--calendar-start",
        type=parse_date,
        help=f"default: as before, at first {CALENDAR_START}",
    )
    calendar.add_argument(
        "--calendar-end",
        type=parse_date,
        help=f"default: as before, at first {CALENDAR_END}",
    )
    date_range = argparse.ArgumentParser(add_help=False)
    date_range.add_argument(
        "--first", type=parse_date, help="the first day (default: the earliest)"
    )
    date_range.add_argument(
        "--last", type=parse_date, help="the last day (default: the latest)"
    )

    add_command("stage", _stage, single_date).add_argument(
        "--job", choices=STAGING_JOBS, default="both"
    )
    load = add_command("load", _load, single_date, calendar)
    load.add_argument(
        "--no-restage",
        dest="restage",
        action="store_false",
        help="use staging as it is",
    )
    add_command("load-table", _load_table, single_date, calendar).add_argument(
        "table", choices=[t.name for t in STAR_TABLES]
    )
    add_command("backfill", _backfill, date_range).add_argument(
        "--name", help="commit in steps, and resume under this name"
    )
    add_command("load-staged", _load_staged, date_range)
    add_command("load-orders", _load_orders, date_range)
    add_command("catch-up", _catch_up)
    add_command("correct", _correct)
    add_command("repair", _repair)
    add_command("compact", _compact)
    add_command("ingest", _ingest)
    add_command("merge", _merge)
    add_command("extract", _extract, single_date)
    add_command("export", _export).add_argument(
        "--output", required=True, help="a folder without earlier exports"
    )
    publish = add_command("publish", _publish, date_range)
    publish.add_argument("--staging", action="store_true")
    publish.add_argument(
        "--show", action="store_true", help="print the statements, without connecting"
    )
    report = add_command("report", _report)
    report.add_argument(
        "name", choices=sorted(REPORTS), metavar="name", help="one of: %(choices)s"
    )
    report.add_argument("--output", help="a folder that does not exist yet")
    stream = add_command("stream", _stream)
    stream.add_argument(
        "name", choices=sorted(STREAMS), metavar="name", help="one of: %(choices)s"
    )
    stream.add_argument(
        "--interval",
        help='keep running, with a batch every such interval, e.g. "1 minute"',
    )
    add_command("status", _status)
    add_command("unused", _unused).add_argument("--keep-releases", type=int, default=7)
    return parser
