"""Staging jobs for enriched sales lines and daily channel metrics, overwritten by date partition."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tillhouse.concurrency import run_concurrently
from tillhouse.days import ALL_DATES, DateLike, Days, collect_distinct_dates, parse_date
from tillhouse.operators.joins import anti_join
from tillhouse.settings import Settings
from tillhouse.sources import Sources
from tillhouse.sources.checksums import added_since, sales_checksums
from tillhouse.storage import Arrange, Load, Release, materialized
from tillhouse.tables import ORDER_CORRECTIONS, STAGING_TABLES, STG_CHANNELS, STG_SALES
from tillhouse.transforms.channels import build_channel_performance
from tillhouse.transforms.sales import (
    PRICING_COLUMNS,
    STAGED_ORDER_COLUMNS,
    build_sales_transactions,
)

# Checkpoint key for the source checksums at the last full refresh and the dates still based on that snapshot.
STAGED_FROM = "sales staged from"

_LINE_COLUMNS = ("product_id", *PRICING_COLUMNS, *STAGED_ORDER_COLUMNS)


def build_enriched_lines(sources: Sources, days: Days = ALL_DATES) -> DataFrame:
    """Build the sales staging rows for `days`."""
    parts = sources.line_parts(*_LINE_COLUMNS, days=days)
    return build_sales_transactions(
        *parts, sources.products("cost_price"), sources.channel_terms(days)
    )


def with_applied_corrections(release: Release, sources: Sources) -> Sources:
    """Return `sources` with the warehouse's stored corrections applied, so that reloads do not revert them."""
    if not release.is_loaded(ORDER_CORRECTIONS):
        return sources
    return replace(sources, applied=release.read(ORDER_CORRECTIONS))


def stage_sales(load: Load, sources: Sources, days: Days = ALL_DATES) -> None:
    """Overwrite the sales staging partitions for `days`. Fails on duplicate lines within or across partitions."""
    if days == Days.of([]):
        return
    # Compute checksums first so that rows arriving during staging are detected as changes.
    checksums = (
        sales_checksums(sources)
        if days == ALL_DATES and sources.applied is None
        else None
    )
    load.replace_days(
        STG_SALES,
        build_enriched_lines(with_applied_corrections(load, sources), days),
        days,
    )
    if checksums:
        load.marks[STAGED_FROM] = {
            "checksums": checksums,
            "days": sorted(map(str, load.days(STG_SALES))),
        }
    elif checkpoint := load.marks.get(STAGED_FROM):
        checkpoint["days"] = [
            day for day in checkpoint["days"] if parse_date(day) not in days
        ]


def restage_sales(
    load: Load, sources: Sources, days: Days, corrected: DataFrame
) -> None:
    """Like `stage_sales`, but incremental, with `days` listing the old and new dates of the `corrected` orders.

    A few corrections can affect many partitions. If the sources have been append-only since a partition was staged,
    lines of unchanged orders are copied as is, and only corrected and new orders are rejoined to their lines.
    """
    checkpoint = load.marks.get(STAGED_FROM, {"days": []})
    reusable_dates = days.listed & set(map(parse_date, checkpoint["days"]))
    appended = added_since(sources, checkpoint["checksums"]) if reusable_dates else None
    if appended is None:
        stage_sales(load, sources, days)
        return
    if not sources.current_channels:
        reusable_dates -= collect_distinct_dates(
            appended["channel_terms"], "snapshot_date"
        )
    sources = with_applied_corrections(load, sources)
    new_ids = [
        df.select("order_id") for df in appended.values() if "order_id" in df.columns
    ]
    new_ids = reduce(DataFrame.union, new_ids)
    # Partitions that pick up newer rows no longer match the checksums, which could not detect those rows' deletion.
    invalidated_dates = (
        days.listed - reusable_dates if new_ids.isEmpty() else days.listed
    )
    full_reload_ids = sources.dated_orders(
        days=Days.of(days.listed - reusable_dates)
    ).select("order_id")
    with materialized(
        corrected.select("order_id").union(new_ids).union(full_reload_ids).distinct()
    ) as restage_ids:
        unchanged = anti_join(
            load.read(STG_SALES, Days.of(reusable_dates)), restage_ids, "order_id"
        )
        # Unchanged lines already passed the key check. Appended lines are checked against them and all other partitions.
        load.replace_days(
            replace(STG_SALES, check_key=False), unchanged, days, Arrange.AS_READ
        )
        parts = sources.line_parts_of(restage_ids, *_LINE_COLUMNS, days=days)
        load.append(
            STG_SALES,
            build_sales_transactions(
                *parts, sources.products("cost_price"), sources.channel_terms(days)
            ),
        )
    checkpoint["days"] = [
        day for day in checkpoint["days"] if parse_date(day) not in invalidated_dates
    ]


def stage_channels(load: Load, sources: Sources, days: Days = ALL_DATES) -> None:
    """Overwrite the channel staging partitions for `days`, using the channel terms in effect on each date."""
    orders = with_applied_corrections(load, sources).dated_orders(
        "channel", "final_amount", days=days
    )
    load.replace_days(
        STG_CHANNELS,
        build_channel_performance(orders, sources.channel_terms(days)),
        days,
    )


STAGING_JOBS: dict[str, tuple[Callable[[Load, Sources, Days], None], ...]] = {
    "sales_tx": (stage_sales,),
    "channel_perf": (stage_channels,),
    "both": (stage_sales, stage_channels),
}


def stage(load: Load, sources: Sources, days: Days, job: str = "both") -> None:
    """Run the staging steps for `job`."""
    if job not in STAGING_JOBS:
        raise ValueError(f"job must be one of {tuple(STAGING_JOBS)}, got {job!r}")
    load.create(*STAGING_TABLES)
    run_concurrently(
        load.spark, *(partial(step, load, sources, days) for step in STAGING_JOBS[job])
    )


def run_staging(
    spark: SparkSession, settings: Settings, run_date: DateLike, job: str = "both"
) -> None:
    """Run staging for a single date. The date and job name are validated before anything is written."""
    settings.store(spark).run(stage, settings.sources(spark), Days.one(run_date), job)
