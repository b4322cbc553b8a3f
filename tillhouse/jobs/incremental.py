"""Incremental loads that apply late-arriving rows and corrections to the affected date partitions only."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.days import ALL_DATES, Days, collect_distinct_dates, count_rows_by_date
from tillhouse.jobs.backfill import prepare_fact_load
from tillhouse.jobs.facts import load_fact
from tillhouse.jobs.merging import recorded_date, unread
from tillhouse.jobs.staging import (
    with_applied_corrections,
    restage_sales,
    stage_channels,
)
from tillhouse.jobs.warehouse import require_valid_keys
from tillhouse.operators.changes import CHANGE_ORDER, is_delete, get_latest_records
from tillhouse.operators.joins import prefilter
from tillhouse.settings import ChannelRules
from tillhouse.sources import Sources
from tillhouse.storage import Load, materialized
from tillhouse.tables import FACT_SALES, ORDER_CORRECTIONS, STG_CHANNELS, STG_SALES

_INCREMENTAL_TABLES = ("retail_orders", "order_items")


def catch_up(
    load: Load,
    sources: Sources,
    before: datetime | None = None,
    rules: ChannelRules = ChannelRules(),
) -> Days:
    """Load rows that arrived since the last run, optionally only those recorded earlier than `before` (UTC).

    New rows are detected regardless of their timestamp. Fact partitions with new order lines are overwritten and
    their dates returned. Partitions that only need an updated channel key are overwritten too. The source
    checkpoints are committed with the data. Nothing is written if there are no new rows.
    """
    if before:
        sources = sources.as_recorded(
            dict.fromkeys(
                _INCREMENTAL_TABLES, (before - datetime.resolution).isoformat()
            )
        )
    tasks = [
        partial(
            unread,
            load,
            f"{table} read",
            sources.table(table, "recorded_at"),
            recorded_date(),
        )
        for table in _INCREMENTAL_TABLES
    ]
    filters = {
        table: cond
        for table, cond in zip(
            _INCREMENTAL_TABLES, run_concurrently(load.spark, *tasks)
        )
        if cond is not None
    }
    if not filters:
        return Days.of([])
    is_initial_load = not load.is_loaded(FACT_SALES)
    line_dates, order_dates = (
        (ALL_DATES, ALL_DATES)
        if is_initial_load
        else _days_with_new_rows(load, sources, filters)
    )
    load_fact(
        load, Days.of(prepare_fact_load(load, sources, line_dates, order_dates, rules))
    )
    return Days.of(load.days(FACT_SALES, line_dates))


def apply_corrections(
    load: Load,
    sources: Sources,
    rules: ChannelRules = ChannelRules(),
    delivery: DataFrame | None = None,
) -> Days:
    """Apply the order changes in `delivery` (default: the source's full change log) and reload the affected dates.

    Returns those dates. They are reloaded in any existing staging tables and, if the fact table exists, in the
    dimensions and the fact table. When an order changes date, both partitions are overwritten together to avoid
    duplicate keys. Batches may be replayed or arrive out of order, and later loads preserve the corrections.
    """
    previous_corrections = load.read(ORDER_CORRECTIONS)
    dates = _record_corrections(
        load, sources, sources.table("order_changes") if delivery is None else delivery
    )
    if not dates.listed:
        return dates
    current, previous = (
        df.select("order_id", *CHANGE_ORDER)
        for df in (load.read(ORDER_CORRECTIONS), previous_corrections)
    )
    restage = partial(restage_sales, corrected=current.subtract(previous))
    existing_tables = load.table_names()
    if FACT_SALES.name in existing_tables:
        fact_dates = Days.of(
            prepare_fact_load(load, sources, dates, dates, rules, stage_lines=restage)
        )
        load_fact(load, fact_dates)
        require_valid_keys(load, fact_dates)
    else:
        jobs = {STG_SALES.name: restage, STG_CHANNELS.name: stage_channels}
        run_concurrently(
            load.spark,
            *(
                partial(jobs[name], load, sources, dates)
                for name in jobs
                if name in existing_tables
            ),
        )
    return dates


def _record_corrections(load: Load, sources: Sources, delivery: DataFrame) -> Days:
    """Upsert changes newer than each order's stored correction, and return those orders' old and new dates."""
    version = F.struct(*CHANGE_ORDER)
    order_date = F.when(~is_delete(), F.col("order_date"))
    stored = load.read(ORDER_CORRECTIONS)
    stored_versions = stored.select(
        "order_id", version.alias("stored_version"), order_date.alias("stored_day")
    )
    latest = get_latest_records(ORDER_CORRECTIONS.conform(delivery), "order_id").join(
        stored_versions, "order_id", "left"
    )
    with materialized(
        latest.filter(F.isnull("stored_version") | (version > F.col("stored_version")))
    ) as updates:
        if updates.isEmpty():
            return Days.of([])
        unchanged = stored.join(updates, "order_id", "left_anti")
        load.overwrite(
            ORDER_CORRECTIONS, unchanged.unionByName(updates.select(*stored.columns))
        )
        first_changes = updates.filter(F.isnull("stored_version"))
        source_orders = prefilter(
            sources.table("retail_orders", "order_id", "order_date"),
            first_changes,
            "order_id",
        )
        original_dates = (
            source_orders.distinct()
            .join(first_changes, "order_id", "left_semi")
            .select("order_date")
        )
        affected_dates = original_dates.union(
            updates.select(F.explode(F.array(order_date, "stored_day")))
        )
        return Days.of(collect_distinct_dates(affected_dates, "order_date") - {None})


def _days_with_new_rows(
    load: Load, sources: Sources, filters: Mapping[str, Column]
) -> tuple[Days, Days]:
    """Return the dates with new lines and the dates that may have new orders, given a new-row filter per table.

    The filters also match some already processed rows, so line counts are compared with the stored fact table.
    """
    sources = with_applied_corrections(load, sources)
    incoming_dfs = (
        sources.table(table, "order_id", "recorded_at").filter(cond)
        for table, cond in filters.items()
    )
    with materialized(
        reduce(DataFrame.union, incoming_dfs).select("order_id").distinct()
    ) as ids:
        orders = prefilter(sources.dated_orders(), ids, "order_id").join(
            ids, "order_id", "left_semi"
        )
        order_dates = Days.of(collect_distinct_dates(orders, "order_date"))
    stored_counts = load.row_counts(FACT_SALES)
    source_counts = count_rows_by_date(sources.lines(days=order_dates), "order_date")
    return (
        Days.of(
            day for day, count in source_counts.items() if count != stored_counts[day]
        ),
        order_dates,
    )
