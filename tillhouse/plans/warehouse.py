"""Execution plans for the fact loads: daily loads, backfills, recovery and maintenance."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.days import DateLike, Days
from tillhouse.functions.calendar import month_key
from tillhouse.functions.keys import or_unknown
from tillhouse.functions.money import TOTAL, or_zero, total
from tillhouse.jobs.backfill import (
    backfill,
    backfill_in_steps,
    build_star,
    prepare_fact_load,
)
from tillhouse.jobs.facts import (
    compact_months,
    dimension_keys,
    load_fact,
    repair_product_keys,
)
from tillhouse.jobs.incremental import apply_corrections, catch_up
from tillhouse.jobs.orders import FACT_ORDERS, ORDER_DIMENSIONS, load_orders
from tillhouse.jobs.warehouse import load_day, run_warehouse_load, star_join
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.trial import RUN_DATE, create_sandbox, create_sandbox_settings
from tillhouse.settings import ChannelRules
from tillhouse.sources import Location
from tillhouse.storage import Load, Store
from tillhouse.tables import (
    DIM_CHANNEL,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_SALES,
    STG_CHANNELS,
    STG_SALES,
)

_MEASURES = ("amount", "cost_amount", "profit_amount")


class _SimulatedFailure(Exception):
    """A failure injected by a plan to test recovery."""


class _SimulatedCrash(Store):
    """A store that simulates a killed process: a step's files are written but never published or cleaned up."""

    def run(self, job, *args, **kwargs):
        job(self.begin(), *args, **kwargs)
        raise _SimulatedFailure


def load_fact_sales_day(
    spark: SparkSession, source: Location, run_date: DateLike = RUN_DATE
) -> DataFrame:
    """Load one day, rerun its fact load, and return the fact rows with their channel and product natural keys."""
    sources, store = create_sandbox(spark, source)
    store.run(load_day, sources, run_date)
    store.run(load_fact, Days.one(run_date))
    fact_columns = [
        name for name in FACT_SALES.schema.names if name != "unlisted_product_id"
    ]
    return star_join(store.release(), DIM_PRODUCT, DIM_CHANNEL).select(
        *fact_columns, "channel_id", "product_id"
    )


def load_warehouse_day(
    spark: SparkSession, source: Location, run_date: DateLike = "20250124"
) -> DataFrame:
    """Run the nightly load for a day, and return its sales by channel and category from the star schema."""
    settings = create_sandbox_settings(spark, source)
    run_warehouse_load(spark, settings, run_date)
    return (
        star_join(settings.store(spark).release(), DIM_PRODUCT, DIM_CHANNEL, DIM_DATE)
        .groupBy(
            "date_key",
            "day_name",
            "channel_id",
            "channel_name",
            or_unknown("category").alias("category"),
        )
        .agg(F.count("*").alias("lines"), *_sum_measures())
    )


def publish_warehouse_atomically(
    spark: SparkSession, source: Location, run_date: DateLike = RUN_DATE
) -> DataFrame:
    """Publish the previous day, fail and retry the `run_date` load, and return the totals seen by two readers.

    The first attempt fails between the dimension and fact loads. The reader who opens the warehouse `before` the
    retry sees only the previous day, with the dimensions as of that load. The one who opens it `after` sees both days.
    """
    sources, store = create_sandbox(spark, source)
    date_filter = Days.one(run_date)

    def fail_before_fact_load(load: Load) -> None:
        prepare_fact_load(load, sources, date_filter, date_filter, ChannelRules())
        raise _SimulatedFailure

    store.run(load_day, sources, date_filter.first - timedelta(1))
    with suppress(_SimulatedFailure):
        store.run(fail_before_fact_load)
    previous_release = store.release()
    store.run(load_day, sources, run_date)
    before_retry, after_retry = (
        star_join(release, DIM_CHANNEL).withColumn("reader", F.lit(reader))
        for reader, release in (
            ("before", previous_release),
            ("after", store.release()),
        )
    )
    return (
        before_retry.unionByName(after_retry)
        .groupBy(
            "reader",
            "order_date",
            "channel_id",
            "channel_name",
            "channel_from_date",
            "channel_to_date",
        )
        .agg(F.count("*").alias("lines"), *_sum_measures())
    )


def backfill_warehouse(
    spark: SparkSession,
    source: Location,
    first: DateLike | None = None,
    last: DateLike | None = None,
) -> DataFrame:
    """Backfill a date range (all dates by default), and return the fact rows with their channel versions."""
    sources, store = create_sandbox(spark, source)
    store.run(backfill, sources, Days.between(first, last))
    product_lookup = replace(
        DIM_PRODUCT, schema=DIM_PRODUCT.columns("product_key", "product_id")
    )
    return star_join(store.release(), DIM_CHANNEL, product_lookup).select(
        *FACT_SALES.key,
        "order_date",
        "date_key",
        "channel_id",
        "channel_from_date",
        "product_id",
        *_MEASURES,
    )


def resume_stopped_backfill(
    spark: SparkSession, source: Location, stop_date: DateLike = date(2025, 1, 19)
) -> DataFrame:
    """Simulate a crash partway through one day of a backfill, resume it, and return daily fact totals."""
    sources, store = create_sandbox(spark, source)
    run_backfill = partial(
        backfill_in_steps, sources=sources, name="history", days_per_step=400
    )
    run_backfill(store, stop_before=stop_date)
    with suppress(_SimulatedFailure):
        run_backfill(_SimulatedCrash(spark, store.root), days_per_step=1)

    reopened_store = Store(spark, store.root)
    run_backfill(reopened_store)
    return (
        star_join(reopened_store.release(), DIM_CHANNEL)
        .groupBy("order_date", "channel_id", "channel_from_date")
        .agg(F.count("*").alias("lines"), total("amount").alias("amount"))
    )


def catch_up_late_rows(
    spark: SparkSession, source: Location, cutoff: datetime = datetime(2025, 1, 25)
) -> DataFrame:
    """Load rows recorded before `cutoff`, then the remaining rows, and compare daily totals before and after."""
    sources, store = create_sandbox(spark, source)
    store.run(catch_up, sources, before=cutoff)
    initial_load = store.read(FACT_SALES).withColumn("caught_up", F.lit(False))
    replaced_dates = store.run(catch_up, sources)
    is_caught_up = F.col("caught_up")
    return (
        initial_load.unionByName(
            store.read(FACT_SALES).withColumn("caught_up", F.lit(True))
        )
        .groupBy("order_date")
        .agg(
            F.count_if(~is_caught_up).alias("lines_before"),
            total("amount", where=~is_caught_up).alias("amount_before"),
            F.count_if(is_caught_up).alias("lines_after"),
            total("amount", where=is_caught_up).alias("amount_after"),
        )
        .withColumn("replaced", replaced_dates.condition("order_date"))
    )


def correct_warehouse_days(
    spark: SparkSession,
    source: Location,
    late_dates: Days = Days.between("2025-03-01", "2025-04-30"),
) -> DataFrame:
    """Load all dates, apply corrections in three batches, rerun one nightly load, and return each table's metrics.

    Corrections made on `late_dates` arrive out of order, after newer ones. The result has one row per date and channel,
    with its orders from channel staging, its lines from sales staging and the fact table, and its channel version.
    """
    sources, store = create_sandbox(spark, source)
    store.run(backfill, sources)
    change_date = F.to_date("changed_at")
    for batch_filter in (
        change_date < late_dates.first,
        change_date > late_dates.last,
        change_date.between(late_dates.first, late_dates.last),
    ):
        store.run(
            apply_corrections,
            sources,
            delivery=sources.table("order_changes").filter(batch_filter),
        )
    store.run(load_day, sources, RUN_DATE)

    release = store.release()
    join_keys = ["order_date", "channel_id"]
    metrics = release.read(STG_CHANNELS).select(
        *join_keys, "order_count", F.col("revenue").cast(TOTAL)
    )
    line_tables = (
        ("staged", release.read(STG_SALES), "subtotal"),
        ("fact", star_join(release, DIM_CHANNEL), "amount"),
    )
    for name, lines, amount_column in line_tables:
        totals = lines.groupBy(*join_keys).agg(
            F.count("*").alias(f"{name}_lines"),
            total(amount_column).alias(f"{name}_amount"),
        )
        metrics = lookup_join(metrics, totals, join_keys).withColumns(
            {column: or_zero(column) for column in totals.columns[2:]}
        )
    channel_keys, _ = dimension_keys(release, release.days(STG_CHANNELS))
    versions = lookup_join(
        channel_keys,
        release.read(DIM_CHANNEL).select("channel_key", "from_date", "to_date"),
        "channel_key",
    )
    return lookup_join(metrics, versions.drop("channel_key"), join_keys)


def load_order_star(
    spark: SparkSession,
    source: Location,
    first: DateLike | None = None,
    last: DateLike | None = None,
) -> DataFrame:
    """Load the order star schema twice, and return orders joined to the customer, store and employee dimensions."""
    sources, store = create_sandbox(spark, source)
    store.run(load_orders, sources, Days.between(first, last))
    store.run(load_orders, sources, Days.between(first, last))
    release = store.release()
    orders = release.read(FACT_ORDERS)
    dimension_columns = []
    for table, attribute in zip(
        ORDER_DIMENSIONS.values(), ("segment", "region", "team_id")
    ):
        surrogate_key, natural_key, *_ = table.schema.names
        orders = lookup_join(
            orders,
            release.read(table).select(surrogate_key, natural_key, attribute),
            surrogate_key,
        )
        dimension_columns += [natural_key, attribute]
    fact_columns = FACT_ORDERS.schema.names
    return orders.select(
        *fact_columns[: fact_columns.index("status")],
        *dimension_columns,
        *fact_columns[fact_columns.index("status") :],
    )


def repair_fact_product_keys(spark: SparkSession, source: Location) -> DataFrame:
    """Load all dates, repair failed product lookups, and return each repaired line with its resolved product."""
    sources, store = create_sandbox(spark, source)
    store.run(build_star, sources)
    store.run(repair_product_keys, sources)
    return (
        star_join(store.release(), DIM_PRODUCT)
        .withColumnRenamed("unlisted_product_id", "source_product_id")
        .filter(F.isnotnull("source_product_id"))
        .select(
            "order_id",
            "order_item_id",
            "order_date",
            "source_product_id",
            "product_id",
            "product_name",
        )
    )


def compact_fact_months(spark: SparkSession, source: Location) -> DataFrame:
    """Write the fact table in daily partitions as nightly loads do, compact it, and return monthly totals."""
    sources, store = create_sandbox(spark, source)
    store.run(build_star, sources, fact=replace(FACT_SALES, folder_per="day"))
    store.run(compact_months)
    # Each order has a single date, so aggregating by order, then day, then month gives exact distinct counts.
    return (
        store.read(FACT_SALES)
        .groupBy("order_date", "order_id")
        .agg(F.count("*").alias("lines"), *_sum_measures())
        .groupBy("order_date")
        .agg(
            F.count("*").alias("orders"),
            F.sum("lines").alias("lines"),
            *_sum_measures(),
        )
        .groupBy(month_key("order_date").alias("order_month"))
        .agg(
            F.count("*").alias("days"),
            F.sum("orders").alias("orders"),
            F.sum("lines").alias("lines"),
            *_sum_measures(),
        )
    )


def _sum_measures() -> list[Column]:
    return [total(name).alias(name) for name in _MEASURES]
