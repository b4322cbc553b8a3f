"""Execution plans for the dimension loads."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.days import DateLike, Days, parse_date
from tillhouse.functions.calendar import CALENDAR_END, CALENDAR_START
from tillhouse.jobs.dimensions import (
    PRODUCT_HISTORY,
    load_calendar,
    load_product_history,
    load_products,
    merge_channel_day,
    rebuild_channel_history,
)
from tillhouse.jobs.staging import stage_channels
from tillhouse.operators.versions import MissingMemberPolicy
from tillhouse.plans.trial import RUN_DATE, create_sandbox
from tillhouse.settings import ChannelRules
from tillhouse.sources import Location, Sources
from tillhouse.storage import Store
from tillhouse.tables import DIM_CHANNEL, DIM_DATE, DIM_PRODUCT, PRODUCT_ATTRIBUTES

_FLAGS = ("is_active", "is_digital")


def load_dim_channel_day(
    spark: SparkSession, source: Location, run_date: DateLike = RUN_DATE
) -> DataFrame:
    """Load the channel dimension for the previous day, then twice for `run_date`, and return all versions."""
    sources, store = create_sandbox(spark, source)
    _load_previous_and_current_day(sources, store, parse_date(run_date))
    store.run(merge_channel_day, run_date)
    return store.read(DIM_CHANNEL)


def reload_dim_channel_day(
    spark: SparkSession, source: Location, run_date: DateLike = RUN_DATE
) -> DataFrame:
    """Load two days, reload the second with the current channel terms, and return the resulting versions."""
    sources, store = create_sandbox(spark, source)
    _load_previous_and_current_day(sources, store, parse_date(run_date))
    store.run(
        stage_channels, replace(sources, current_channels=True), Days.one(run_date)
    )
    store.run(merge_channel_day, run_date)
    return store.read(DIM_CHANNEL).drop(*_FLAGS)


def backfill_dim_channel(
    spark: SparkSession,
    source: Location,
    missing_policy: MissingMemberPolicy = MissingMemberPolicy.EXPIRE,
) -> DataFrame:
    """Backfill the channel dimension's full history, equivalent to running the load on every calendar day."""
    sources, store = create_sandbox(spark, source)
    store.run(stage_channels, sources)
    store.run(rebuild_channel_history, ChannelRules(missing_policy))
    return store.read(DIM_CHANNEL)


def dim_channel_keep_quiet(spark: SparkSession, source: Location) -> DataFrame:
    """Build the channel history, adding versions only when terms change. Days without orders do not expire them."""
    return backfill_dim_channel(spark, source, MissingMemberPolicy.KEEP).drop(*_FLAGS)


def load_dim_product(spark: SparkSession, source: Location) -> DataFrame:
    """Load the product dimension twice to simulate consecutive nightly runs, and return it."""
    sources, store = create_sandbox(spark, source)
    store.run(load_products, sources)
    store.run(load_products, sources)
    return store.read(DIM_PRODUCT).select(
        "product_key", "product_id", *PRODUCT_ATTRIBUTES
    )


def refresh_dim_product(spark: SparkSession, source: Location) -> DataFrame:
    """Load the product dimension, refresh it after catalog edits, and return it with the previous surrogate keys."""
    sources, store = create_sandbox(spark, source)
    store.run(load_products, sources)
    previous_keys = store.read(DIM_PRODUCT).select(
        "product_id", F.col("product_key").alias("previous_key")
    )
    store.run(load_products, replace(sources, edited=True))
    return (
        store.read(DIM_PRODUCT)
        .join(previous_keys, "product_id", "left")
        .select(
            "product_id",
            "product_key",
            "previous_key",
            *PRODUCT_ATTRIBUTES,
            "is_new",
            "update_date",
        )
    )


def product_version_history(spark: SparkSession, source: Location) -> DataFrame:
    """Build the versioned product catalog, which preserves historical names, costs and prices."""
    sources, store = create_sandbox(spark, source)
    store.run(load_product_history, sources)
    return store.read(PRODUCT_HISTORY)


def load_dim_date(
    spark: SparkSession,
    source: Location,
    first: DateLike = CALENDAR_START,
    last: DateLike = CALENDAR_END,
) -> DataFrame:
    """Build the date dimension for a date range, plus any order dates outside that range."""
    sources, store = create_sandbox(spark, source)
    store.run(stage_channels, sources)
    store.run(load_calendar, first, last)
    return store.read(DIM_DATE)


def _load_previous_and_current_day(
    sources: Sources, store: Store, run_date: date
) -> None:
    previous_date = run_date - timedelta(1)
    store.run(stage_channels, sources, Days.between(previous_date, run_date))
    store.run(merge_channel_day, previous_date)
    store.run(merge_channel_day, run_date)
