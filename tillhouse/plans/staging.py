"""Execution plans for the staging jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.days import DateLike, Days
from tillhouse.functions.money import total
from tillhouse.jobs.incremental import apply_corrections
from tillhouse.jobs.staging import run_staging, stage_channels, stage_sales
from tillhouse.plans.trial import RUN_DATE, create_sandbox, create_sandbox_settings
from tillhouse.sources import Location
from tillhouse.tables import AUDIT_COLUMNS, STG_CHANNELS, STG_SALES

# Run each job separately, then both together, then rerun both for the same date.
_STAGING_CALLS = (
    ("2025-01-22", "sales_tx"),
    ("2025-01-23", "channel_perf"),
    ("2025-01-24", "both"),
    ("2025-01-24", "both"),
)


def stage_sales_day(
    spark: SparkSession, source: Location, run_date: DateLike = RUN_DATE
) -> DataFrame:
    """Stage one day's order lines with net amount, cost and profit, and return the staged rows."""
    return backfill_stage_sales(spark, source, run_date, run_date)


def stage_channel_day(
    spark: SparkSession, source: Location, run_date: DateLike = RUN_DATE
) -> DataFrame:
    """Stage one day's order count, revenue and cost terms per channel, and return the staged rows."""
    return backfill_stage_channel(spark, source, run_date, run_date)


def backfill_stage_sales(
    spark: SparkSession,
    source: Location,
    first: DateLike | None = None,
    last: DateLike | None = None,
) -> DataFrame:
    """Stage order lines for a date range (all dates by default), and return the staging table."""
    sources, store = create_sandbox(spark, source)
    store.run(stage_sales, sources, Days.between(first, last))
    return store.read(STG_SALES).drop(*AUDIT_COLUMNS)


def backfill_stage_channel(
    spark: SparkSession,
    source: Location,
    first: DateLike | None = None,
    last: DateLike | None = None,
) -> DataFrame:
    """Stage daily channel metrics for a date range (all dates by default), and return the staging table."""
    sources, store = create_sandbox(spark, source)
    store.run(stage_channels, sources, Days.between(first, last))
    return store.read(STG_CHANNELS).drop(*AUDIT_COLUMNS)


def run_staging_jobs(
    spark: SparkSession,
    source: Location,
    calls: Sequence[tuple[DateLike, str]] = _STAGING_CALLS,
) -> DataFrame:
    """Run staging for each (date, job) pair, and return the row count and total amount per table and date."""
    settings = create_sandbox_settings(spark, source)
    for run_date, job in calls:
        run_staging(spark, settings, run_date, job)
    release = settings.store(spark).release()
    sales, channels = (
        release.read(table).select(
            F.lit(job).alias("table_name"),
            "order_date",
            F.col(amount_column).alias("amount"),
        )
        for job, table, amount_column in (
            ("sales_tx", STG_SALES, "subtotal"),
            ("channel_perf", STG_CHANNELS, "revenue"),
        )
    )
    return (
        sales.unionByName(channels)
        .groupBy("table_name", "order_date")
        .agg(F.count("*").alias("row_count"), total("amount").alias("amount"))
    )


def restage_corrected_days(spark: SparkSession, source: Location) -> DataFrame:
    """Stage all sales, restage the dates affected by corrections, and return the lines with a `restaged` flag."""
    sources, store = create_sandbox(spark, source)
    store.run(stage_sales, sources)
    affected_dates = store.run(apply_corrections, sources)
    return store.read(STG_SALES).select(
        "order_id",
        "order_item_id",
        "order_date",
        "channel_id",
        "status",
        "subtotal",
        affected_dates.condition("order_date").alias("restaged"),
    )
