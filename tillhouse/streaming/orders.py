"""Streaming jobs that aggregate orders and apply order corrections."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.days import Days, collect_distinct_dates
from tillhouse.functions.money import MONEY, TOTAL
from tillhouse.jobs.masters import STORE_DAILY, add_recorded_orders, correct_orders
from tillhouse.jobs.merging import add_to_totals, insert_new
from tillhouse.sources import Sources
from tillhouse.sources.schemas import BIGINT, DATE, TEXT, TIME, columns
from tillhouse.storage import Load, Table
from tillhouse.streaming.runner import FileStream, StreamOptions
from tillhouse.transforms.channels import build_channel_performance, with_channel

CHANNEL_DAILY = Table(
    "live_channel_daily",
    columns(
        order_date=DATE,
        channel_id=BIGINT,
        channel_name=TEXT,
        order_count=BIGINT,
        revenue=MONEY,
    ),
    key=("order_date", "channel_id"),
    day="order_date",
    check_key=False,
)
CHANNEL_WINDOWS = Table(
    "live_channel_windows",
    columns(
        window_day=DATE,
        window_start=TIME,
        channel_id=BIGINT,
        order_count=BIGINT,
        revenue=TOTAL,
    ),
    key=("window_start", "channel_id"),
    day="window_day",
    check_key=False,
)

# Orders already counted in each running total, used to deduplicate redelivered records.
CHANNEL_DAILY_ORDERS = Table(
    "live_channel_daily_orders",
    columns(order_id=TEXT, order_date=DATE, channel=BIGINT, final_amount=MONEY),
    key=("order_id",),
    day="order_date",
    check_key=False,
)
CHANNEL_WINDOW_ORDERS = Table(
    "live_channel_window_orders",
    columns(
        order_id=TEXT,
        recorded_on=DATE,
        recorded_at=TIME,
        channel=BIGINT,
        final_amount=MONEY,
    ),
    key=("order_id",),
    day="recorded_on",
    check_key=False,
)

WINDOW_DURATION = "1 hour"
SLIDE_DURATION = "15 minutes"


def stream_channel_daily(
    spark: SparkSession, source: str, options: StreamOptions = StreamOptions()
) -> DataFrame:
    """Maintain order count and revenue per business date and channel, with no cutoff for late-arriving orders."""
    stream = FileStream(spark, source, "channel_daily", options)
    orders = (
        stream.read("retail_orders")
        .filter(F.isnotnull("order_date"))
        .select(*CHANNEL_DAILY_ORDERS.schema.names)
    )
    stream.run(orders, partial(count_daily_orders, sources=stream.sources))
    return stream.store.read(CHANNEL_DAILY)


def count_daily_orders(load: Load, orders: DataFrame, sources: Sources) -> None:
    """Insert a micro-batch's new orders and add them to the running totals for their business dates."""
    new_orders = insert_new(load, CHANNEL_DAILY_ORDERS, orders.distinct())
    date_filter = Days.of(collect_distinct_dates(new_orders, "order_date"))
    add_to_totals(
        load,
        CHANNEL_DAILY,
        build_channel_performance(new_orders, sources.channel_terms(date_filter)),
        date_filter,
    )


def stream_channel_windows(
    spark: SparkSession, source: str, options: StreamOptions = StreamOptions()
) -> DataFrame:
    """Maintain order count and revenue per channel in one-hour windows on `recorded_at`, sliding every 15 minutes."""
    stream = FileStream(spark, source, "channel_windows", options)
    orders = stream.read("retail_orders").withColumn(
        "recorded_on", F.to_date("recorded_at")
    )
    orders = orders.select(*CHANNEL_WINDOW_ORDERS.schema.names)
    stream.run(orders, partial(count_window_orders, sources=stream.sources))
    return stream.store.read(CHANNEL_WINDOWS).drop("window_day")


def count_window_orders(load: Load, orders: DataFrame, sources: Sources) -> None:
    """Insert a micro-batch's new orders and add them to the running totals for their sliding windows."""
    new_orders = insert_new(load, CHANNEL_WINDOW_ORDERS, orders.distinct())
    increments = (
        with_channel(new_orders, sources.table("channels"))
        .select(
            F.window("recorded_at", WINDOW_DURATION, SLIDE_DURATION)["start"].alias(
                "window_start"
            ),
            "channel_id",
            F.lit(1).alias("order_count"),
            F.col("final_amount").alias("revenue"),
        )
        .withColumn("window_day", F.to_date("window_start"))
    )
    add_to_totals(
        load,
        CHANNEL_WINDOWS,
        increments,
        Days.of(collect_distinct_dates(increments, "window_day")),
    )


def stream_corrected_revenue(
    spark: SparkSession, source: str, options: StreamOptions = StreamOptions()
) -> DataFrame:
    """Apply incoming corrections to the stored orders and update daily store revenue to match."""
    stream = FileStream(spark, source, "corrected_revenue", options)
    stream.store.run(add_recorded_orders, stream.sources)
    stream.run(stream.read("order_changes"), correct_orders)
    return stream.store.read(STORE_DAILY)
