"""Streaming jobs that stage order lines and match them to order headers."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.days import Days, collect_distinct_dates
from tillhouse.jobs.merging import insert_new
from tillhouse.operators.copies import deduplicate_copartitioned
from tillhouse.operators.joins import prefilter
from tillhouse.sources import Sources
from tillhouse.sources.schemas import BIGINT, BOOLEAN, DATE, TEXT, TIME, columns
from tillhouse.storage import Load, Release, Table
from tillhouse.streaming.runner import FileStream, StreamOptions
from tillhouse.tables import STG_SALES
from tillhouse.transforms.sales import (
    PRICING_COLUMNS,
    STAGED_ORDER_COLUMNS,
    build_sales_transactions,
)

ORDER_HEADERS = Table(
    "order_headers",
    columns(
        order_id=TEXT,
        order_date=DATE,
        channel=BIGINT,
        recorded_at=TIME,
        recorded_on=DATE,
    ),
    key=("order_id",),
    day="recorded_on",
    check_key=False,
)
# ARRIVED_LINES holds each line's match status on arrival; LATE_MATCHES holds lines matched by a header that
# arrived later. Both tables are append-only.
ARRIVED_LINES = Table(
    "arrived_lines",
    columns(
        item_id=TEXT,
        order_id=TEXT,
        matched=BOOLEAN,
        order_date=DATE,
        channel=BIGINT,
        recorded_at=TIME,
        recorded_on=DATE,
    ),
    key=("item_id",),
    day="recorded_on",
    check_key=False,
)
LATE_MATCHES = replace(ARRIVED_LINES, name="late_matches")

# Bounds on a line's `recorded_at` relative to its header's. Neither exceeds one day.
MIN_LINE_DELAY = timedelta(hours=-1)
MAX_LINE_DELAY = timedelta(hours=24)

_LINE_COLUMNS = ("item_id", "order_id", "recorded_at", "recorded_on")


def stream_stage_sales(
    spark: SparkSession, source: str, options: StreamOptions = StreamOptions()
) -> DataFrame:
    """Stream order lines into the sales staging table exactly once, and return the staged lines."""
    stream = FileStream(spark, source, "stage_sales", options)
    stream.run(
        stream.read("order_items"), partial(stage_new_lines, sources=stream.sources)
    )
    return stream.store.read(STG_SALES).select(
        *STG_SALES.key,
        "order_date",
        "channel_id",
        "product_id",
        "qty",
        "subtotal",
        "cost_at_sale",
        "profit_amount",
    )


def stage_new_lines(load: Load, items: DataFrame, sources: Sources) -> None:
    """Enrich a micro-batch of lines from the current source tables and insert those not yet staged.

    Lines whose order has not been recorded yet are skipped; `catch_up` stages them once the order arrives.
    """
    orders = sources.table(
        "retail_orders", "order_id", "order_date", *STAGED_ORDER_COLUMNS
    )
    orders = prefilter(orders.filter(F.isnotnull("order_date")), items, "order_id")
    items = items.select("item_id", "order_id", "product_id", *PRICING_COLUMNS)
    lines = build_sales_transactions(
        items, orders, sources.products("cost_price"), sources.channel_terms()
    )
    insert_new(load, STG_SALES, lines)


def stream_order_line_match(
    spark: SparkSession, source: str, options: StreamOptions = StreamOptions()
) -> DataFrame:
    """Join the order line stream to the order header stream, and return every line with its match status.

    A line with no header is stored as unmatched immediately. It becomes matched if its header arrives later
    with a `recorded_at` within the allowed delay.
    """
    stream = FileStream(spark, source, "order_line_match", options)
    headers = stream.read("retail_orders").select(
        "order_id", "order_date", "channel", "recorded_at"
    )
    items = stream.read("order_items").select("item_id", "order_id", "recorded_at")
    stream.run(headers.unionByName(items, allowMissingColumns=True), match_lines)
    return get_line_match_results(stream.store.release()).drop(
        "recorded_at", "recorded_on"
    )


def get_line_match_results(release: Release) -> DataFrame:
    """Return one row per ingested line, with its order columns if it is matched as of `release`."""
    arrived_lines = release.read(ARRIVED_LINES)
    late_matches = release.read(LATE_MATCHES)
    unmatched_lines = arrived_lines.filter(~F.col("matched")).join(
        late_matches, "item_id", "left_anti"
    )
    return (
        arrived_lines.filter("matched")
        .unionByName(late_matches)
        .unionByName(unmatched_lines)
    )


def match_lines(load: Load, batch_df: DataFrame) -> None:
    """Store and match a micro-batch of order headers and lines. Rows with an `item_id` are lines.

    New headers are joined to previously unmatched lines, and new lines to all stored headers. Both tables are
    partitioned on `recorded_on`, and matching records are at most a day apart, so reads are limited to the
    batch's dates plus or minus one day.
    """
    batch_df = batch_df.withColumn("recorded_on", F.to_date("recorded_at"))
    new_headers = insert_new(
        load, ORDER_HEADERS, batch_df.filter(F.isnull("item_id")).distinct()
    )
    if load.is_loaded(ARRIVED_LINES):
        unmatched_lines = load.read(
            ARRIVED_LINES, _get_surrounding_days(new_headers)
        ).filter(~F.col("matched"))
        load.append(
            LATE_MATCHES,
            _match_order_headers(
                unmatched_lines.select(*_LINE_COLUMNS), new_headers
            ).filter("matched"),
        )

    lines = batch_df.filter(F.isnotnull("item_id")).select(*_LINE_COLUMNS)
    headers = prefilter(
        load.read(ORDER_HEADERS, _get_surrounding_days(lines)), lines, "order_id"
    )
    (keyed_lines,) = deduplicate_copartitioned(
        "order_id", lines.filter(F.isnotnull("order_id"))
    )
    null_key_lines = (
        lines.filter(F.isnull("order_id"))
        .distinct()
        .withColumn("matched", F.lit(False))
    )
    insert_new(
        load,
        ARRIVED_LINES,
        _match_order_headers(keyed_lines, headers).unionByName(
            null_key_lines, allowMissingColumns=True
        ),
    )


def _match_order_headers(lines: DataFrame, headers: DataFrame) -> DataFrame:
    headers = headers.select(
        "order_id", "order_date", "channel", F.col("recorded_at").alias("header_at")
    )
    in_match_window = (F.col("recorded_at") - F.col("header_at")).between(
        F.lit(MIN_LINE_DELAY), F.lit(MAX_LINE_DELAY)
    )
    return lines.join(headers, "order_id", "left").withColumns(
        {
            "matched": F.coalesce(in_match_window, F.lit(False)),
            "order_date": F.when(in_match_window, F.col("order_date")),
            "channel": F.when(in_match_window, F.col("channel")),
        }
    )


def _get_surrounding_days(df: DataFrame) -> Days:
    return Days.of(
        day + timedelta(offset)
        for day in collect_distinct_dates(df, "recorded_on")
        for offset in (-1, 0, 1)
    )
