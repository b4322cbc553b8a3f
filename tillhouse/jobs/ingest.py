"""Exactly-once ingestion of CSV feeds. Invalid lines are quarantined and never fail the job."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.keys import UNKNOWN_CHANNEL_ID
from tillhouse.functions.money import MONEY
from tillhouse.jobs.merging import insert_new, get_unprocessed_rows, upsert
from tillhouse.operators.joins import lookup_join
from tillhouse.sources import Sources
from tillhouse.sources.feeds import ORDERS_FEED, PRODUCTS_FEED, Feed
from tillhouse.sources.schemas import BIGINT, DATE, INT, PRODUCT_COLUMNS, TEXT, columns
from tillhouse.storage import Load, Table

FRANCHISE_ORDERS = Table(
    "franchise_orders",
    columns(
        order_id=TEXT,
        order_date=DATE,
        customer_id=TEXT,
        store_id=TEXT,
        employee_id=TEXT,
        channel_name=TEXT,
        channel_id=BIGINT,
        total_amount=MONEY,
        discount_amount=MONEY,
        final_amount=MONEY,
        payment_method=TEXT,
        status=TEXT,
        line_id=BIGINT,
    ),
    key=("order_id",),
    day="order_date",
    check_key=False,
)

CATALOG = Table(
    "catalog",
    columns(**PRODUCT_COLUMNS, line_id=BIGINT),
    key=("product_id",),
    check_key=False,
    defaults={"line_id": "NULL"},
)

REJECTED_LINES = Table(
    "rejected_export_lines",
    columns(
        line_id=BIGINT,
        feed=TEXT,
        file_name=TEXT,
        line_no=INT,
        reason=TEXT,
        raw_line=TEXT,
    ),
    key=("line_id",),
    check_key=False,
)

# Count lines per file name hash bucket to keep the checkpoint size bounded.
_FILE_BUCKETS = 1024


def ingest_orders(load: Load, sources: Sources) -> None:
    """Upsert the last received record for each franchise order, resolving its channel name to an ID."""
    lines = _get_unprocessed_lines(load, sources, ORDERS_FEED)
    channels = sources.table("channels", "channel_name", "channel_id")
    orders = lookup_join(ORDERS_FEED.accepted(lines), channels, "channel_name")
    run_concurrently(
        load.spark,
        partial(
            upsert,
            load,
            FRANCHISE_ORDERS,
            orders.fillna({"channel_id": UNKNOWN_CHANNEL_ID}),
            ["line_id"],
        ),
        partial(quarantine_export_lines, load, lines, ORDERS_FEED),
    )


def ingest_products(load: Load, sources: Sources) -> None:
    """Upsert the supplier product feed into the catalog, seeding it from the source table on the first run."""
    if not load.is_loaded(CATALOG):
        load.overwrite(CATALOG, sources.table("products"))
    lines = _get_unprocessed_lines(load, sources, PRODUCTS_FEED)
    run_concurrently(
        load.spark,
        partial(upsert, load, CATALOG, PRODUCTS_FEED.accepted(lines), ["line_id"]),
        partial(quarantine_export_lines, load, lines, PRODUCTS_FEED),
    )


def quarantine_export_lines(load: Load, lines: DataFrame, *feeds: Feed) -> None:
    """Quarantine invalid lines from `feeds` with their file name, line number, rejection reason and raw text."""
    insert_new(
        load,
        REJECTED_LINES,
        reduce(DataFrame.unionByName, (feed.rejected(lines) for feed in feeds)),
    )


def _get_unprocessed_lines(load: Load, sources: Sources, feed: Feed) -> DataFrame:
    lines = sources.table("export_lines").filter(F.col("feed") == feed.name)
    return get_unprocessed_rows(
        load,
        f"{feed.name} feed read",
        lines,
        F.pmod(F.xxhash64("file_name"), F.lit(_FILE_BUCKETS)),
    )
