"""Order, daily store total and customer tables maintained by incremental merges."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.days import Days, collect_distinct_dates
from tillhouse.functions.keys import UNKNOWN
from tillhouse.functions.money import TOTAL, or_zero, total
from tillhouse.jobs.merging import (
    add_to_totals,
    recorded_date,
    get_unprocessed_rows,
    upsert,
)
from tillhouse.operators.changes import is_delete, get_latest_records
from tillhouse.operators.joins import prefilter
from tillhouse.sources import Sources
from tillhouse.sources.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    ORDER_COLUMNS,
    TEXT,
    TIME,
    columns,
)
from tillhouse.storage import Load, Release, Table, materialized

# Deleted orders are kept as tombstones so that an older, late-arriving change cannot restore them.
ORDERS = Table(
    "orders",
    columns(
        **ORDER_COLUMNS, last_change_id=BIGINT, last_changed_at=TIME, is_deleted=BOOLEAN
    ),
    key=("order_id",),
    day="order_date",
    check_key=False,
    defaults={
        "last_change_id": "NULL",
        "last_changed_at": "NULL",
        "is_deleted": "FALSE",
    },
)
# Order versions written by corrections since the last merge. Each is newer than its row in `ORDERS`.
PENDING_ORDERS = replace(ORDERS, name="pending_orders")
_ORDER_VERSION_COLUMNS = ("last_changed_at", "last_change_id")

STORE_DAILY = Table(
    "live_store_daily",
    columns(order_date=DATE, store_id=TEXT, order_count=BIGINT, revenue=TOTAL),
    key=("order_date", "store_id"),
    day="order_date",
    check_key=False,
)

CUSTOMER_TOTALS = Table(
    "customer_totals",
    columns(
        customer_id=TEXT,
        segment=TEXT,
        lifetime_value=TOTAL,
        total_orders=BIGINT,
        last_order_date=DATE,
        is_stub=BOOLEAN,
    ),
    key=("customer_id",),
    check_key=False,
)


def store_orders(load: Load, sources: Sources) -> Days:
    """Load orders that arrived since the last run and return their dates. Existing corrections are preserved."""
    orders = get_unprocessed_rows(
        load, "orders stored", sources.table("retail_orders"), recorded_date()
    ).drop("recorded_at")
    if load.is_loaded(ORDERS):
        return upsert(load, ORDERS, orders, _ORDER_VERSION_COLUMNS)
    load.overwrite(ORDERS, orders.distinct())
    return Days.of(load.days(ORDERS))


def merge_order_log(load: Load, changes: DataFrame) -> Days:
    """Merge `changes`, which may arrive out of order, and any pending corrections into the orders table.

    Returns the affected dates.
    """
    updates = _changes_to_orders(changes)
    if pending_dates := load.days(PENDING_ORDERS):
        updates = updates.unionByName(load.read(PENDING_ORDERS))
        load.replace_days(
            PENDING_ORDERS, PENDING_ORDERS.empty(load.spark), Days.of(pending_dates)
        )
    return upsert(load, ORDERS, updates, _ORDER_VERSION_COLUMNS)


def read_current_orders(release: Release, days: Days | None = None) -> DataFrame:
    """Return the stored orders with pending corrections merged on read, excluding deleted orders."""
    orders = release.read(ORDERS, days)
    if release.is_loaded(PENDING_ORDERS):
        pending = get_latest_records(
            release.read(PENDING_ORDERS), "order_id", _ORDER_VERSION_COLUMNS
        )
        pending_in_range = (
            pending if days is None else pending.filter(days.condition("order_date"))
        )
        orders = orders.join(pending, "order_id", "left_anti").unionByName(
            pending_in_range
        )
    return orders.filter(~F.col("is_deleted")).select(*ORDER_COLUMNS, "last_change_id")


def add_recorded_orders(load: Load, sources: Sources) -> None:
    """Load new orders and recompute the store totals for their dates in the same release."""
    _recompute_store_daily(load, store_orders(load, sources))


def correct_orders(load: Load, changes: DataFrame) -> None:
    """Apply corrections without rewriting or re-aggregating order partitions, so cost scales with the batch size.

    Corrections newer than the stored order version are appended to `PENDING_ORDERS`. In the same release, the store
    totals are adjusted by adding the new values and subtracting the old ones.
    """
    ids = changes.select("order_id").dropna()
    if ids.isEmpty():
        return
    versions = load.read(ORDERS, ids=ids).unionByName(
        load.read(PENDING_ORDERS, ids=ids)
    )
    stored = get_latest_records(
        prefilter(versions, changes, "order_id"), "order_id", _ORDER_VERSION_COLUMNS
    )
    stored = stored.select(
        "order_id",
        F.struct(*_ORDER_VERSION_COLUMNS).alias("held"),
        _store_totals_delta(-1).alias("taken_back"),
    )
    latest = get_latest_records(
        _changes_to_orders(changes), "order_id", _ORDER_VERSION_COLUMNS
    ).join(stored, "order_id", "left")
    with materialized(
        latest.filter(
            F.isnull("held") | (F.struct(*_ORDER_VERSION_COLUMNS) > F.col("held"))
        )
    ) as updates:
        load.append(PENDING_ORDERS, updates)
        deltas = updates.select(
            F.inline(F.array("taken_back", _store_totals_delta(1)))
        ).dropna(subset="order_date")
        add_to_totals(
            load,
            STORE_DAILY,
            deltas,
            Days.of(collect_distinct_dates(deltas, "order_date")),
        )


def update_customer_totals(load: Load, sources: Sources) -> None:
    """Upsert each customer's lifetime value and order count, with stub rows for customers without an account.

    Totals are recomputed from the opening balances plus all orders rather than incremented, so a rerun cannot
    double-count an order.
    """
    order_totals = (
        sources.orders("customer_id", "order_date", "final_amount")
        .dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(
            F.sum("final_amount").alias("spend"),
            F.count("*").alias("orders"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    accounts = sources.table(
        "retail_customers", "customer_id", "segment", "lifetime_value", "total_orders"
    )
    is_stub = F.isnull("has_account")
    totals = (
        accounts.withColumn("has_account", F.lit(True))
        .join(order_totals, "customer_id", "full")
        .select(
            "customer_id",
            F.when(is_stub, UNKNOWN).otherwise(F.col("segment")).alias("segment"),
            (or_zero("lifetime_value") + or_zero("spend")).alias("lifetime_value"),
            (or_zero("total_orders") + or_zero("orders")).alias("total_orders"),
            "last_order_date",
            is_stub.alias("is_stub"),
        )
    )
    upsert(load, CUSTOMER_TOTALS, totals)


def _changes_to_orders(changes: DataFrame) -> DataFrame:
    renamed = changes.withColumnsRenamed(
        {"change_id": "last_change_id", "changed_at": "last_changed_at"}
    )
    return ORDERS.conform(renamed.withColumn("is_deleted", is_delete()))


def _store_totals_delta(sign: int) -> Column:
    """Return an order version's signed contribution to the store totals. Deleted orders get a null date."""
    order_date = F.when(~F.col("is_deleted"), F.col("order_date")).alias("order_date")
    return F.struct(
        order_date,
        "store_id",
        F.lit(sign).alias("order_count"),
        (F.col("final_amount") * sign).alias("revenue"),
    )


def _recompute_store_daily(load: Load, days: Days) -> None:
    if days.listed:
        totals = (
            read_current_orders(load, days)
            .filter(F.isnotnull("order_date"))
            .groupBy("order_date", "store_id")
            .agg(
                F.count("*").alias("order_count"),
                total("final_amount").alias("revenue"),
            )
        )
        load.replace_days(STORE_DAILY, totals, days)
