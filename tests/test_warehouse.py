from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import channel, make_item, jan, order, product, snapshots
from tests.compare import collect_sorted_rows
from tillhouse.days import Days
from tillhouse.jobs import staging
from tillhouse.jobs.dimensions import load_calendar
from tillhouse.jobs.orders import FACT_ORDERS, load_orders
from tillhouse.operators.constraints import IntegrityError
from tillhouse.tables import (
    DIM_DATE,
)

DAYS = [jan(22), jan(23), jan(24)]


def make_three_day_tables() -> dict[str, list[dict]]:
    """Build three days of sales for two channels. Channel 2 has none on day two; two items have no matching product."""
    orders = [order(f"A{day.day}", day) for day in DAYS] + [
        order(f"B{day.day}", day, channel=2) for day in DAYS[::2]
    ]
    items = [make_item(f"{row['order_id']}-1", row["order_id"]) for row in orders]
    return {
        "retail_orders": orders,
        "order_items": [
            *items,
            make_item("A22-2", "A22", "late"),
            make_item("A22-0", "A22", None),
        ],
        "products": [product("P1")],
        "channel_snapshots": snapshots(DAYS, channel(1), channel(2)),
    }


def test_load_calendar_populates_date_dimension(store):
    store.run(load_calendar, "2024-01-01", "2027-12-31")
    rows = collect_sorted_rows(store.read(DIM_DATE))
    assert len(rows) == 1461
    assert (20250126, jan(26), 1, "Sun", 4, 1, "Jan", 1, 2025, 1) in rows


def test_load_orders_overwrites_single_date_and_enforces_referential_integrity(
    store, sources_of
):
    orders = [
        order("A", jan(1), store_id="S1"),
        order("B", jan(2), store_id="0"),
        order("C", jan(3), store_id="none"),
    ]
    stores = [{"store_id": "S1"}, {"store_id": "0"}]
    store.run(load_orders, sources_of(retail_orders=orders, stores=stores))
    assert store.read(FACT_ORDERS).select("store_key").distinct().count() == 3
    store.run(load_orders, sources_of(stores=stores), Days.one(jan(2)))
    assert collect_sorted_rows(store.read(FACT_ORDERS), "order_id") == [("A",), ("C",)]
    with pytest.raises(IntegrityError, match="dim_store lacks a key"):
        store.run(load_orders, sources_of(), Days.one(jan(2)))
