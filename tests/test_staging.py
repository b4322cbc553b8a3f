from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.builders import (
    DAY,
    make_change,
    channel,
    append_file,
    make_item,
    jan,
    order,
    product,
    snapshots,
)
from tests.compare import collect_sorted_rows
from tillhouse.days import Days
from tillhouse.jobs.incremental import apply_corrections
from tillhouse.jobs.staging import run_staging, stage, stage_channels, stage_sales
from tillhouse.operators.constraints import IntegrityError
from tillhouse.reports import channel_costs_daily
from tillhouse.settings import Settings
from tillhouse.tables import AUDIT_COLUMNS, STG_CHANNELS, STG_SALES


def test_staging_one_day_matches_hand_computed_values(spark, store, sources_of):
    online = channel(
        1,
        commission_rate="0.05",
        monthly_fixed_cost=25_000_000,
        avg_acquisition_cost=150_000,
    )
    shops = channel(
        2,
        commission_rate=0,
        monthly_fixed_cost=180_000_000,
        avg_acquisition_cost=80_000,
    )
    sources = sources_of(
        retail_orders=[
            order("A", final_amount=990_000),
            order("B", channel=2, final_amount=2_520_000),
        ],
        order_items=[
            make_item("1", "A", "P1", quantity=2, unit_price=350_000, discount=70_000),
            make_item(
                "2", "B", "P2", quantity=1, unit_price=1_500_000, discount=150_000
            ),
        ],
        products=[
            product("P1", cost_price=280_000),
            product("P2", cost_price=1_150_000),
        ],
        channel_snapshots=snapshots([DAY], online, shops),
    )
    store.run(stage, sources, Days.one(DAY))

    assert collect_sorted_rows(
        store.read(STG_SALES),
        "order_item_id",
        "subtotal",
        "cost_at_sale",
        "profit_amount",
    ) == [
        ("1", 630_000, 560_000, 70_000),
        ("2", 1_350_000, 1_150_000, 200_000),
    ]
    assert collect_sorted_rows(
        store.read(STG_CHANNELS), "channel_id", "order_count", "revenue"
    ) == [
        (1, 1, 990_000),
        (2, 1, 2_520_000),
    ]
    costs_df = channel_costs_daily(spark, sources.location)
    assert collect_sorted_rows(
        costs_df,
        "channel_id",
        "commission_cost",
        "cac_cost",
        "fixed_cost_alloc",
        "net_revenue",
    ) == [
        (1, 49_500, 150_000, Decimal("806451.61"), Decimal("-15951.61")),
        (2, 0, 80_000, Decimal("5806451.61"), Decimal("-3366451.61")),
    ]
    for table in (STG_SALES, STG_CHANNELS):
        assert all(
            created and updated
            for created, updated in collect_sorted_rows(
                store.read(table), *AUDIT_COLUMNS
            )
        )


def test_null_and_unmatched_channels_aggregate_into_one_unknown_row(store, sources_of):
    sources = sources_of(
        retail_orders=[
            order("A", channel=None),
            order("B", channel=9),
            order("B", channel=9),
            order("C"),
        ],
        channels=[channel(1)],
    )
    store.run(stage_channels, replace(sources, current_channels=True))
    assert collect_sorted_rows(
        store.read(STG_CHANNELS), "channel_id", "channel_name", "order_count", "revenue"
    ) == [
        (0, "UNKNOWN", 2, 20),
        (1, "Channel 1", 1, 10),
    ]


def test_rerun_overwrites_date_and_clears_it_when_source_is_empty(store, sources_of):
    items = [make_item("1", "A"), make_item("2", "B")]
    sources = sources_of(
        retail_orders=[order("A", jan(23)), order("B", jan(24))], order_items=items
    )
    store.run(stage_sales, sources)
    store.run(stage_sales, sources, Days.one(jan(24)))
    assert collect_sorted_rows(store.read(STG_SALES), "order_id") == [("A",), ("B",)]

    store.run(stage_sales, sources_of(), Days.one(jan(24)))
    assert collect_sorted_rows(store.read(STG_SALES), "order_id") == [("A",)]


def test_order_date_change_requires_restaging_both_dates(store, sources_of):
    sources = sources_of(
        retail_orders=[order("A", jan(23)), order("B", "2024-12-01")],
        order_items=[make_item("1", "A"), make_item("2", "B")],
        order_changes=[make_change(1, "2025-02-01", "U", order("A", jan(24)))],
    )
    store.run(stage_sales, sources)
    unaffected_files = store.read(STG_SALES, Days.one("2024-12-01")).inputFiles()
    with pytest.raises(IntegrityError, match="already holds a key"):
        store.run(stage_sales, sources.with_corrections(), Days.one(jan(24)))

    assert store.run(apply_corrections, sources) == Days.of([jan(23), jan(24)])
    assert collect_sorted_rows(
        store.read(STG_SALES, Days.between(jan(1), None)), "order_id", "order_date"
    ) == [("A", jan(24))]
    assert (
        store.read(STG_SALES, Days.one("2024-12-01")).inputFiles() == unaffected_files
    )


def test_corrections_apply_once_and_handle_repeated_date_changes(store, sources_of):
    sources = sources_of(
        retail_orders=[order("A", jan(1)), order("B", jan(9))],
        order_items=[make_item("1", "A"), make_item("2", "B")],
        order_changes=[
            make_change(1, jan(20), "U", order("A", jan(2))),
            make_change(2, jan(20), "D", {"order_id": "B"}),
        ],
    )
    store.run(stage, sources, Days.between(jan(1), jan(9)))
    assert store.run(apply_corrections, sources) == Days.of([jan(1), jan(2), jan(9)])

    append_file(
        sources.location,
        "order_changes",
        [make_change(3, jan(21), "U", order("A", jan(3)))],
    )
    assert store.run(apply_corrections, sources) == Days.of([jan(2), jan(3)])
    for table in (STG_SALES, STG_CHANNELS):
        assert collect_sorted_rows(store.read(table), "order_date") == [(jan(3),)]
    assert store.run(apply_corrections, sources) == Days.of([])


@pytest.mark.parametrize("days", [Days(), Days.one(DAY)], ids=["all days", "one day"])
def test_rejects_conflicting_items_with_same_id(store, sources_of, days):
    sources = sources_of(
        retail_orders=[order("A")],
        order_items=[make_item("1", "A"), make_item("1", "A", quantity=2)],
    )
    with pytest.raises(IntegrityError, match="a key twice"):
        store.run(stage_sales, sources, days)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_decimal_overflow_fails_job(store, sources_of, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    sources = sources_of(
        retail_orders=[order("A")],
        order_items=[make_item("1", "A", quantity=100, unit_price=10**15)],
    )
    with pytest.raises(PySparkException, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        store.run(stage_sales, sources)
    assert store.release().number == 0


@pytest.mark.parametrize(("run_date", "job"), [("2025-02-30", "both"), (DAY, "sales")])
def test_run_staging_rejects_invalid_arguments_before_writing(
    spark, store, source_dir, run_date, job
):
    with pytest.raises(ValueError):
        run_staging(spark, Settings(source_dir(), store.root), run_date, job)
    assert not Path(store.root).exists()


def test_single_job_creates_both_staging_tables(spark, store, source_dir):
    run_staging(spark, Settings(source_dir(), store.root), "20250124", "channel_perf")
    assert store.release().table_names() == [STG_CHANNELS.name, STG_SALES.name]
