"""Physical plan tests, with automatic broadcast joins disabled to simulate large tables."""

import re

import pytest

from tests.builders import DAY
from tests.compare import get_physical_plan
from tillhouse import audits, reports
from tillhouse.days import Days
from tillhouse.jobs.staging import build_enriched_lines
from tillhouse.sources import Sources


@pytest.fixture
def source(data_dir, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )
    return str(data_dir / "sf0.01")


def find_table_scans(plan: str, table: str) -> list[str]:
    scans = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]
    assert scans
    return scans


def test_single_day_staging_pushes_filters_down_to_scans(spark, source):
    plan = get_physical_plan(
        build_enriched_lines(Sources(spark, source), Days.one(DAY))
    )
    assert all(
        f"EqualTo(order_date,{DAY})" in scan
        for scan in find_table_scans(plan, "retail_orders")
    )
    assert all(
        f"EqualTo(snapshot_date,{DAY})" in scan
        for scan in find_table_scans(plan, "channel_snapshots")
    )
    (items_scan,) = find_table_scans(plan, "order_items")
    assert re.search(
        r"GreaterThanOrEqual\(order_id,.*LessThanOrEqual\(order_id,", items_scan
    )


def test_staging_prunes_catalog_scan_to_two_columns(spark, source):
    (products_scan,) = find_table_scans(
        get_physical_plan(build_enriched_lines(Sources(spark, source))), "products"
    )
    assert products_scan.endswith(
        "ReadSchema: struct<product_id:string,cost_price:decimal(18,2)>"
    )


@pytest.mark.parametrize(
    "query",
    [
        reports.daily_channel_sales,
        reports.channel_item_counts,
        audits.order_total_gaps,
        audits.late_arrival_profile,
    ],
    ids=lambda query: query.__name__,
)
def test_order_line_join_shuffles_each_side_once(spark, source, query):
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)",
        get_physical_plan(query(spark, source)),
    )
    assert [re.sub(r"#\d+", "", keys) for keys in shuffles if "order_id" in keys] == [
        "order_id",
        "order_id",
    ]


def test_small_catalog_join_avoids_shuffle_by_product(spark, source):
    plan = get_physical_plan(reports.daily_channel_sales(spark, source))
    assert not re.search(r"Exchange hashpartitioning\(.*product_id", plan)


def test_top_products_applies_partial_limit_before_category_shuffle(spark, source):
    plan = get_physical_plan(reports.top_products_by_category(spark, source))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)
