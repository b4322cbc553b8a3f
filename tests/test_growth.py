"""Memory and disk usage at scale. Thresholds are lowered so that small synthetic data hits the large-table code paths."""

import re
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    make_change,
    channel,
    append_file,
    make_item,
    jan,
    order,
    product,
    snapshots,
)
from tests.compare import assert_matches_sql, get_physical_plan, collect_sorted_rows
from tillhouse import audits, models, reports
from tillhouse.crosscheck import crosscheck_sql
from tillhouse.jobs.incremental import apply_corrections
from tillhouse.jobs.staging import build_enriched_lines, stage_sales
from tillhouse.models import recommendations
from tillhouse.operators import constraints, copies, joins, keyed, sizing
from tillhouse.plans.staging import backfill_stage_sales, restage_corrected_days
from tillhouse.plans.warehouse import compact_fact_months
from tillhouse.sources import Sources
from tillhouse.storage import Arrange, Store
from tillhouse.storage.layout import write_parquet
from tillhouse.streaming.lines import (
    stage_new_lines,
    stream_order_line_match,
    stream_stage_sales,
)
from tillhouse.tables import AUDIT_COLUMNS, STG_SALES


@pytest.fixture
def writes(monkeypatch) -> list[tuple]:
    """Record the table name, `Arrange` mode, physical plan and row count of each write to a store."""
    recorded_writes = []

    def write_and_record(table, df, path, arrange):
        write_parquet(table, df, path, arrange)
        count = sum(
            pq.read_metadata(file).num_rows
            for file in Path(urlparse(path).path).rglob("*.parquet")
        )
        recorded_writes.append((table.name, arrange, get_physical_plan(df), count))

    monkeypatch.setattr("tillhouse.storage.store.write_parquet", write_and_record)
    return recorded_writes


def two_days_with_corrections() -> dict[str, list[dict]]:
    """Build six single-line orders. One moves to the other day, one to a day without sales, and one is deleted."""
    return {
        "retail_orders": [order(f"O{n}", jan(1 + n % 2)) for n in range(6)],
        "order_items": [make_item(f"L{n}", f"O{n}") for n in range(6)],
        "order_changes": [
            make_change(1, jan(25), "U", order("O0", jan(2))),
            make_change(2, jan(25), "U", order("O1", jan(3))),
            make_change(3, jan(25), "D", {"order_id": "O2"}),
        ],
        "products": [product("P1")],
        "channel_snapshots": snapshots([jan(1)], channel(1)),
    }


def assert_staged_as_corrected(store: Store, sources: Sources) -> None:
    expected = STG_SALES.conform(build_enriched_lines(sources.with_corrections()))
    assert collect_sorted_rows(
        store.read(STG_SALES).drop(*AUDIT_COLUMNS)
    ) == collect_sorted_rows(expected.drop(*AUDIT_COLUMNS))


def get_staged_sales_writes(writes: list[tuple]) -> list[tuple]:
    return [
        (arrange, count) for name, arrange, _, count in writes if name == STG_SALES.name
    ]


@pytest.mark.parametrize(
    "limit", [joins.BROADCAST_BYTES, 6400, 0], ids=["broadcast", "screened", "shuffled"]
)
def test_anti_join_is_exact_for_each_join_strategy(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    df = spark.range(10_000).select(
        F.when(F.col("id") > 1, F.col("id") % 5000).alias("id")
    )
    excluded_df = df.filter("id % 10 = 3 OR id IS NULL")
    assert collect_sorted_rows(
        joins.anti_join(df, excluded_df, "id")
    ) == collect_sorted_rows(df.filter("id % 10 != 3 OR id IS NULL"))


def test_restaging_includes_late_rows_and_copies_unchanged_lines(
    store, sources_of, writes
):
    sources = sources_of(**two_days_with_corrections())
    late_fields = {"recorded_at": "2025-02-10"}
    store.run(stage_sales, sources)
    append_file(
        sources.location, "retail_orders", [order("late", jan(1), **late_fields)]
    )
    append_file(
        sources.location,
        "order_items",
        [
            make_item("late-1", "late", **late_fields),
            make_item("late-2", "O3", **late_fields),
        ],
    )
    append_file(sources.location, "channel_snapshots", snapshots([jan(2)], channel(1)))
    store.run(apply_corrections, sources)
    assert get_staged_sales_writes(writes)[1:] == [
        (Arrange.AS_READ, 1),
        (Arrange.BY_DAY, 6),
    ]
    assert_staged_as_corrected(store, sources)


@pytest.mark.parametrize(
    "edited",
    [
        {"products": [product("P1", cost_price=9)]},
        {"order_items": [make_item("L4", "O4", quantity=3)]},
    ],
    ids=["catalog", "lines"],
)
def test_restaging_does_not_reuse_lines_when_sources_changed(store, sources_of, edited):
    store.run(stage_sales, sources_of(**two_days_with_corrections()))
    sources = sources_of(**two_days_with_corrections() | edited)
    store.run(apply_corrections, sources)
    assert_staged_as_corrected(store, sources)


@pytest.fixture(scope="module")
def many_sales(source_dir) -> str:
    """Write 6,000 orders and 18,000 lines across three days, plus some duplicates."""
    orders = [
        order(f"O{n}", jan(1 + n % 3), customer_id=f"C{n % 500}") for n in range(6000)
    ]
    lines = [
        make_item(f"L{n}", f"O{n % 6000}", f"P{n * n % 97}") for n in range(18_000)
    ]
    return source_dir(
        retail_orders=orders + orders[:50],
        order_items=lines + lines[:50],
        products=[product(f"P{n}", category=f"Category {n % 3}") for n in range(90)],
        channel_snapshots=snapshots(map(jan, (1, 2, 3)), channel(1)),
        monthly_targets=[
            {
                "target_id": "T",
                "month": "January",
                "year": 2025,
                "target_level": "channel",
                "channel": 1,
            }
        ],
    )


@pytest.fixture
def plans_of(spark, many_sales, writes, monkeypatch):
    """Run a query with small tasks, check it against its reference SQL, and return its result and write plans."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 1200)

    def run_query(query) -> str:
        result = query(spark, many_sales)
        plans = [get_physical_plan(result), *(plan for _, _, plan, _ in writes)]
        assert_matches_sql(result, crosscheck_sql(query), many_sales)
        return "\n".join(plans)

    return run_query


def assert_partitions_sized_by_rows(plans: str, key: str) -> None:
    """Assert that rows are repartitioned by `key` into more than the session's 8 partitions, which AQE cannot coalesce."""
    partition_counts = re.findall(
        rf"Exchange hashpartitioning\({key}#.*, (\d+)\), REPARTITION_BY_NUM", plans
    )
    assert partition_counts and min(map(int, partition_counts)) > 8


def test_stream_order_line_match_bounds_partition_size(plans_of):
    assert_partitions_sized_by_rows(plans_of(stream_order_line_match), "order_id")


def test_prefilter_drops_most_unmatched_rows_when_keys_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 16_000)
    df = spark.range(10_000)
    retained_ids = {
        row_id
        for (row_id,) in joins.prefilter(df, df.filter("id % 10 = 0"), "id").collect()
    }
    assert retained_ids >= set(range(0, 10_000, 10))
    assert len(retained_ids) < 1300


def test_staging_joins_small_catalog_without_shuffling_lines(
    spark, many_sales, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_physical_plan(build_enriched_lines(Sources(spark, many_sales)))
    assert not re.search(r"Exchange hashpartitioning\(.*product_id", plan)


def test_channel_profit_bounds_partition_size(plans_of):
    assert_partitions_sized_by_rows(
        plans_of(reports.channel_monthly_profit), "order_id"
    )


def test_rate_target_attainment_bounds_partition_size(plans_of):
    assert_partitions_sized_by_rows(
        plans_of(reports.rate_target_attainment), "order_id"
    )


def test_backfill_bounds_partition_size(plans_of):
    assert_partitions_sized_by_rows(plans_of(backfill_stage_sales), "order_id")


def test_cost_at_sale_bounds_partition_size(plans_of):
    assert_partitions_sized_by_rows(plans_of(reports.cost_at_sale_as_of), "order_id")


def test_stream_stage_sales_bounds_partition_size(plans_of):
    assert_partitions_sized_by_rows(plans_of(stream_stage_sales), "order_id")


def test_disjoint_key_check_prefilters_existing_keys_for_large_batch(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 16_000)
    prefiltered = []
    monkeypatch.setattr(
        constraints,
        "prefilter",
        lambda *args: prefiltered.append(joins.prefilter(*args)) or prefiltered[-1],
    )
    batch_df = spark.range(0, 10_000, 10)
    existing_df = spark.range(10_000).filter("id % 10 != 0 OR id = 500")
    with pytest.raises(constraints.IntegrityError, match="500"):
        constraints.require_disjoint_keys(
            batch_df, existing_df, ["id"], "a key is stored already"
        )
    assert prefiltered[0].count() < 300


@pytest.mark.parametrize(
    "heavy", [[], ["C1", "C2"]], ids=["light buyers", "heavy buyers"]
)
def test_recommendations_are_unchanged_with_bounded_partition_size(
    spark, many_sales, monkeypatch, heavy
):
    expected = collect_sorted_rows(models.recommend_products(spark, many_sales))
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 2000)
    monkeypatch.setattr(recommendations, "_PLACES_PER_BLOCK", 7)
    monkeypatch.setattr(
        recommendations, "measure_keys", lambda _, purchases: (purchases.count(), heavy)
    )
    result = models.recommend_products(spark, many_sales)
    assert_partitions_sized_by_rows(get_physical_plan(result), "customer_id")
    assert collect_sorted_rows(result) == expected


def test_best_sellers_bounds_partition_size(plans_of):
    assert_partitions_sized_by_rows(plans_of(reports.approx_best_sellers), "order_id")


def test_stock_cover_bounds_partition_size(plans_of):
    assert_partitions_sized_by_rows(plans_of(reports.product_stock_cover), "order_id")


def test_daily_distinct_keys_bounds_partition_size(plans_of):
    assert_partitions_sized_by_rows(plans_of(audits.daily_distinct_keys), "order_id")


def test_order_total_gaps_bounds_partition_size(plans_of):
    assert_partitions_sized_by_rows(plans_of(audits.order_total_gaps), "order_id")


def test_top_products_bounds_partition_size(plans_of):
    assert_partitions_sized_by_rows(
        plans_of(reports.top_products_by_category), "order_id"
    )


def test_monthly_compaction_bounds_partition_size_for_build_and_sort(
    spark, plans_of, monkeypatch
):
    df_class = type(spark.range(0))
    partition_counts = []
    original_repartition = df_class.repartitionByRange
    monkeypatch.setattr(
        df_class,
        "repartitionByRange",
        lambda *args: partition_counts.append(args[1]) or original_repartition(*args),
    )
    assert_partitions_sized_by_rows(plans_of(compact_fact_months), "order_id")
    assert partition_counts == [18_000 // sizing.ROWS_PER_TASK]


def test_fact_build_and_reconciliation_bound_partition_size(plans_of):
    plans = plans_of(audits.reconcile_source_to_fact)
    assert_partitions_sized_by_rows(plans, "order_id")
    assert_partitions_sized_by_rows(plans, "order_date")


@pytest.fixture(scope="module")
def skewed_sales(source_dir) -> str:
    """Write sales where one order has a sixth of the lines and one product a third. Some product IDs are null or unknown."""
    orders = [order(f"O{n}", jan(1 + n % 3)) for n in range(12_000)]
    product_ids = [
        "P0" if n % 3 == 0 else f"P{n % 101}" if n % 50 else None for n in range(18_000)
    ]
    lines = [
        make_item(f"L{n}", f"O{n % 11_000 if n < 15_000 else 7}", product_id)
        for n, product_id in enumerate(product_ids)
    ]
    return source_dir(
        retail_orders=orders + orders[:50],
        order_items=lines + lines[:50] + lines[-50:],
        order_changes=[
            make_change(1, jan(25), "U", order("O7", jan(3))),
            make_change(2, jan(25), "D", {"order_id": "O2"}),
        ],
        products=[
            product(f"P{n}", category=f"Category {n % 3}", cost_price=1 + n % 7)
            for n in range(90)
        ],
        channel_snapshots=snapshots(map(jan, (1, 2)), channel(1)),
        monthly_targets=[
            {
                "target_id": "T",
                "month": "January",
                "year": 2025,
                "target_level": "channel",
                "channel": 1,
            }
        ],
        visit_counts=[
            {"count_id": n % 12_000, "visit_date": jan(1), "channel": 1, "visits": 2}
            for n in range(12_050)
        ],
    )


@pytest.fixture
def skewed_plans_of(spark, skewed_sales, writes, monkeypatch, configure):
    """Like `plans_of`, but with a hot order key, a hot product key and a catalog too large to broadcast."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 1200)
    monkeypatch.setattr(copies, "HOT_KEY_ROWS", 500)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 4000)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def run_query(query) -> str:
        result = query(spark, skewed_sales)
        plans = [get_physical_plan(result), *(plan for _, _, plan, _ in writes)]
        assert_matches_sql(result, crosscheck_sql(query), skewed_sales)
        return "\n".join(plans)

    return run_query


def assert_all_shuffles_sized_by_rows(plans: str, key: str) -> None:
    """Assert that no shuffle involving `key` falls back to the session's default partition count."""
    assert_partitions_sized_by_rows(plans, key)
    assert not re.search(
        rf"Exchange hashpartitioning\(.*\b{key}#.*ENSURE_REQUIREMENTS", plans
    )


def test_restaging_joins_large_catalog_before_adding_order_columns(
    skewed_plans_of, writes
):
    skewed_plans_of(restage_corrected_days)
    _, _, plan, _ = writes[0]
    assert_partitions_sized_by_rows(plan, "product_id")
    assert "Exchange hashpartitioning(coalesce(product_id" not in plan
    assert not re.search(
        r"Exchange hashpartitioning\(product_id.*\n.*customer_id", plan
    )


@pytest.mark.parametrize("listed", [1000, 1], ids=["all hot keys", "only the hottest"])
def test_large_lookup_is_exact_and_avoids_partition_skew(spark, monkeypatch, listed):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 1000)
    monkeypatch.setattr(copies, "HOT_KEY_ROWS", 200)
    monkeypatch.setattr(copies, "MAX_HOT_KEYS", listed)
    key_expr = "CASE WHEN id % 2 = 0 THEN 900 WHEN id % 5 = 0 THEN id % 3 WHEN id % 99 > 0 THEN id % 1100 END AS key"
    df = spark.range(12_000, numPartitions=4).selectExpr("id", key_expr)
    lookup_df = spark.range(1000).selectExpr("nullif(id, 5) AS key", "-id AS value")
    result = keyed.lookup_large(df, lookup_df, "key")
    assert collect_sorted_rows(result) == collect_sorted_rows(
        joins.lookup_join(df, lookup_df, "key")
    )
    assert (
        max(
            count
            for _, count in result.groupBy(F.spark_partition_id()).count().collect()
        )
        < 3000
    )


def test_channel_profit_bounds_partition_size_for_catalog_join_and_order_deduplication(
    plans_of, monkeypatch, configure
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 4000)
    monkeypatch.setattr(copies, "HOT_KEY_ROWS", 1000)
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 500)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plans = plans_of(reports.channel_monthly_profit)
    assert_all_shuffles_sized_by_rows(plans, "product_id")
    assert_all_shuffles_sized_by_rows(plans, "order_id")


def test_visit_and_rate_target_joins_bound_partition_size_with_hot_order(
    skewed_plans_of,
):
    plans = skewed_plans_of(reports.rate_target_attainment)
    assert_all_shuffles_sized_by_rows(plans, "count_id")
    assert_all_shuffles_sized_by_rows(plans, "target_id")
    assert_partitions_sized_by_rows(plans, "target_level")
    assert re.search(
        r"Exchange hashpartitioning\(order_id#.*REPARTITION_BY_NUM.*\n.*\n.*item_id",
        plans,
    )


@pytest.fixture
def checks(monkeypatch) -> list[str]:
    """Record the physical plan of each key constraint check."""
    plans, require_none = [], constraints.require_none

    def record_and_check(violations_df, message):
        plans.append(get_physical_plan(violations_df))
        require_none(violations_df, message)

    monkeypatch.setattr(constraints, "require_none", record_and_check)
    return plans


def test_backfill_bounds_partition_size_for_cost_lookup_and_key_check(
    skewed_plans_of, checks
):
    assert_partitions_sized_by_rows(skewed_plans_of(backfill_stage_sales), "product_id")
    (plan,) = checks
    assert_all_shuffles_sized_by_rows(plan, "order_id")


def test_incremental_batch_bounds_partition_size_when_joining_staged_lines(
    spark, store, many_sales, writes, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 1200)
    sources = Sources(spark, many_sales)
    items = sources.table("order_items")
    store.run(stage_new_lines, items.filter("item_id < 'L2'"), sources)
    store.run(stage_new_lines, items.filter("item_id > 'L15'"), sources)
    _, _, plan, _ = writes[-1]
    assert_partitions_sized_by_rows(plan, r"order_id#\d+, order_item_id")
    assert collect_sorted_rows(
        store.read(STG_SALES), *STG_SALES.key
    ) == collect_sorted_rows(sources.items("order_id"), "order_id", "item_id")


def test_prefilter_drops_most_unmatched_rows_when_keys_have_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 16_000)
    lines = spark.range(10_000).selectExpr("id - id % 10 AS id")
    retained_ids = {
        row_id
        for (row_id,) in joins.prefilter(spark.range(10_000), lines, "id").collect()
    }
    assert retained_ids >= set(range(0, 10_000, 10))
    assert len(retained_ids) < 1300


def test_disjoint_key_check_shuffles_only_candidate_keys_of_large_batch(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 16_000)
    prefiltered = []
    monkeypatch.setattr(
        constraints,
        "prefilter",
        lambda *args: prefiltered.append(joins.prefilter(*args)) or prefiltered[-1],
    )
    batch_df = spark.range(0, 10_000, 10)
    existing_df = spark.range(10_000).filter("id % 10 != 0 OR id = 500")
    with pytest.raises(constraints.IntegrityError, match="500"):
        constraints.require_disjoint_keys(
            batch_df, existing_df, ["id"], "a key is stored already"
        )
    assert collect_sorted_rows(prefiltered[-1]) == [(500,)]


def assert_grouped_by_product_in_bounded_tasks(plans: str) -> None:
    """Assert that the shuffle by product is sized by row count and excludes the hot product's lines."""
    assert_partitions_sized_by_rows(plans, "product_id")
    assert re.search(r"NOT \(.*product_id#.* = P0\)", plans)


def test_best_sellers_bounds_partition_size_with_hot_product(skewed_plans_of):
    assert_grouped_by_product_in_bounded_tasks(
        skewed_plans_of(reports.approx_best_sellers)
    )


def test_stock_cover_bounds_partition_size_with_hot_product(skewed_plans_of):
    assert_grouped_by_product_in_bounded_tasks(
        skewed_plans_of(reports.product_stock_cover)
    )


def test_daily_distinct_keys_bounds_partition_size_with_hot_product(skewed_plans_of):
    assert_grouped_by_product_in_bounded_tasks(
        skewed_plans_of(audits.daily_distinct_keys)
    )


def test_order_total_gaps_bounds_partition_size_with_hot_order(skewed_plans_of):
    assert_partitions_sized_by_rows(
        skewed_plans_of(audits.order_total_gaps), "order_id"
    )


def test_top_products_aggregation_and_cost_lookup_share_one_bounded_shuffle(
    skewed_plans_of,
):
    plans = skewed_plans_of(reports.top_products_by_category)
    assert_grouped_by_product_in_bounded_tasks(plans)
    assert "Exchange hashpartitioning(coalesce(product_id" not in plans
