"""Test each operator against a brute-force reference implementation on skewed data."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import create_df, jan
from tests.compare import sort_rows, get_physical_plan, collect_sorted_rows
from tillhouse.operators import copies, joins
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.itemsets import Baskets
from tillhouse.operators.joins import as_of_join, lookup_join, prefilter
from tillhouse.operators.ordered import with_exclusive_running_totals, with_previous_row


@pytest.fixture
def many_ranges(configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "16",
        }
    )


@pytest.fixture
def skewed_rows(spark):
    rng = random.Random(3)
    groups = ["hot"] * 20 + [None] * 8 + list("abcdefghijkl")
    rows = [
        (rng.choice(groups), n, rng.choice([None, None, -2, 5])) for n in range(400)
    ]
    return create_df(spark, "team string, n int, amount int", rows)


@pytest.mark.parametrize("group", [["team"], []])
def test_running_totals_match_window_across_range_partitions(
    many_ranges, skewed_rows, group
):
    preceding_window = (
        Window.partitionBy(*group)
        .orderBy(F.desc("n"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = skewed_rows.select(
        "*",
        F.count("*").over(preceding_window),
        F.coalesce(F.sum("amount").over(preceding_window), F.lit(0)),
    )
    result = with_exclusive_running_totals(
        skewed_rows, group, [F.desc("n")], rows=F.lit(1), amounts=F.col("amount")
    )
    assert collect_sorted_rows(result) == collect_sorted_rows(expected)


def test_previous_row_matches_lag_across_range_partitions(many_ranges, skewed_rows):
    window = Window.partitionBy("team").orderBy("n")
    expected = skewed_rows.select(
        "n", F.lag("n").over(window), F.lag("amount").over(window)
    )
    result = with_previous_row(skewed_rows, ["team"], ["n"], "n", "amount")
    assert collect_sorted_rows(
        result, "n", "previous.n", "previous.amount"
    ) == collect_sorted_rows(expected)


def test_as_of_join_uses_latest_value_even_if_null(spark):
    history = create_df(
        spark,
        "id string, day date, price int",
        [("a", jan(2), 1), ("a", jan(4), None), ("a", jan(6), 3)],
    )
    sales = create_df(
        spark,
        "id string, day date",
        [("a", jan(n)) for n in (1, 2, 3, 3, 5, 9)] + [(None, jan(9))],
    )
    prices = [
        price
        for _, _, price in collect_sorted_rows(as_of_join(sales, history, "id", "day"))
    ]
    assert prices == [None, None, 1, 1, 1, None, 3]


def test_lookup_join_splits_skewed_partition_between_aggregations(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    key_expr = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 1000)
    df = spark.range(0, 100_000, 1, 8).select(
        key_expr.alias("key"), F.hash("id").alias("value")
    )
    min_values_df = df.groupBy("key").agg(F.min("value").alias("smallest"))
    result = (
        lookup_join(df, min_values_df, "key")
        .groupBy("key")
        .agg(F.count_if(F.col("value") == F.col("smallest")))
    )
    assert {count for _, count in result.collect()} == {1}
    assert "skew=true" in get_physical_plan(result)


@pytest.mark.parametrize(
    ("limit", "kept"), [(joins.BROADCAST_BYTES, "bbd"), (0, "bbcd")]
)
def test_prefilter_keeps_all_matching_rows_with_or_without_broadcast(
    spark, monkeypatch, limit, kept
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    df, keys_df = (
        create_df(spark, "id string", [(key,) for key in [None, *keys]])
        for keys in ("abbcde", "bdd")
    )
    assert collect_sorted_rows(prefilter(df, keys_df, "id")) == [(key,) for key in kept]
    assert collect_sorted_rows(prefilter(df, keys_df.filter("id IS NULL"), "id")) == []


@pytest.fixture
def deliveries(spark):
    """Return lines and headers. Order 0 has a third of the lines, a third duplicate one line, and some have no order."""
    n = F.col("id")
    order_key = F.when(n % 3 == 0, 0).when(n % 3 == 1, 1).when(n % 100 > 2, n % 5000)
    lines = spark.range(0, 90_000, 1, 6).select(
        order_key.alias("order"), F.when(n % 3 != 1, n - n % 6).alias("line")
    )
    return lines, spark.range(8000).select(
        (n % 4000).alias("order"), (n % 4000 % 7).alias("day")
    )


@pytest.mark.parametrize("max_hot_keys", [copies.MAX_HOT_KEYS, 1])
def test_deduplicate_and_join_handles_hot_keys(deliveries, monkeypatch, max_hot_keys):
    monkeypatch.setattr(copies, "MAX_HOT_KEYS", max_hot_keys)
    lines, headers = deliveries
    day_by_order = dict(headers.collect())
    expected = {
        (order, line, day_by_order[order])
        for order, line in lines.collect()
        if order in day_by_order
    }
    assert collect_sorted_rows(
        copies.deduplicate_and_join(lines, headers, "order")
    ) == sort_rows(expected)


def test_hot_order_lines_stay_distributed_across_partitions(
    deliveries, many_ranges, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.enabled": "false",
        }
    )
    for df in (
        copies.deduplicate_and_join(*deliveries, "order"),
        copies.deduplicate_copartitioned("order", *deliveries)[0],
    ):
        partition_sizes = Counter(
            partition_id
            for (partition_id,) in df.select(F.spark_partition_id()).collect()
        )
        assert max(partition_sizes.values()) < partition_sizes.total() / 10


def test_without_hot_keys_each_table_is_shuffled_once(deliveries, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lines = deliveries[0].filter("order > 1")
    headers = deliveries[1]
    joined = copies.deduplicate_and_join(lines, headers, "order")
    assert sort_rows(joined.collect()) == collect_sorted_rows(
        lines.join(headers, "order").distinct()
    )
    assert get_physical_plan(joined).count("Exchange") == 2


def test_connected_components_of_chain_star_and_cycle(spark):
    nodes = [f"n{n:03}" for n in range(500)]
    random.Random(4).shuffle(nodes)
    chain, star, cycle, (isolated, *_) = (
        nodes[:300],
        nodes[300:480],
        nodes[480:490],
        nodes[490:],
    )
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        *pairwise(cycle + cycle),
        (isolated, isolated),
        (isolated, None),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    ]
    assert collect_sorted_rows(
        find_connected_components(create_df(spark, "a string, b string", edges))
    ) == sort_rows(expected)


@pytest.mark.parametrize(("min_baskets", "tile_size"), [(4, 3), (6, 64)])
def test_frequent_itemsets_are_exact_across_basket_and_tile_sizes(
    spark, min_baskets, tile_size
):
    rng = random.Random(5)
    baskets = [
        sorted(rng.sample(range(14), size))
        for size in [14, 10, 9, 8, 7, 6, 5, *[1, 2, 3] * 15]
    ]
    support_counts = Counter(
        items
        for basket in baskets
        for size in range(2, 15)
        for items in combinations(basket, size)
    )
    rows = [(n, item) for n, basket in enumerate(baskets) for item in basket]
    basket_items = create_df(
        spark,
        "basket int, item int",
        [*rows, *rows[:20], (None, 1), (None, 2), (0, None)],
    )

    levels = Baskets.of(basket_items, min_baskets, tile_size).frequent_sets()
    actual = [
        (tuple(items), count) for level in levels for items, count in level.collect()
    ]
    assert sorted(actual) == sorted(
        entry for entry in support_counts.items() if entry[1] >= min_baskets
    )


def test_basket_with_all_products_does_not_cause_pair_explosion(spark):
    items = spark.range(60_000).select(F.col("id").alias("item"))
    all_items_basket = items.select(F.lit(-1).alias("basket"), "item")
    two_item_baskets = items.select(F.floor(F.col("item") / 2).alias("basket"), "item")
    pairs = next(
        Baskets.of(
            all_items_basket.union(two_item_baskets), min_baskets=2
        ).frequent_sets()
    )
    assert collect_sorted_rows(pairs.groupBy("baskets").count()) == [(2, 30_000)]
