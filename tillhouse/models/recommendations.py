"""Next-purchase product recommendations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.days import DateLike, parse_date
from tillhouse.functions.keys import or_unknown
from tillhouse.functions.text import normalize_text
from tillhouse.operators.copies import MAX_HOT_KEYS, deduplicate_and_join, measure_keys
from tillhouse.operators.joins import broadcast_if_small, lookup_join
from tillhouse.operators.ordered import with_exclusive_running_totals
from tillhouse.operators.sizing import spread
from tillhouse.sources import Location, Sources
from tillhouse.storage import materialize

# Number of purchases at which a customer's category affinity has the same weight as the global prior.
TASTE_PRIOR = 10

_PLACES_PER_BLOCK = 1000


def recommend_products(
    spark: SparkSession,
    source: Location,
    first_day: DateLike = date(2025, 4, 1),
    places: int = 10,
) -> DataFrame:
    """Return each buyer's top catalog products, excluding those they bought before `first_day`.

    A product's `score` is the probability that it is the customer's next purchase: the customer's share of
    purchases in its category, smoothed towards the global share, times its share of that category's buyers.
    The ranking within a category is therefore the same for all customers, and a customer who bought n of its
    products only needs the top n + `places` as candidates. This pruning is exact, and linear in the number of
    purchases.
    """
    sources = Sources(spark, source)
    catalog = sources.products("category").withColumn(
        "category", or_unknown(normalize_text("category"))
    )
    purchases = materialize(
        lookup_join(
            _get_purchases_before(sources, parse_date(first_day)),
            catalog,
            "product_id",
            "inner",
        )
    )

    affinities = materialize(_compute_category_affinity(purchases))
    candidate_limit = F.col("owned") + places
    candidate_count = affinities.agg(F.sum(candidate_limit)).first()[0] or 0
    affinity_weight = F.when(
        F.isnotnull("shelf"), F.col("owned") / F.col("shelf_buyers")
    ).otherwise(0.0)
    prior_weight = TASTE_PRIOR / purchases.agg(F.count("*")).scalar()
    score = (
        F.col("buyers")
        * (affinity_weight + prior_weight)
        / (F.col("all_owned") + TASTE_PRIOR)
    )
    key_cols = ["customer_id", "product_id"]
    candidates = _generate_candidates(
        affinities,
        candidate_limit,
        _rank_products_by_popularity(catalog, purchases),
        candidate_count,
    )

    # Union purchases in with a null score, so the same aggregation also excludes already purchased products.
    combined_df = candidates.select(*key_cols, score.alias("score")).unionByName(
        purchases.select(*key_cols), allowMissingColumns=True
    )
    # Each customer's rows go to one task, which emits only the top ones. Hot customers are salted by product.
    purchase_count, hot_customers = measure_keys("customer_id", purchases)
    is_hot = (
        F.col("customer_id").isin(hot_customers)
        if len(hot_customers) <= MAX_HOT_KEYS
        else F.lit(True)
    )
    combined_df = combined_df.withColumn(
        "part", F.when(is_hot, F.hash("product_id")).otherwise(0)
    )
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_id"
    )
    return (
        spread(combined_df, candidate_count + purchase_count, "customer_id", "part")
        .groupBy(*key_cols, "part")
        .agg(
            F.max("score").alias("score"),
            F.bool_and(F.isnotnull("score")).alias("is_new"),
        )
        .filter("is_new")
        .select(
            "customer_id",
            F.row_number().over(rank_window).alias("place"),
            "product_id",
            "score",
        )
        .filter(F.col("place") <= places)
    )


def _get_purchases_before(sources: Sources, day: date) -> DataFrame:
    orders = sources.table("retail_orders", "order_id", "order_date", "customer_id")
    orders = orders.filter((F.col("order_date") < day) & F.isnotnull("customer_id"))
    line_items = deduplicate_and_join(
        sources.table("order_items", "order_id", "product_id"), orders, "order_id"
    )
    return line_items.select("customer_id", "product_id").distinct()


def _category_scopes() -> Column:
    """Explode each product into two scopes (`shelf`): its category, and null for the whole catalog."""
    return F.explode(F.array("category", F.lit(None))).alias("shelf")


def _rank_products_by_popularity(catalog: DataFrame, purchases: DataFrame) -> DataFrame:
    """Rank the products in each scope by descending number of `buyers`, as a zero-based `position`."""
    popularity = materialize(
        catalog.join(
            purchases.groupBy("product_id").agg(F.count("*").alias("buyers")),
            "product_id",
            "left",
        )
        .fillna({"buyers": 0})
        .select("product_id", "buyers", _category_scopes())
    )
    ranked = with_exclusive_running_totals(
        popularity, ["shelf"], [F.desc("buyers"), "product_id"], position=F.lit(1)
    )
    return materialize(
        lookup_join(
            ranked,
            popularity.groupBy("shelf").agg(F.sum("buyers").alias("shelf_buyers")),
            "shelf",
        )
    )


def _compute_category_affinity(purchases: DataFrame) -> DataFrame:
    """Count the products each customer bought per scope (`owned`) and in total (`all_owned`)."""
    return (
        purchases.select("customer_id", _category_scopes())
        .groupBy("customer_id", "shelf")
        .agg(F.count("*").alias("owned"))
        .withColumn("all_owned", F.max("owned").over(Window.partitionBy("customer_id")))
    )


def _generate_candidates(
    affinities: DataFrame, candidate_limit: Column, rankings: DataFrame, count: int
) -> DataFrame:
    """Join each affinity row to the top `candidate_limit` products in its scope, producing up to `count` rows.

    The top positions are hot join keys, so the first block is broadcast. Later positions are partitioned by block.
    """
    join_keys = ["shelf", "position"]
    block_size = F.lit(_PLACES_PER_BLOCK)
    head_blocks = affinities.withColumn("block", F.lit(0).cast("bigint"))
    tail_blocks = affinities.filter(candidate_limit > block_size).withColumn(
        "block", F.explode(F.sequence(block_size, candidate_limit - 1, block_size))
    )
    head_products = broadcast_if_small(rankings.filter(F.col("position") < block_size))
    tail_products = rankings.filter(F.col("position") >= block_size)
    return lookup_join(
        _explode_positions(head_blocks, candidate_limit, count),
        head_products,
        join_keys,
        "inner",
    ).unionByName(
        lookup_join(
            _explode_positions(tail_blocks, candidate_limit, count),
            tail_products,
            join_keys,
            "inner",
        )
    )


def _explode_positions(
    blocks: DataFrame, candidate_limit: Column, count: int
) -> DataFrame:
    """Explode each `block` into one row per `position` below `candidate_limit`, partitioned for `count` rows."""
    last_position = F.least(F.col("block") + _PLACES_PER_BLOCK, candidate_limit) - 1
    blocks = spread(blocks, count, "customer_id", "shelf", "block")
    return blocks.withColumn("position", F.explode(F.sequence("block", last_position)))
