"""Market basket analysis. A basket is the set of products in one order, with no size limit."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.itemsets import Baskets
from tillhouse.operators.joins import lookup_join
from tillhouse.sources import Location, Sources
from tillhouse.storage import materialize_only


def basket_product_pairs(
    spark: SparkSession, source: Location, min_baskets: int = 5
) -> DataFrame:
    """Return product pairs found in at least `min_baskets` baskets, with confidence in both directions and lift."""
    baskets = _load_baskets(spark, source, min_baskets)
    pairs = next(baskets.frequent_sets()).select(
        F.col("items")[0].alias("product_a"),
        F.col("items")[1].alias("product_b"),
        F.col("baskets").alias("together"),
    )
    for side in "ab":
        pairs = lookup_join(
            pairs,
            baskets.items.toDF(f"product_{side}", f"baskets_{side}"),
            f"product_{side}",
        )
    # Cast to double because multiplying two counts can overflow a bigint.
    total_baskets = baskets.sizes.agg(F.count("*").cast("double")).scalar()
    return pairs.withColumns(
        {
            "confidence_ab": F.col("together") / F.col("baskets_a"),
            "confidence_ba": F.col("together") / F.col("baskets_b"),
            "lift": F.col("together")
            * total_baskets
            / (F.col("baskets_a").cast("double") * F.col("baskets_b")),
        }
    )


def frequent_product_sets(
    spark: SparkSession, source: Location, min_baskets: int = 25
) -> DataFrame:
    """Return all frequent itemsets of two or more products that appear in at least `min_baskets` baskets."""
    itemsets = materialize_only(
        lambda: reduce(
            DataFrame.unionByName,
            _load_baskets(spark, source, min_baskets).frequent_sets(),
        )
    )
    return itemsets.select(
        F.col("items").alias("product_ids"),
        F.size("items").alias("set_size"),
        "baskets",
    )


def _load_baskets(spark: SparkSession, source: Location, min_baskets: int) -> Baskets:
    return Baskets.of(
        Sources(spark, source).table("order_items", "order_id", "product_id"),
        min_baskets,
    )
