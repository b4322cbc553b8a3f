"""Exact frequent itemset mining with Apriori-style joins.

Candidates of size k are generated only from frequent itemsets of size k - 1 that share all but their last item,
and are partially aggregated before the shuffle. Two optimizations limit skew from very large baskets while
keeping counts exact:

- An itemset in at least n baskets occurs in at least one that is not among the n - 1 largest. Those baskets are
  therefore excluded from candidate generation. Each item has a bitmask of which of them contain it, and an
  itemset's count in them is derived from its items' masks.
- Any other basket with more than `TILE_SIZE` items is split into tiles of about that size, and each pair of tiles
  is a separate join key. No row or task ever holds an entire large basket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.storage import materialize

TILE_SIZE = 64

_MASK_BITS = 63


@dataclass(frozen=True)
class Baskets:
    """Baskets prepared for mining itemsets with a minimum support count of `min_baskets`.

    `sizes` holds the `size` of each `basket`, and `items` the support count (`baskets`) of each frequent `item`.
    """

    min_baskets: int
    sizes: DataFrame
    items: DataFrame
    _singles: DataFrame

    @classmethod
    def of(cls, df: DataFrame, min_baskets: int, tile_size: int = TILE_SIZE) -> Baskets:
        """Build baskets from (basket id, item id) rows, ignoring nulls and duplicates."""
        basket_items = materialize(df.toDF("basket", "item").dropna().distinct())
        sizes = materialize(
            basket_items.groupBy("basket").agg(F.count("*").alias("size"))
        )
        large_baskets = sizes.filter(F.col("size") > tile_size)
        largest_basket_ids = [
            row.basket
            for row in large_baskets.orderBy(F.desc("size"), "basket").take(
                min(min_baskets - 1, _MASK_BITS)
            )
        ]

        bits = [
            F.when(F.col("basket") == basket, 1 << bit)
            for bit, basket in enumerate(largest_basket_ids)
        ]
        items = materialize(
            basket_items.groupBy("item")
            .agg(
                F.count("*").alias("baskets"),
                F.bit_or(F.coalesce(*bits, F.lit(0)).cast("bigint")).alias("mask"),
            )
            .filter(F.col("baskets") >= min_baskets)
        )
        tile_counts = large_baskets.select(
            "basket", F.ceil(F.col("size") / tile_size).cast("int").alias("tiles")
        )
        frequent_basket_items = lookup_join(
            basket_items.filter(~F.col("basket").isin(largest_basket_ids)),
            items,
            "item",
            "inner",
        )
        singletons = lookup_join(frequent_basket_items, tile_counts, "basket").select(
            "basket",
            F.coalesce("tiles", F.lit(1)).alias("tiles"),
            F.slice(F.array("item"), 1, 0).alias("prefix"),
            "item",
            "mask",
        )
        return cls(min_baskets, sizes, items.drop("mask"), singletons)

    def frequent_sets(self) -> Iterator[DataFrame]:
        """Yield the frequent itemsets of size two, then three, and so on.

        Each row has the sorted `items` and their support count (`baskets`). Each size is computed lazily.
        """
        occurrences = self._singles
        while True:
            candidates = _extend_itemsets(occurrences)
            support_counts = materialize(
                candidates.groupBy("prefix", "item", "mask")
                .agg((F.count("*") + F.bit_count("mask")).alias("baskets"))
                .filter(F.col("baskets") >= self.min_baskets)
            )
            yield support_counts.select(
                F.array_append("prefix", F.col("item")).alias("items"), "baskets"
            )
            shared_prefixes = (
                support_counts.groupBy("prefix")
                .count()
                .filter(F.col("count") > 1)
                .select("prefix")
            )
            if shared_prefixes.isEmpty():
                return
            extensible_itemsets = lookup_join(
                support_counts.select("prefix", "item"),
                shared_prefixes,
                "prefix",
                "inner",
            )
            occurrences = materialize(
                lookup_join(
                    candidates, extensible_itemsets, ["prefix", "item"], "inner"
                )
            )


def _extend_itemsets(occurrences: DataFrame) -> DataFrame:
    """Generate candidates one item larger by self-joining itemsets that share a basket and prefix."""
    item_tile = F.pmod(F.hash("item"), "tiles")
    all_tiles = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    left_df = occurrences.select(
        "*", item_tile.alias("first_tile"), all_tiles.alias("second_tile")
    )
    right_df = occurrences.select(
        "basket",
        "prefix",
        all_tiles.alias("first_tile"),
        item_tile.alias("second_tile"),
        F.col("item").alias("added"),
        F.col("mask").alias("added_mask"),
    )
    return (
        left_df.join(
            right_df.hint("merge"), ["basket", "prefix", "first_tile", "second_tile"]
        )
        .filter(F.col("item") < F.col("added"))
        .select(
            "basket",
            "tiles",
            F.array_append("prefix", F.col("item")).alias("prefix"),
            F.col("added").alias("item"),
            F.col("mask").bitwiseAND(F.col("added_mask")).alias("mask"),
        )
    )
