"""Bloom filters built with Spark aggregations, and filter cascades for exact membership tests.

The cascade follows Larisch et al., "CRLite" (IEEE S&P 2017).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.expressions import nested_literal
from tillhouse.storage import materialize

# Maximum bitset size in 64-bit words (32 MB), regardless of the number of keys.
MAX_WORDS = 2**22

_LEVEL_ERROR_RATE = 1 / 32
_FEWEST_BITS_PER_KEY = 2


def build_bitset(rows: DataFrame, positions: list[Column], n_words: int) -> list[int]:
    """Build a bitset of `n_words` signed 64-bit words with the bits at each row's `positions` set."""
    bits = rows.select(F.explode(F.array(*positions)).alias("bit"))
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (F.col("bit") % 64).cast("int")
    )
    words = [0] * n_words
    for index, word in (
        bits.groupBy(F.shiftright("bit", 6)).agg(F.bit_or(mask)).collect()
    ):
        words[index] = word
    return words


@dataclass(frozen=True)
class BloomFilter:
    words: list[int]
    hashes: int
    seed: int

    @classmethod
    def of(
        cls, keys: DataFrame, count: int, error_rate: float, seed: int
    ) -> BloomFilter:
        """Build a filter from the `count` values in column `key`. At the `MAX_WORDS` cap, false positives increase."""
        n_words = min(
            MAX_WORDS, math.ceil(-count * math.log(error_rate) / math.log(2) ** 2 / 64)
        )
        bits_per_key = 64 * n_words / count
        if bits_per_key < _FEWEST_BITS_PER_KEY:
            raise ValueError(
                f"{count} keys do not fit a filter of {8 * MAX_WORDS} bytes"
            )
        n_hashes = round(min(bits_per_key * math.log(2), -math.log2(error_rate)))
        return cls(
            build_bitset(
                keys, _bit_positions(F.col("key"), n_words, n_hashes, seed), n_words
            ),
            n_hashes,
            seed,
        )

    def may_contain(self, key: Column) -> Column:
        words = nested_literal(self.words, "array<bigint>")
        positions = _bit_positions(key, len(self.words), self.hashes, self.seed)
        return F.forall(F.array(*positions), lambda bit: _is_bit_set(words, bit))


@dataclass(frozen=True)
class BloomCascade:
    """A filter cascade in which level 0 holds the member keys and each later level the previous one's false positives."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def of(cls, listed: DataFrame, universe: DataFrame) -> BloomCascade:
        """Build a cascade that is exact for every `key` in `listed` and `universe`, which may overlap or have duplicates.

        Level 0 is sized to produce no more false positives than there are keys in `listed`, so the cascade grows
        linearly with `listed` and only logarithmically with `universe`. The universe is scanned twice, and only
        the keys that match level 0 are shuffled.
        """
        members = materialize(listed.select("key").distinct())
        count = members.count()
        if not count:
            return cls(())
        (universe_size,) = universe.agg(F.approx_count_distinct("key")).first()
        error_rate = min(
            _LEVEL_ERROR_RATE, count / (math.sqrt(2) * max(universe_size, 1))
        )
        levels = [BloomFilter.of(members, count, error_rate, seed=0)]
        matches = universe.filter(levels[0].may_contain(F.col("key"))).select(
            "key", F.lit(False).alias("listed")
        )
        tagged = (
            matches.union(members.select("key", F.lit(True)))
            .groupBy("key")
            .agg(F.max("listed").alias("listed"))
        )
        false_positives = materialize(tagged.filter(~F.col("listed")).select("key"))
        while count := false_positives.count():
            levels.append(
                BloomFilter.of(
                    false_positives, count, _LEVEL_ERROR_RATE, seed=len(levels)
                )
            )
            members, false_positives = false_positives, materialize(
                members.filter(levels[-1].may_contain(F.col("key")))
            )
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Test membership. A key is in a level's set if it matches and later levels do not mark it as a false positive."""
        return reduce(
            lambda acc, level: level.may_contain(key) & ~acc,
            self.levels[::-1],
            F.lit(False),
        )


def _bit_positions(key: Column, n_words: int, n_hashes: int, seed: int) -> list[Column]:
    return [
        F.pmod(F.xxhash64(F.lit(seed), F.lit(index), key), F.lit(64 * n_words))
        for index in range(n_hashes)
    ]


def _is_bit_set(words: Column, bit: Column) -> Column:
    return (
        F.bit_get(words[F.shiftright(bit, 6).cast("int")], (bit % 64).cast("int")) == 1
    )
