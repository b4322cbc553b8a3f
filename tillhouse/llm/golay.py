"""Bucket keys that guarantee a shared bucket for 64-bit fingerprints within Hamming distance 3.

The binary Golay code is perfect: every 23-bit word is within distance 3 of exactly one of 4,096 codewords, its
nearest codeword (flagged by the `home` column). Flipping one more bit leaves the word within distance 4 of that
codeword, and any word has at most six codewords within distance 4. Their indices are the word's fuzzy keys: if two
words differ in at most one bit, the fuzzy keys of each include the other's nearest codeword.

A fingerprint is split into the 23-bit segments A and B and the 9-bit tails C and D. For any distribution of up to
three differing bits, one row of this table applies:

    in A   in B   key
    0      0-1    exact A, fuzzy B
    1      0      exact B, fuzzy A
    1      1      fuzzy A and B, and whichever tail matches
    1      2      fuzzy A, and both tails
    2      1      fuzzy B, and both tails
    0      2-3    exact A, and whichever tail matches
    2-3    0      exact B, and whichever tail matches

Each key fixes at least 30 bits, so unrelated fingerprints rarely collide, even among billions.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.expressions import nested_literal, let

MAX_DISTANCE = 3

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0xC75
_WORD_BITS = 23
_INDEX_BITS = 12
_CHECK_BITS = 11
_TAIL_BITS = 9


def bucket_keys(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint into about 46 rows of `fingerprint`, `key` and `home`.

    Two fingerprints within `MAX_DISTANCE` share a key flagged `home` for at least one of them. The lookup is
    symmetric, so only the one with the smaller `home` key needs to probe, and keys below the `home` key are omitted.
    """
    fingerprint = F.col("fingerprint")
    a = _extract_bits(fingerprint, 0, _WORD_BITS)
    b = _extract_bits(fingerprint, _WORD_BITS, _WORD_BITS)
    tails = [
        _extract_bits(fingerprint, 2 * _WORD_BITS + shift, _TAIL_BITS)
        for shift in (0, _TAIL_BITS)
    ]
    index_pairs = F.transform(
        "near_a",
        lambda x: F.transform("near_b", lambda y: F.shiftleft(x, _INDEX_BITS) + y),
    )
    decoded = fingerprints.select(
        fingerprint,
        nearby_codewords(a).alias("near_a"),
        nearby_codewords(b).alias("near_b"),
    ).select(
        fingerprint,
        _drop_indices_below_home(F.col("near_a")).alias("fuzzy_a"),
        _drop_indices_below_home(F.col("near_b")).alias("fuzzy_b"),
        _drop_indices_below_home(F.flatten(index_pairs)).alias("fuzzy_both"),
    )
    no_fuzzy_bits = F.array(F.lit(0).cast("long"))
    tables = [
        (a, F.col("fuzzy_b")),
        (b, F.col("fuzzy_a")),
        *((tail, F.col("fuzzy_both")) for tail in tails),
        *(
            (_extract_bits(fingerprint, 2 * _WORD_BITS, 2 * _TAIL_BITS), F.col(name))
            for name in ("fuzzy_a", "fuzzy_b")
        ),
        *(
            (F.shiftleft(segment, _TAIL_BITS) + tail, no_fuzzy_bits)
            for segment in (a, b)
            for tail in tails
        ),
    ]
    keys = (
        _build_keys(exact * len(tables) + table_id, fuzzy)
        for table_id, (exact, fuzzy) in enumerate(tables)
    )
    return decoded.select(fingerprint, F.inline(F.concat(*keys)))


def nearby_codewords(word: Column) -> Column:
    """Return the indices of the codewords within Hamming distance 4 of a 23-bit word, nearest first."""
    check_bits, corrections = _build_decoding_tables()
    index = F.shiftright(word, _CHECK_BITS)
    syndrome = nested_literal(check_bits, "array<int>")[index.cast("int")].bitwiseXOR(
        _extract_bits(word, 0, _CHECK_BITS).cast("int")
    )
    return F.transform(
        nested_literal(corrections, "array<array<bigint>>")[syndrome],
        lambda mask: index.bitwiseXOR(mask),
    )


@cache
def _build_decoding_tables() -> tuple[list[int], list[list[int]]]:
    """Return each codeword's check bits and, per syndrome, the index bits of its error patterns of weight up to 4."""
    corrections: list[list[int]] = [[] for _ in range(2**_CHECK_BITS)]
    for weight in range(5):
        for positions in combinations(range(_WORD_BITS), weight):
            error = sum(1 << position for position in positions)
            corrections[_remainder(error)].append(error >> _CHECK_BITS)
    return [
        _remainder(index << _CHECK_BITS) for index in range(2**_INDEX_BITS)
    ], corrections


def _remainder(word: int) -> int:
    while word >> _CHECK_BITS:
        word ^= _GENERATOR_POLYNOMIAL << (
            word.bit_length() - _GENERATOR_POLYNOMIAL.bit_length()
        )
    return word


def _extract_bits(value: Column, offset: int, count: int) -> Column:
    return F.shiftrightunsigned(value, offset).bitwiseAND(2**count - 1)


def _drop_indices_below_home(indices: Column) -> Column:
    return let(
        indices,
        lambda candidates: F.filter(candidates, lambda index: index >= candidates[0]),
    )


def _build_keys(exact: Column, fuzzy: Column) -> Column:
    high_bits = F.shiftleft(exact, 2 * _INDEX_BITS)
    return F.transform(
        fuzzy,
        lambda low_bits, i: F.struct(
            (high_bits + low_bits).alias("key"), (i == 0).alias("home")
        ),
    )
