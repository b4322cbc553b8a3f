"""DataFrame helpers shared by the operators: row ids, skew joins, filtering and sampling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.expressions import nested_literal
from tillhouse.operators.joins import fits_broadcast, lookup_join
from tillhouse.operators.ordered import with_exclusive_running_totals
from tillhouse.storage import materialize

MAX_LABELS = 1000

# A shuffle join salts keys so that each bucket holds at most about 1 / _KEY_SHARES of all rows.
_KEY_SHARES = 10_000
# Maximum Bloom filter size in 64-bit words, and the hash shifts that select a key's bits within its word.
_BLOOM_WORDS = 2**21
_BLOOM_SHIFTS = (46, 52, 58)


def materialize_with_row_id(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage with a stable, unique `row` id that distinguishes duplicate rows."""
    return materialize(df.withColumn("row", F.monotonically_increasing_id()))


def identity_columns() -> list[Column]:
    """Return the join keys `filter_retained_rows` uses to match a document, even if its id is null or duplicated."""
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def row_sort_key(*leading_cols: str) -> Column:
    """Return a unique sort key for `materialize_with_row_id` output: `leading_cols`, id (nulls last), then `row`."""
    return F.struct(*leading_cols, F.isnull("doc_id").alias("unnamed"), "doc_id", "row")


def add_group_row_number(
    materialized_df: DataFrame, group_col: str, order_by: Sequence[str], name: str
) -> DataFrame:
    """Add consecutive zero-based row numbers within each group. Large groups are split across tasks."""
    return with_exclusive_running_totals(
        materialized_df, [group_col], [*order_by, "row"], **{name: F.lit(1)}
    )


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    return (
        F.broadcast(materialized_df)
        if fits_broadcast(materialized_df)
        else materialized_df
    )


def skew_join(
    df: DataFrame, table: DataFrame, key: str, salt_by: str, how: str = "left"
) -> DataFrame:
    """Join `df`, which may be skewed on `key`, to a materialized `table`.

    `table` is broadcast if it is small enough. Otherwise each hot key is salted by the `salt_by` column, in
    proportion to its share of the rows, and the matching rows of `table` are replicated for each salt.
    """
    if fits_broadcast(table):
        return df.join(F.broadcast(table), key, how)
    rows_per_salt = df.count() // _KEY_SHARES + 1
    salt_counts = df.groupBy(key).agg(
        F.ceil(F.count("*") / rows_per_salt).alias("_salts")
    )
    # Safe to broadcast: fewer than `_KEY_SHARES` keys can need more than one salt.
    hot_keys = F.broadcast(materialize(salt_counts.filter(F.col("_salts") > 1)))
    num_salts = F.coalesce("_salts", F.lit(1))
    salted = df.join(hot_keys, key, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), num_salts)
    )
    replicated = table.join(hot_keys, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [key, "_salt"], how)
        .drop("_salt")
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into possible matches and definite non-matches against `keys_df` on `key`.

    Uses a blocked Bloom filter with each key's bits in one word, broadcast as at most `_BLOOM_WORDS` rows regardless
    of the number of keys. The false positive rate is about 1% at 8 million keys and a third at 50 million.
    """
    key_hash = F.xxhash64(*key)
    one = F.lit(1).cast("long")
    positions = (
        F.shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in _BLOOM_SHIFTS
    )
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (F.call_function("shiftleft", one, pos) for pos in positions),
    )
    word_index = F.pmod(key_hash, F.lit(_BLOOM_WORDS))
    bloom_filter = F.broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(
            F.bitwise_not(F.bit_or(mask)).alias("_unset")
        )
    )
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_unset")) == 0
    )
    return df.join(bloom_filter, might_contain, "left_semi"), df.join(
        bloom_filter, might_contain, "left_anti"
    )


def filter_retained_rows(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the rows of `docs` marked as `kept` in `verdicts`, preserving all columns.

    `verdicts` has one row per document, with the `identity_columns` and `kept`. If only some rows with the same id
    and text are kept, they are deduplicated to one. Text is shuffled only if the rejected keys are too large to
    broadcast, and then only for the possible matches from `split_by_bloom_filter`.
    """
    key = ["doc_id", "text_hash"]
    verdicts_by_key = verdicts.groupBy(*key).agg(
        F.bool_and("kept").alias("all_stay"), F.bool_or("kept").alias("one_stays")
    )
    rejected_keys = materialize(
        verdicts_by_key.filter(~F.col("all_stay")).drop("all_stay")
    )
    keyed_docs = docs.select(*identity_columns(), F.struct("*").alias("given"))
    if fits_broadcast(rejected_keys):
        candidates = keyed_docs
        retained = lookup_join(keyed_docs, F.broadcast(rejected_keys), key, "left_anti")
    else:
        candidates, unmatched = split_by_bloom_filter(keyed_docs, rejected_keys, key)
        retained = unmatched.unionByName(
            lookup_join(candidates, rejected_keys, key, "left_anti")
        )
    duplicate_keys = rejected_keys.filter("one_stays")
    if not duplicate_keys.isEmpty():
        duplicates = lookup_join(
            candidates, broadcast_if_small(duplicate_keys), key, "left_semi"
        )
        retained = retained.unionByName(duplicates.dropDuplicates(key))
    return retained.select("given.*")


def approx_label_counts(df: DataFrame, label: Column) -> dict[str, int]:
    """Estimate the distinct id count per non-null string `label`. Raise `ValueError` above `MAX_LABELS` labels."""
    counts = (
        df.filter(label.isNotNull())
        .groupBy(label)
        .agg(F.approx_count_distinct(_id_hash_fraction()))
        .take(MAX_LABELS + 1)
    )
    if len(counts) > MAX_LABELS:
        raise ValueError(f"more than {MAX_LABELS} different labels")
    return dict(sorted(counts))


def sample_by_label(
    df: DataFrame, max_ids: int, label: Column, label_counts: Mapping[str, int]
) -> DataFrame:
    """Sample the rows of at most `max_ids` ids per label, taking the smallest hashes regardless of partitioning.

    `label_counts` comes from `approx_label_counts`. Only ids and labels are read to compute the thresholds, using
    about twice `max_ids` hashes per label. The result is a plain filter on `df`.
    """
    thresholds = {
        name: min(1.0, (2 * max_ids + 50) / count)
        for name, count in label_counts.items()
    }

    def filter_by_thresholds() -> DataFrame:
        return df.filter(
            _id_hash_fraction()
            <= F.try_element_at(nested_literal(thresholds, "map<string,double>"), label)
        )

    max_sampled_hash = F.array_max(
        F.slice(F.sort_array(F.collect_set(_id_hash_fraction())), 1, max_ids)
    )
    thresholds.update(
        filter_by_thresholds().groupBy(label).agg(max_sampled_hash).collect()
    )
    return filter_by_thresholds()


def sample_uniformly(df: DataFrame, max_ids: int) -> DataFrame:
    """Sample the rows of at most `max_ids` ids by applying `sample_by_label` with a constant label."""
    constant_label = F.lit("all")
    return sample_by_label(
        df, max_ids, constant_label, approx_label_counts(df, constant_label)
    )


def _id_hash_fraction() -> Column:
    """Hash `doc_id` to a deterministic value between 0 and 1."""
    return F.xxhash64("doc_id") / float(2**64) + 0.5
