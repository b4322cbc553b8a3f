"""Pipeline from raw documents to packed training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes the previous stage's output and the corpus directory, from which it reads any auxiliary tables. All
stages but the last only filter rows and preserve the input schema. Every stage treats null text as an empty string,
processes text of any length without truncation, and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import queries
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.rows import filter_retained_rows
from tillhouse.llm.simhash import find_near_duplicates
from tillhouse.storage import materialize_only


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the `labels` table in `sf_dir`.

    Identical texts get the same prediction regardless of ID. If no document is labeled, all are retained.
    """
    score = queries.fit_and_score_quality(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    return docs.filter(score >= queries.QUALITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Keep the longest text, breaking ties by smallest ID (nulls last)."""
    return filter_retained_rows(docs, queries.find_duplicates_ignoring_whitespace(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID (nulls last) in each connected component of SimHash near-duplicates."""
    return filter_retained_rows(
        docs,
        find_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a passage from the `benchmark` table in `sf_dir`. Clean rows with the same ID are kept."""
    contamination_df = find_contamination(
        docs, queries.read_table(spark, sf_dir, "benchmark"), queries.WINDOW_WORDS
    )
    return filter_retained_rows(
        docs, contamination_df.withColumn("kept", ~F.col("contaminated"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a training sequence."""
    return queries.build_packing_manifest(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the `documents` table in `sf_dir`.

    Each stage's output is materialized to shared storage and deleted once the next stage's output is written.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return queries.read_table(spark, sf_dir, "documents")
        _, stage = STAGES[num_stages - 1]
        return materialize_only(
            lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))
