"""Report queries that run each operator with its production settings over the full tables in a corpus folder.

The folder contains `documents` (doc_id, text, lang), `pages` (page_id, url), `labels` (doc_id, quality) and
`benchmark` (item_id, text) as Parquet. The reports return digests instead of texts, spans and token ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.exact_dedup import find_exact_duplicates, without_white_space
from tillhouse.llm.expressions import nested_literal, or_empty
from tillhouse.llm.language import fit_language_model, identify_languages
from tillhouse.llm.license_rules import SIGNATURES, pinned_phrase
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.packing import pack_pieces
from tillhouse.llm.pii import fit_pii_model, detect_pii_spans
from tillhouse.llm.pii_examples import generate_synthetic_examples
from tillhouse.llm.pii_patterns import RULE_BASED_KINDS
from tillhouse.llm.quality import fit_quality_model, quality_score
from tillhouse.llm.sharding import assign_shards, compute_shard_id
from tillhouse.llm.simhash import find_near_duplicates
from tillhouse.llm.tokens import (
    split_into_chunks,
    encode_token_ids,
    resolve_tokenizer_file,
)
from tillhouse.llm.url_filter import judge_urls

URL_RULES = [
    {"verdict": "allow", "host": "com", "path": "/"},
    {"verdict": "block", "host": "example.com", "path": "/en/"},
    {"verdict": "allow", "host": "www.example.com", "path": "/en/"},
    {"verdict": "block", "host": "net", "path": "/es/"},
    {"verdict": "block", "host": "net", "path": "/fr/"},
]
BASE_LICENSE_PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}
SHARDS = 8
QUALITY_THRESHOLD = 0.3
LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
WINDOW_WORDS = 10
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host, path, longest match in `URL_RULES` and verdict. Unmatched pages are allowed."""
    rules = F.inline(
        nested_literal(
            URL_RULES, "array<struct<verdict:string,host:string,path:string>>"
        )
    )
    verdicts = judge_urls(
        read_table(spark, folder, "pages"), spark.range(1).select(rules)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace. Each group retains its longest text."""
    return find_duplicates_ignoring_whitespace(
        read_table(spark, folder, "documents")
    ).drop("text_hash")


def shard_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's id-based shard and slot, and its shard after the shard count increases by one."""
    text_bytes = or_empty("text").cast("binary")
    doc_sizes = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    assignments = assign_shards(doc_sizes, SHARDS)
    return assignments.withColumn(
        "grown_shard", compute_shard_id(assignments, SHARDS + 1)
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and prediction at `QUALITY_THRESHOLD`, holding out a fifth of the labels."""
    docs = read_table(spark, folder, "documents")
    score = fit_and_score_quality(docs, read_table(spark, folder, "labels"))
    scored = docs.select(
        "doc_id", _in_fold(5, 0).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language. A third of the documents are held out from training."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", _in_fold(3, 1).alias("held_out")
    )
    model = fit_language_model(
        docs.filter(~F.col("held_out")), resolve_tokenizer_file(LANGUAGE_VOCABULARY)
    )
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with counts and a digest of the rule-based spans."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    docs = read_table(spark, folder, "documents")
    model = fit_pii_model(generate_synthetic_examples(docs))
    return docs.select("doc_id", detect_pii_spans("text", model).alias("found")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in RULE_BASED_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*RULE_BASED_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("found")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return build_packing_manifest(read_table(spark, folder, "documents"))


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarize the matching items."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, benchmark, WINDOW_WORDS).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licenses. The base columns cover `BASE_LICENSE_PHRASES` matches, which always count."""
    pinned_rules = [
        pinned_phrase(label, phrase) for label, phrase in BASE_LICENSE_PHRASES.items()
    ]
    scanned = scan_licenses(
        read_table(spark, folder, "documents"), [*pinned_rules, *SIGNATURES]
    )
    return scanned.withColumn(
        "base", F.filter("detections", lambda detection: detection["pinned"])
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").cast("long").alias("first_word"),
        F.array_max("base.start").cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(
        read_table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def fit_and_score_quality(docs: DataFrame, labels: DataFrame) -> Column:
    """Fit a quality model, excluding the held-out fifth of the labels, and score the `text` column."""
    return quality_score(
        "text", fit_quality_model(docs, labels.filter(~_in_fold(5, 0)))
    )


def find_duplicates_ignoring_whitespace(docs: DataFrame) -> DataFrame:
    return find_exact_duplicates(docs, without_white_space, prefer_longest=True)


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Tokenize, chunk and pack `docs`, replacing each chunk's token ids with a checksum."""
    token_ids = encode_token_ids(
        docs.sparkSession,
        "text",
        resolve_tokenizer_file(PACKING_TOKENIZER),
        by_word=True,
    )
    chunks = split_into_chunks(docs, token_ids, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _in_fold(num_folds: int, fold: int) -> Column:
    """Return whether `doc_id` hashes to `fold` out of `num_folds`. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
