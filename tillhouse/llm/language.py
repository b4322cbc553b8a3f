"""Language identification with unigram models over a fixed subword vocabulary, summed over all segmentations."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.expressions import nested_literal, or_empty
from tillhouse.llm.lattice import Lattice, PieceTrie, read_pieces
from tillhouse.llm.rows import approx_label_counts, sample_by_label
from tillhouse.llm.words import (
    ASCII_LOWER,
    ChunkTransform,
    WordCache,
    EncodedWords,
    array_from_buffers,
    array_to_buffers,
    map_texts,
    slice_by_size,
)
from tillhouse.storage import materialized

UNDETERMINED = "und"

_SMOOTHING = 0.05
_LATTICE_BYTES = 2**18


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. `log_probs` has shape (vocabulary size, languages), regardless of corpus size."""

    languages: list[str]
    log_priors: np.ndarray
    log_probs: np.ndarray
    trie: PieceTrie


def fit_language_model(
    docs: DataFrame,
    rank_file: Path | str,
    docs_per_language: int = 1000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit each language's subword probabilities from `text` and `lang` using expectation maximisation (EM).

    `rank_file` is a vocabulary in tiktoken format; its ranks are ignored. Training uses the full texts of at most
    `docs_per_language` ids per language, sampled by hash. Spark computes word counts once, and each iteration is
    one pass over the distinct words. Rows without a language are ignored, and null texts contribute no words.
    """
    pieces = read_pieces(rank_file)
    trie = PieceTrie.of(pieces)
    doc_counts = approx_label_counts(docs, F.col("lang"))
    sample = sample_by_label(docs, docs_per_language, F.col("lang"), doc_counts)
    words = sample.select(
        (
            F.array_position(
                nested_literal(list(doc_counts), "array<string>"), F.col("lang")
            )
            - 1
        ).alias("language"),
        F.explode(F.split(F.make_valid_utf8("text"), r"\s+")).alias("word"),
    )
    counts_df = words.filter(F.col("word") != "").groupBy("language", "word").count()
    log_probs = np.full((len(pieces), len(doc_counts)), -np.log(len(pieces)))
    with materialized(counts_df) as word_counts:
        for _ in range(iterations):
            counts = _compute_expected_counts(word_counts, trie, log_probs) + _SMOOTHING
            log_probs = np.log(counts / counts.sum(axis=0))
    return LanguageModel(
        list(doc_counts),
        np.log(list(doc_counts.values())),
        log_probs.astype(np.float32),
        trie,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language of each full text, and its posterior probability `score`.

    Scoring is case-insensitive and needs no shuffle. A text that is null or has no letters gets `und` with score 0,
    as does every text if the model has no languages. Ties are broken alphabetically. Duplicate rows are scored
    separately, and existing `lang_pred` and `score` columns are overwritten.
    """
    undetermined = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
    )

    def score_words(words: list[bytes]) -> pa.Array:
        scores = _build_lattice(model.trie, words).log_likelihoods(model.log_probs)
        return array_from_buffers(
            scores.tobytes(), np.arange(len(scores) + 1) * scores[0].nbytes, pa.binary()
        )

    def init_worker() -> ChunkTransform:
        cache = WordCache(score_words)
        return lambda texts: _predict_languages(
            EncodedWords.split(texts, ASCII_LOWER), cache, model
        )

    prediction = (
        map_texts("text", "struct<lang_pred:string,score:double>", init_worker)
        if model.languages
        else undetermined
    )
    result = F.when(or_empty("text").rlike(r"\p{L}"), prediction).otherwise(
        undetermined
    )
    return docs.withColumns(
        {"lang_pred": result["lang_pred"], "score": result["score"]}
    )


def _compute_expected_counts(
    word_counts: DataFrame, trie: PieceTrie, log_probs: np.ndarray
) -> np.ndarray:
    """Run the E-step: compute expected piece counts per partition, then sum them in Spark."""
    log_probs_by_language = np.ascontiguousarray(log_probs.T)

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros_like(log_probs_by_language)
        for batch in batches:
            for language in pc.unique(batch["language"]).to_pylist():
                rows = batch.filter(pc.equal(batch["language"], language))
                for chunk in slice_by_size(
                    pc.binary_length(rows["word"]).to_numpy(), _LATTICE_BYTES
                ):
                    lattice = _build_lattice(
                        trie, rows["word"][chunk].cast(pa.binary()).to_pylist()
                    )
                    totals[language] += lattice.expected_counts(
                        log_probs_by_language[language], rows["count"][chunk].to_numpy()
                    )
        nonzero_indices = np.nonzero(totals)
        yield pa.record_batch(
            [*nonzero_indices, totals[nonzero_indices]],
            names=["language", "piece", "expected"],
        )

    partial_counts = word_counts.mapInArrow(
        count_pieces, "language long, piece long, expected double"
    )
    summed = (
        partial_counts.groupBy("piece", "language")
        .agg(F.sum("expected").alias("expected"))
        .toArrow()
    )
    counts = np.zeros_like(log_probs)
    counts[summed["piece"].to_numpy(), summed["language"].to_numpy()] = summed[
        "expected"
    ].to_numpy()
    return counts


def _build_lattice(trie: PieceTrie, words: list[bytes]) -> Lattice:
    return Lattice(trie, b" ".join(words).decode().lower().encode().split(b" "))


def _predict_languages(
    words: EncodedWords, cache: WordCache, model: LanguageModel
) -> pa.Array:
    languages = pa.array(model.languages)
    word_scores = np.frombuffer(array_to_buffers(cache(words))[0], np.float32).reshape(
        -1, len(languages)
    )
    doc_indices = words.owners()
    n_docs = len(words.counts)
    doc_scores = (
        np.column_stack(
            [
                np.bincount(doc_indices, column[words.codes], n_docs)
                for column in word_scores.T
            ]
        )
        + model.log_priors
    )
    posterior = 1 / np.exp(doc_scores - doc_scores.max(axis=1, keepdims=True)).sum(
        axis=1
    )
    return pa.StructArray.from_arrays(
        [languages.take(doc_scores.argmax(axis=1)), posterior], ["lang_pred", "score"]
    )
