"""Detect and redact PII with a semi-Markov conditional random field.

Email addresses, IPv4 addresses, card numbers and international phone numbers are detected by regex and validation
rules. Their spans are fixed first, and the model predicts entity boundaries and kinds in the remaining text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.expressions import let, prefix_scan
from tillhouse.llm.pii_examples import ARROW_SPANS_TYPE, SPANS_SCHEMA
from tillhouse.llm.pii_patterns import RULE_BASED_KINDS, Span, find_rule_based_spans
from tillhouse.llm.pii_segments import FEATURE_BITS, CANDIDATE_PATTERN, Segments
from tillhouse.llm.semi_crf import (
    Candidates,
    Weights,
    viterbi_decode,
    compute_marginals,
)
from tillhouse.llm.words import map_texts, offsets_of, slice_by_size
from tillhouse.storage import materialized

_SHARD_SENTENCES = 2000
_STEP_SENTENCES = 50
_LEARNING_RATE = 0.6
_EPSILON = 1e-3
_DECODE_CHARACTERS = 2**18


@dataclass(frozen=True)
class PiiModel:
    kinds: list[str]
    weights: Weights


def fit_pii_model(
    examples: DataFrame, mixing_rounds: int = 2, epochs: int = 2
) -> PiiModel:
    """Train on short `text` values annotated with `spans` (kind, start, end), e.g. from `generate_synthetic_examples`.

    Uses iterative parameter mixing (McDonald, Hall and Mann, 2010): in each of `mixing_rounds` rounds, shards of a
    few thousand examples maximize the conditional likelihood for `epochs` epochs, and Spark averages their weights.
    Null texts are ignored, null spans are treated as empty, and examples are deduplicated. If there are no
    annotated spans, only the rule-based kinds are detected.
    """
    annotated = (
        examples.filter(F.isnotnull("text"))
        .select("text", F.array_compact("spans").alias("spans"))
        .distinct()
    )
    with materialized(annotated) as train_df:
        kinds_df = train_df.select(F.explode("spans.kind").alias("kind")).filter(
            ~F.col("kind").isin(*RULE_BASED_KINDS)
        )
        kinds = sorted(row["kind"] for row in kinds_df.distinct().collect())
        num_shards = -(-train_df.count() // _SHARD_SENTENCES)
        table = np.zeros((2**FEATURE_BITS + len(kinds), len(kinds)), np.float32)
        for _ in range(mixing_rounds if kinds else 0):
            sharded = train_df.withColumn(
                "shard", F.pmod(F.xxhash64("text"), F.lit(num_shards))
            ).groupBy("shard")
            deltas = sharded.applyInArrow(
                lambda shard: _train_shard(shard, table, kinds, epochs),
                "cell long, move double",
            )
            mean_deltas = (
                deltas.groupBy("cell")
                .agg((F.sum("move") / num_shards).alias("move"))
                .toArrow()
            )
            table.ravel()[mean_deltas["cell"].to_numpy()] += mean_deltas[
                "move"
            ].to_numpy()
    return PiiModel(kinds, _as_weights(table))


def detect_pii_spans(text: Column | str, model: PiiModel) -> Column:
    """Return the PII spans in the full text as an array of `kind`, `start` and `end` (code points, end exclusive).

    Rule-based kinds come first, in `RULE_BASED_KINDS` order, then the model's kinds by name; each kind is sorted by
    start. Model spans never overlap other spans or cross lines. Null or empty text has no spans. Detection is
    deterministic and requires no shuffle.
    """
    return map_texts(text, SPANS_SCHEMA, lambda: partial(_scan, model=model))


def redact(text: Column | str, spans: Column | str) -> Column:
    """Replace each span with a `[KIND]` placeholder. Overlapping spans share one, and null text stays null."""

    def build_redacted_text(
        chars: Column, sorted_spans: Column, running_max_ends: Column
    ) -> Column:
        def render_span(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(running_max_ends, index - 1), F.lit(0))
            prefix = F.array_join(
                F.slice(chars, prev_end + 1, span["start"] - prev_end), ""
            )
            return F.when(
                span["start"] >= prev_end,
                F.concat(prefix, F.lit("["), F.upper(span["kind"]), F.lit("]")),
            )

        suffix = F.substr(text, F.coalesce(F.array_max(running_max_ends), F.lit(0)) + 1)
        return F.concat(
            F.array_join(F.transform(sorted_spans, render_span), ""), suffix
        )

    sorted_spans = F.sort_array(
        F.transform(
            spans, lambda span: F.struct(span["start"], span["end"], span["kind"])
        )
    )
    sorted_spans = sorted_spans.cast("array<struct<start:int,end:int,kind:string>>")
    # A character array has constant-time indexing, whereas a string would be rescanned from the start for each span.
    inputs = F.struct(
        F.split(text, "").alias("letters"),
        prefix_scan(sorted_spans["end"], F.greatest).alias("reached"),
    )
    redacted = let(
        inputs,
        lambda bound: build_redacted_text(
            bound["letters"], sorted_spans, bound["reached"]
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(F.concat(text))


def _as_weights(table: np.ndarray) -> Weights:
    return Weights(table[: 2**FEATURE_BITS], table[2**FEATURE_BITS :])


def _scan(texts: pa.Array, model: PiiModel) -> pa.Array:
    """Tag lines matching `CANDIDATE_PATTERN` in batches. Other lines cannot contain entities and are skipped."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.values
    first_lines = lines_by_text.offsets.to_numpy()
    line_lengths = pc.utf8_length(lines).to_numpy() + 1
    line_starts = offsets_of(line_lengths)
    candidate_lines = np.flatnonzero(
        pc.match_substring_regex(lines, CANDIDATE_PATTERN).to_numpy(
            zero_copy_only=False
        )
    )
    kind_order = {
        kind: rank for rank, kind in enumerate([*RULE_BASED_KINDS, *model.kinds])
    }
    spans_by_text: list[list[tuple[str, int, int]]] = [[] for _ in range(len(texts))]
    for batch in slice_by_size(line_lengths[candidate_lines], _DECODE_CHARACTERS):
        spans = _tag_text(
            "\n".join(lines.take(candidate_lines[batch]).to_pylist()), model
        )
        batch_starts = offsets_of(line_lengths[candidate_lines[batch]])
        span_lines = (
            np.searchsorted(batch_starts, [span.start for span in spans], "right") - 1
        )
        text_indices = (
            np.searchsorted(first_lines, candidate_lines[batch][span_lines], "right")
            - 1
        )
        offsets = (
            line_starts[candidate_lines[batch][span_lines]]
            - line_starts[first_lines[text_indices]]
            - batch_starts[span_lines]
        )
        for span, text_index, offset in zip(
            spans, text_indices.tolist(), offsets.tolist()
        ):
            spans_by_text[text_index].append(
                (span.kind, span.start + offset, span.end + offset)
            )
    return pa.array(
        [
            sorted(spans, key=lambda span: (kind_order[span[0]], span[1]))
            for spans in spans_by_text
        ],
        ARROW_SPANS_TYPE,
    )


def _tag_text(text: str, model: PiiModel) -> list[Span]:
    rule_spans = find_rule_based_spans(text)
    if not model.kinds:
        return rule_spans
    tokens = Segments(text, rule_spans)
    path = viterbi_decode(model.weights, tokens.candidates())
    starts = tokens.starts.tolist()
    ends = tokens.ends.tolist()
    return rule_spans + [
        Span(model.kinds[kind], starts[first], ends[end - 1])
        for first, end, kind in path
    ]


def _train_shard(
    shard: pa.Table, initial_weights: np.ndarray, kinds: list[str], epochs: int
) -> pa.Table:
    """Run AdaGrad on one shard, starting from `initial_weights`, and return the sparse weight deltas."""
    batches = [
        _prepare_training_batch(rows, kinds)
        for rows in batched(_shuffle_deterministically(shard), _STEP_SENTENCES)
    ]
    table = initial_weights.astype(np.float64)
    squared_grad_sums = np.full(initial_weights.shape, 0.5)
    weights = _as_weights(table)
    transition_rows = 2**FEATURE_BITS + np.arange(len(kinds))
    for candidates, features, true_segments, true_transitions in filter(
        lambda batch: len(batch[1]), batches * epochs
    ):
        segment_probs, expected_transitions = compute_marginals(
            candidates, weights.scores(features), weights.transitions
        )
        has_error = np.abs(true_segments - segment_probs).max(axis=1) > _EPSILON
        rows, inverse_indices = np.unique(
            features[has_error].ravel(), return_inverse=True
        )
        errors = (true_segments - segment_probs)[has_error].repeat(
            features.shape[1], axis=0
        )
        gradient = np.column_stack(
            [np.bincount(inverse_indices, error) for error in errors.T]
        )
        rows, gradient = np.append(rows, transition_rows), np.vstack(
            [gradient, true_transitions - expected_transitions]
        )
        squared_grad_sums[rows] += gradient**2
        table[rows] += _LEARNING_RATE * gradient / np.sqrt(squared_grad_sums[rows])
    deltas = (table - initial_weights).ravel()
    changed_indices = np.flatnonzero(np.abs(deltas) > _EPSILON)
    return pa.table({"cell": changed_indices, "move": deltas[changed_indices]})


def _shuffle_deterministically(shard: pa.Table) -> list[dict]:
    """Return the examples in a pseudorandom order that is independent of input order."""
    return (
        shard.sort_by("text")
        .take(np.random.default_rng(0).permutation(len(shard)))
        .to_pylist()
    )


def _prepare_training_batch(
    examples: tuple[dict, ...], kinds: list[str]
) -> tuple[Candidates, np.ndarray, np.ndarray, np.ndarray]:
    """Return a batch's candidate segments, their features, and the ground-truth segment and transition counts."""
    text = "\n".join(example["text"] for example in examples)
    tokens = Segments(text, find_rule_based_spans(text))
    first, end, features = (
        np.concatenate(arrays) for arrays in zip(*tokens.candidates())
    )
    true_segments = np.zeros((len(first), len(kinds)))
    true_transitions = np.zeros((len(kinds), len(kinds)))
    for example, offset in zip(
        examples, offsets_of([len(example["text"]) + 1 for example in examples])
    ):
        for span in filter(lambda span: span["kind"] in kinds, example["spans"] or []):
            span_first, span_end = tokens.tokens_of(
                Span(span["kind"], span["start"] + offset, span["end"] + offset)
            )
            true_segments[
                (first == span_first) & (end == span_end), kinds.index(span["kind"])
            ] = 1.0
    rows, row_kinds = np.nonzero(true_segments)
    prev_indices, next_indices = np.nonzero(end[rows, None] == first[rows])
    np.add.at(true_transitions, (row_kinds[prev_indices], row_kinds[next_indices]), 1.0)
    breaks = np.flatnonzero(tokens.breaks)
    line = np.searchsorted(breaks, first) - 1
    return (
        Candidates(line, first - breaks[line] - 1, end - breaks[line] - 1),
        features,
        true_segments,
        true_transitions,
    )
