"""All names, addresses, numbers and credentials in these tests are synthetic."""

import math
import re
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import create_df
from tests.compare import collect_sorted_rows
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, create_corpus_from_texts
from tillhouse.llm.pii import fit_pii_model, detect_pii_spans, redact
from tillhouse.llm.pii_examples import SPANS_SCHEMA, generate_synthetic_examples
from tillhouse.llm.pii_patterns import find_rule_based_spans, passes_luhn
from tillhouse.llm.semi_crf import (
    Candidates,
    Weights,
    viterbi_decode,
    compute_marginals,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SEGMENTS = [
    (start, end)
    for start in range(5)
    for end in range(start + 1, min(start + 3, 5) + 1)
]


def reference_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, match: str) -> bool:
        digits = re.sub("[^0-9]", "", match)
        if kind == "ip":
            return all(int(octet) <= 255 for octet in match.split("."))
        digit_checks = {
            "card": 13 <= len(digits) <= 19 and passes_luhn(digits),
            "phone": 9 <= len(digits) <= 15,
        }
        return digit_checks.get(kind, True)

    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def enumerate_labellings(min_start: int = 0) -> list[list[tuple[int, int]]]:
    """Return every sequence of non-overlapping `SEGMENTS`, with one of two labels assigned to each segment."""
    candidates = [
        (i, end) for i, (start, end) in enumerate(SEGMENTS) if start >= min_start
    ]
    return [
        [],
        *(
            [(i, kind), *rest]
            for i, end in candidates
            for rest in enumerate_labellings(end)
            for kind in range(2)
        ),
    ]


def path_score(path, scores, transitions) -> float:
    transition_scores = (
        transitions[a, b]
        for (i, a), (j, b) in pairwise(path)
        if SEGMENTS[i][1] == SEGMENTS[j][0]
    )
    return sum(scores[j, kind] for j, kind in path) + sum(transition_scores)


@pytest.fixture(scope="module")
def model(odd_docs):
    return fit_pii_model(generate_synthetic_examples(odd_docs))


def redact_texts(spark, model, texts) -> list[str]:
    tagged_df = create_corpus_from_texts(spark, texts).withColumn(
        "found", detect_pii_spans("text", model)
    )
    return [
        text
        for _, text in collect_sorted_rows(
            tagged_df.select("doc_id", redact("text", "found"))
        )
    ]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@.+- (\né_",
                "1",
                "25",
                "0256",
                "b.c",
                "1.2.",
                "4111111111111111",
                "+49 30 1234",
            ]
        )
    )
)
def test_rule_based_spans_match_reference_patterns(parts):
    assert find_rule_based_spans("".join(parts)) == reference_spans("".join(parts))


def test_luhn_checksum():
    assert [
        passes_luhn(digits)
        for digits in ("79927398713", "79927398710", "4111111111111111")
    ] == [True, False, True]


@pytest.mark.parametrize("seed", range(20))
def test_marginals_and_viterbi_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(-1, 2, (len(SEGMENTS), 2))
    transitions = rng.normal(0, 2, (2, 2))
    starts, ends = np.array(SEGMENTS).T
    paths = enumerate_labellings()
    path_weights = np.array(
        [math.exp(path_score(path, scores, transitions)) for path in paths]
    )
    segment_marginals = np.zeros_like(scores)
    transition_marginals = np.zeros_like(transitions)
    for path, probability in zip(paths, path_weights / path_weights.sum()):
        for j, kind in path:
            segment_marginals[j, kind] += probability
        for (i, a), (j, b) in pairwise(path):
            transition_marginals[a, b] += probability * (
                SEGMENTS[i][1] == SEGMENTS[j][0]
            )

    actual = compute_marginals(
        Candidates(np.zeros_like(starts), starts, ends), scores, transitions
    )
    assert actual[0] == pytest.approx(segment_marginals) and actual[1] == pytest.approx(
        transition_marginals
    )
    best_path = viterbi_decode(
        Weights(scores, transitions), [(starts, ends, np.arange(len(starts))[:, None])]
    )
    assert best_path == [
        (*SEGMENTS[j], kind) for j, kind in paths[path_weights.argmax()]
    ]


def test_exact_span_precision_and_recall_on_held_out_sentences(odd_docs, model):
    held_out_df = generate_synthetic_examples(odd_docs, 9000).join(
        generate_synthetic_examples(odd_docs), "text", "left_anti"
    )
    predicted_spans = F.filter(
        detect_pii_spans("text", model), lambda span: span["kind"].isin(model.kinds)
    )
    span_counts = (
        F.sum(F.size(spans))
        for spans in (
            F.array_intersect(predicted_spans, "spans"),
            predicted_spans,
            "spans",
        )
    )
    true_positives, predicted_count, expected_count = held_out_df.agg(
        *span_counts
    ).first()
    assert true_positives / predicted_count > 0.95
    assert true_positives / expected_count > 0.95


def test_redacts_pii_in_hand_written_sentences(spark, model):
    expected = {
        "\U0001f600 é\nMail jo.doe@mail.example.com from 10.0.0.255.": "\U0001f600 é\nMail [EMAIL] from [IP].",
        "Pay with 4111 1111 1111 1111, or ring +1 (202) 555-0143.": "Pay with [CARD], or ring [PHONE].",
        "The number +4222222222222 is both.": "The number [PHONE] is both.",
        "Please ask Dr. Maren Holt about it.": "Please ask Dr. [NAME] about it.",
        "Our desk answers on (202) 555-0143 until noon.": "Our desk answers on [LOCAL_PHONE] until noon.",
        "Send it to 221 Elmwood Avenue by Friday.": "Send it to [STREET_ADDRESS] by Friday.",
        "Reach maren [at] example [dot] org today.": "Reach [SPELLED_EMAIL] today.",
        'Set token = "9f86d081884c7d659a2feaa0c55ad015" first.': 'Set token = "[SECRET]" first.',
        "The form lists SSN 987-65-4320 twice.": "The form lists SSN [NATIONAL_ID] twice.",
        "The author was born on 12 March 1974 in town.": "The author was born on [BIRTH_DATE] in town.",
    }
    assert redact_texts(spark, model, expected) == list(expected.values())


def test_does_not_redact_text_that_only_resembles_pii(spark, model):
    non_pii_texts = [
        "Licensed under the Apache License, Version 2.0.",
        "It rose by 12% to $1,250.75 on 2024-03-01 at 10:45.",
        "Neither 999.1.1.1 nor 4111 1111 1111 1112 nor +1 234 is valid.",
        "See commit 9f86d081884c7d659a2f for the token count.",
    ]
    assert redact_texts(spark, model, non_pii_texts) == non_pii_texts


def test_redacts_pii_at_end_of_long_texts(spark, model):
    prefixes = [LONG_TEXT, "a" * 500_000, "1" * 500_000 + " x", "7 " * 30_000 + "x"]
    redacted = redact_texts(
        spark, model, [f"{prefix} jo@example.org" for prefix in prefixes]
    )
    assert [text[len(prefix) :] for text, prefix in zip(redacted, prefixes)] == [
        " [EMAIL]"
    ] * len(prefixes)


def test_edge_case_rows_have_no_spans_and_are_unchanged(odd_docs, no_docs, model):
    tagged_df = odd_docs.withColumn("found", detect_pii_spans("text", model))
    is_unchanged = redact("text", "found").eqNullSafe(F.col("text"))
    assert collect_sorted_rows(tagged_df.select("found", is_unchanged)) == [
        ([], True)
    ] * len(EDGE_CASE_ROWS)
    assert no_docs.select(detect_pii_spans("text", model)).collect() == []


def test_detects_only_rule_based_spans_without_training_examples(spark):
    untrained_model = fit_pii_model(
        create_df(
            spark,
            f"text string, spans {SPANS_SCHEMA}",
            [(None, None), ("no spans", None)],
        )
    )
    assert redact_texts(spark, untrained_model, ["Dr. Holt, jo@example.org"]) == [
        "Dr. Holt, [EMAIL]"
    ]
