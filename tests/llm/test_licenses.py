import random
import re
from re import _constants as ops
from re import _parser as parser

from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, create_corpus_from_texts
from tillhouse.llm.license_rules import SIGNATURES, Signature, pinned_phrase
from tillhouse.llm.licenses import scan_licenses


def split_words(text: str | None) -> list[str]:
    return [
        word.decode()
        for word in re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
    ]


def generate_matching_text(pattern, rng: random.Random) -> str:
    """Generate a random string that matches a parsed regex."""

    def render_node(op, value) -> str:
        if op == ops.BRANCH:
            return generate_matching_text(rng.choice(value[1]), rng)
        if op == ops.MAX_REPEAT:
            return "".join(
                generate_matching_text(value[2], rng)
                for _ in range(rng.randint(value[0], min(value[1], 3)))
            )
        if op == ops.IN:
            return render_node(*rng.choice(value))
        return {
            ops.LITERAL: chr,
            ops.RANGE: lambda bounds: chr(bounds[0]),
            ops.CATEGORY: lambda _: "x",
        }[op](value)

    return "".join(render_node(op, value) for op, value in pattern)


def brute_force_detections(text: str, rules) -> list[tuple]:
    """Apply every rule to the full text without a prefilter, and resolve overlaps by pairwise comparison."""
    normalized_text = f" {' '.join(split_words(text))} "
    matches = [
        (
            normalized_text.count(" ", 0, match.start()),
            -normalized_text.count(" ", 0, match.end()),
            -rule.priority,
            rule_index,
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized_text)
    ]
    maximal_matches = [
        a for a in matches if not any(b < a and b[1] <= a[1] for b in matches)
    ]
    top_priority_matches = [
        a
        for a in maximal_matches
        if not any(
            b[2] < a[2] and b[0] < -a[1] and a[0] < -b[1] for b in maximal_matches
        )
    ]
    retained_matches = [
        (a[0], -a[1], rules[a[3]])
        for a in matches
        if rules[a[3]].pinned or a in top_priority_matches
    ]
    return sorted(
        (start, end, rule.label, rule.priority, rule.pinned)
        for start, end, rule in retained_matches
        if rule.label
    )


def collect_detections(spark, texts, rules=SIGNATURES) -> list:
    return [
        detections
        for _, detections in collect_sorted_rows(
            scan_licenses(create_corpus_from_texts(spark, texts), rules),
            "doc_id",
            "detections",
        )
    ]


def test_detects_realistic_license_notices(spark):
    expected = {
        "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2"],
        "This work is licensed under the GNU General Public License, version 3.": [
            "gpl-3"
        ],
        "See the GNU Lesser General Public License v2.1 for details.": ["lgpl-2.1"],
        "https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa"],
        "Under the Apache License,\nVersion 2.0. © 2020, all rights reserved": [
            "all-rights-reserved",
            "apache-2",
        ],
        "Dual: the MIT license, or MPL 2.0.": ["mit", "mpl-2"],
        "This file is not licensed under the GNU GPL v3.": [],
        "Wir fahren mit dem Zug; submit licenses to the general public.": [],
    }
    result_df = scan_licenses(create_corpus_from_texts(spark, expected))
    assert [
        labels for _, labels in collect_sorted_rows(result_df, "doc_id", "labels")
    ] == list(expected.values())
    assert [
        score for _, score in collect_sorted_rows(result_df, "doc_id", "score")
    ] == [1, 0.8, 0.8, 0.95, 0.8, 0.65, 0, 0]
    assert not re.search("Join|Exchange|Python|Arrow", get_physical_plan(result_df))


def test_every_rule_requires_its_keyword_and_matches_brute_force(spark):
    rng, texts = random.Random(0), []
    for rule in SIGNATURES:
        examples = [
            generate_matching_text(parser.parse(rule.pattern), rng) for _ in range(30)
        ]
        assert all(
            rule.keyword in example.split()
            and split_words(example) == example.split(" ")
            for example in examples
        )
        texts.append(f"Before it, {examples[0]}; {examples[1]}.")
    assert len(SIGNATURES) > 250
    assert collect_detections(spark, texts) == [
        brute_force_detections(text, SIGNATURES) for text in texts
    ]


def test_overlap_resolution_matches_brute_force(spark):
    rng = random.Random(1)
    phrases = [rng.choices("abc", k=rng.randint(1, 4)) for _ in range(16)]
    rules = [
        Signature(
            None if n == 0 else f"rule {n}",
            rng.randint(1, 3),
            words[0],
            " ".join(words),
            pinned=n == 1,
        )
        for n, words in enumerate(phrases)
    ]
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 40))) for _ in range(300)]
    assert collect_detections(spark, texts, rules) == [
        brute_force_detections(text, rules) for text in texts
    ]


def test_detects_every_pinned_phrase_occurrence_in_long_text(spark):
    rules = [pinned_phrase("base", "cc by nc"), *SIGNATURES]
    trailing_detections, repeated_detections = collect_detections(
        spark, [f"{LONG_TEXT} CC BY-NC-SA", "cc by nc. " * 20_000], rules
    )
    assert [
        (detection.start, detection.label) for detection in trailing_detections
    ] == [(400_000, "base"), (400_000, "cc-by-nc-sa")]
    assert [detection.start for detection in repeated_detections] == list(
        range(0, 60_000, 3)
    )


def test_edge_case_rows_and_empty_corpus(odd_docs, no_docs):
    expected = sorted((len(split_words(text)), [], [], 0) for _, text in EDGE_CASE_ROWS)
    assert collect_sorted_rows(scan_licenses(odd_docs).drop("doc_id")) == expected
    assert scan_licenses(no_docs).collect() == []
