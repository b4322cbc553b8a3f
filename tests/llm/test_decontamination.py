import random
import re
from itertools import groupby

import numpy as np
import pytest

from tests.builders import create_df
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_corpus_from_texts,
    generate_text,
)
from tillhouse.llm import winnowing
from tillhouse.llm.decontamination import find_contamination

RESULT_COLUMNS = ("doc_id", "n_words", "spans", "n_hit", "item_ids", "contaminated")


def create_benchmark_df(spark, items):
    return create_df(spark, "item_id long, text string", items)


def brute_force_contamination(docs, items, window_size: int) -> list[tuple]:
    def tokenize(text: str | None) -> tuple[bytes, ...]:
        return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))

    item_ids_by_window = {}
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(words) - window_size + 1, bool(words))):
            item_ids_by_window.setdefault(
                words[start : start + window_size], set()
            ).add(item_id)

    def build_result_row(doc_id: int | None, words: tuple[bytes, ...]) -> tuple:
        hit_positions, matched_ids = set(), set()
        for size in set(map(len, item_ids_by_window)):
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_window.get(words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids - {None}
        runs = [
            list(run)
            for _, run in groupby(
                enumerate(sorted(hit_positions)), lambda pair: pair[1] - pair[0]
            )
        ]
        return (
            doc_id,
            len(words),
            [(run[0][1], run[-1][1] + 1) for run in runs],
            len(hit_positions),
            sorted(matched_ids),
            bool(hit_positions),
        )

    return sort_rows(build_result_row(doc_id, tokenize(text)) for doc_id, text in docs)


def assert_equals_brute_force(spark, gram_words: int) -> None:
    """Compare with brute force on a four-word vocabulary, whose repeated k-grams cause tied minima and false candidates."""
    rng = random.Random(gram_words)
    texts = [
        " ".join(rng.choices(["a", "B,", "é", "7"], k=rng.randint(0, 60)))
        for _ in range(200)
    ] + ["a " * 50]
    items = [
        (n, " ".join(rng.choices(["A", "b", "é", "7"], k=4 + n))) for n in range(12)
    ] + [(50, "a " * 7)]
    result_df = find_contamination(
        create_corpus_from_texts(spark, texts).coalesce(2),
        create_benchmark_df(spark, items),
        6,
        gram_words,
    )
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == brute_force_contamination(
        enumerate(texts), items, 6
    )


@pytest.mark.parametrize("gram_words", [1, 3, 8])
def test_contamination_matches_brute_force(spark, gram_words):
    assert_equals_brute_force(spark, gram_words)


def test_matches_brute_force_without_broadcast_joins(spark, without_broadcasts):
    assert_equals_brute_force(spark, 4)


def test_hash_collisions_cause_no_false_positives(spark, monkeypatch):
    monkeypatch.setattr(winnowing, "HASH_MULTIPLIER", np.uint64(0))
    assert_equals_brute_force(spark, 4)


def test_flags_ten_word_overlap_but_not_nine(spark):
    item = "one two three four five six seven eight nine ten eleven"
    texts = [
        "Two, THREE four five six seven eight nine ten",
        "eleven",
        f"So: {item[4:].replace(' ', '-')}!",
    ]
    result_df = find_contamination(
        create_corpus_from_texts(spark, texts).coalesce(1),
        create_benchmark_df(spark, [(7, item)]),
    )
    assert collect_sorted_rows(result_df, "doc_id", "spans", "item_ids") == [
        (0, [], []),
        (1, [], []),
        (2, [(1, 11)], [7]),
    ]


def test_edge_case_rows_and_benchmark_items(spark, odd_docs):
    items = [
        (1, LONG_TEXT[-200:]),
        *[(2, generate_text(2)[:150])] * 2,
        (None, generate_text(1)),
        (3, None),
        (4, "?!"),
        (5, "İSTANBUL"),
    ]
    result_df = find_contamination(odd_docs, create_benchmark_df(spark, items))
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == brute_force_contamination(
        EDGE_CASE_ROWS, items, 10
    )


def test_empty_corpus_or_benchmark(spark, no_docs):
    assert (
        find_contamination(no_docs, create_benchmark_df(spark, [(1, "word")])).collect()
        == []
    )
    result_df = find_contamination(
        create_corpus_from_texts(spark, ["word"]), create_benchmark_df(spark, [])
    )
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == [(0, 1, [], 0, [], False)]
