import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import create_df
from tests.compare import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus_from_texts
from tillhouse.llm.language import fit_language_model, identify_languages
from tillhouse.llm.lattice import Lattice, PieceTrie
from tillhouse.llm.queries import LANGUAGE_VOCABULARY, language_predictions, read_table
from tillhouse.llm.tokens import resolve_tokenizer_file

PIECES = [b" ", b"a", b"b", b" a", b"ab", b"aba", b"bab", b" abab"]
PROBS = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)))
WORDS = [b"abab", b"b", b"aababab"]
ENGLISH = (
    "the weather was fine and they walked through the old town with their children"
)
GERMAN = "das Wetter war schön und sie gingen mit ihren Kindern durch die alte Stadt"


def enumerate_segmentations(suffix: bytes) -> list[list[int]]:
    prefix_matches = [
        (piece_id, piece)
        for piece_id, piece in enumerate(PIECES)
        if suffix.startswith(piece)
    ]
    return (
        [
            [piece_id, *tail]
            for piece_id, piece in prefix_matches
            for tail in enumerate_segmentations(suffix[len(piece) :])
        ]
        if suffix
        else [[]]
    )


def likelihood(word: bytes) -> float:
    return sum(
        PROBS[segmentation].prod()
        for segmentation in enumerate_segmentations(b" " + word)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, ENGLISH, "en"),
        (2, GERMAN, "de"),
        (2, GERMAN, "de"),
        (None, None, "en"),
        (3, "hola", None),
    ]
    docs = create_df(spark, "doc_id long, text string, lang string", rows)
    return fit_language_model(
        docs.withColumn("word", F.lit("theirs")),
        resolve_tokenizer_file(LANGUAGE_VOCABULARY),
    )


def test_forward_pass_sums_over_all_segmentations():
    actual = Lattice(PieceTrie.of(PIECES), WORDS).log_likelihoods(np.log(PROBS))
    assert actual == pytest.approx([math.log(likelihood(word)) for word in WORDS])


def test_expected_counts_match_brute_force():
    weights, expected = np.array([2, 5, 1]), Counter()
    for word, weight in zip(WORDS, weights):
        for segmentation in enumerate_segmentations(b" " + word):
            for piece_id in segmentation:
                expected[piece_id] += (
                    weight * PROBS[segmentation].prod() / likelihood(word)
                )
    actual = Lattice(PieceTrie.of(PIECES), WORDS).expected_counts(
        np.log(PROBS), weights
    )
    assert actual == pytest.approx(
        [expected[piece_id] for piece_id in range(len(PIECES))]
    )


def test_long_word_is_scored_without_truncation():
    actual = Lattice(PieceTrie.of(PIECES), [b"b" * 5000, b"b"]).log_likelihoods(
        np.log(PROBS)
    )
    assert actual == pytest.approx(
        np.log(PROBS[0]) + np.array([5000, 1]) * np.log(PROBS[2])
    )


def test_held_out_accuracy(spark, sample_folder):
    predictions_df = language_predictions(spark, sample_folder).join(
        read_table(spark, sample_folder, "documents"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .agg(F.avg(F.expr("int(lang_pred = lang)")))
        .first()[0]
        > 0.98
    )


def test_prediction_is_case_insensitive_and_uses_full_text(spark, model):
    texts = [
        "SCHÖN UND ALT",
        "with the children",
        f"{ENGLISH} " * 2000 + f"{GERMAN} " * 9000,
        "12 + 3 = 15 \U0001f600",
    ]
    predictions = collect_sorted_rows(
        identify_languages(create_corpus_from_texts(spark, texts), model),
        "doc_id",
        "lang_pred",
    )
    assert [language for _, language in predictions] == ["de", "en", "de", "und"]


def test_edge_case_rows(odd_docs, model):
    predictions = collect_sorted_rows(
        identify_languages(odd_docs, model), "text", "lang_pred", "score"
    )
    assert len(predictions) == len(EDGE_CASE_ROWS)
    for text, language, score in predictions:
        has_letters = bool(text and text.strip())
        assert (
            (language in ("de", "en") and 0.5 <= score <= 1)
            if has_letters
            else (language, score) == ("und", 0)
        )


def test_tie_resolves_to_first_language_alphabetically(spark):
    docs = create_df(
        spark,
        "doc_id long, text string, lang string",
        [(1, "same", "fr"), (1, "same", "es")],
    )
    predictions_df = identify_languages(
        docs,
        fit_language_model(
            docs, resolve_tokenizer_file(LANGUAGE_VOCABULARY), iterations=1
        ),
    )
    assert (
        collect_sorted_rows(predictions_df, "lang_pred", "score") == [("es", 0.5)] * 2
    )


def test_empty_corpus(spark, no_docs, model):
    assert identify_languages(no_docs, model).collect() == []
    empty_model = fit_language_model(
        no_docs.withColumn("lang", F.col("text")),
        resolve_tokenizer_file(LANGUAGE_VOCABULARY),
    )
    assert collect_sorted_rows(
        identify_languages(create_corpus_from_texts(spark, [ENGLISH]), empty_model),
        "lang_pred",
        "score",
    ) == [("und", 0)]
