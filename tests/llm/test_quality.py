import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.builders import create_df
from tests.compare import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus_from_texts, generate_text
from tillhouse.llm.additive_model import AdditiveModel
from tillhouse.llm.quality import fit_quality_model, quality_score
from tillhouse.llm.queries import fit_and_score_quality, quality_scores, read_table
from tillhouse.llm.text_features import FEATURES, extract_text_features


def create_labels_df(spark, rows):
    return create_df(spark, "doc_id long, quality int", rows)


def test_text_features_match_hand_computed_values():
    empty_features, features = extract_text_features(
        pa.array(["", "Go go go go\nGo go go go\n\nstop 42."])
    )
    assert not empty_features.any()
    assert dict(zip(FEATURES, features)) == pytest.approx(
        {
            **dict(
                upper_case=2 / 33,
                other_letters=18 / 33,
                digits=2 / 33,
                white_space=10 / 33,
            ),
            **dict(stops_and_commas=1 / 33, other_punctuation=0, symbols=0),
            **dict(
                words=10,
                word_length=2.3,
                short_words=0.9,
                distinct_words=0.3,
                commonest_word=0.8,
            ),
            **dict(doubled_words=0.7, distinct_trigrams=3 / 8, commonest_trigram=6 / 8),
            **dict(words_per_line=10 / 3, distinct_lines=2 / 3, finished_lines=1 / 3),
        }
    )


def test_learning_xor_requires_pairwise_interaction_term():
    features = np.random.default_rng(0).random((4000, 4))
    labels = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)).astype(float)
    main_effects_model, interaction_model = (
        AdditiveModel.fit(features[:3000], labels[:3000], pairs=pairs)
        for pairs in (0, 1)
    )

    def accuracy(model: AdditiveModel) -> float:
        return ((model.probability(features[3000:]) > 0.5) == labels[3000:]).mean()

    assert interaction_model.terms[-1].features == (1, 3)
    assert accuracy(main_effects_model) < 0.6 < 0.93 < accuracy(interaction_model)


def test_held_out_recall_per_class(spark, sample_folder):
    scored_df = quality_scores(spark, sample_folder).join(
        read_table(spark, sample_folder, "labels"), "doc_id"
    )
    recall_df = (
        scored_df.filter("held_out")
        .groupBy("quality")
        .agg(F.avg(F.expr("int(predicted = quality)")))
    )
    recall = dict(recall_df.collect())
    assert recall[1] > 0.97
    assert recall[0] > 0.8


def test_held_out_labels_do_not_leak_into_scores(spark, sample_folder):
    docs_df, labels_df = (
        read_table(spark, sample_folder, name) for name in ("documents", "labels")
    )
    flipped_labels_df = labels_df.withColumn(
        "quality", F.expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    )
    scores_differ = fit_and_score_quality(docs_df, labels_df) != fit_and_score_quality(
        docs_df.repartition(3), flipped_labels_df
    )
    assert docs_df.filter(scores_differ).count() == 0


def test_noise_after_long_clean_prefix_lowers_score(spark):
    # Synthetic low-quality text: prose with symbols inserted between words.
    texts = [
        generate_text(n).replace(" ", "### " if n % 2 else " ") for n in range(200)
    ]
    model = fit_quality_model(
        create_corpus_from_texts(spark, texts),
        create_labels_df(spark, [(n, 1 - n % 2) for n in range(200)]),
        150,
    )
    eval_df = create_corpus_from_texts(
        spark,
        [
            generate_text(500, 3000),
            generate_text(500, 3000) + generate_text(501, 60_000).replace(" ", "### "),
        ],
    )
    (_, clean_score), (_, noisy_score) = collect_sorted_rows(
        eval_df.select("doc_id", quality_score("text", model))
    )
    assert noisy_score < 0.3 < clean_score


def test_handles_edge_case_rows_and_labels(spark, odd_docs):
    labels_df = create_labels_df(
        spark,
        [
            (1, 0),
            (2, 0),
            (4, 1),
            (4, 0),
            (4, 1),
            (5, 1),
            (6, None),
            (7, 9),
            (None, 1),
            (77, 0),
        ],
    )
    scores = collect_sorted_rows(
        odd_docs.select(
            "text", quality_score("text", fit_quality_model(odd_docs, labels_df))
        )
    )
    assert len(scores) == len(EDGE_CASE_ROWS)
    assert all(0 < score < 1 for _, score in scores)
    assert len(set(scores)) == len(dict(scores))
    assert dict(scores)[None] == dict(scores)[""] < dict(scores)[generate_text(1)]


def test_handles_empty_input_and_empty_training_set(spark, no_docs):
    model = fit_quality_model(no_docs, create_labels_df(spark, [(1, 0)]))
    assert no_docs.select(quality_score("text", model)).collect() == []
    assert collect_sorted_rows(
        create_corpus_from_texts(spark, ["any text"]).select(
            quality_score("text", model)
        )
    ) == [(0.5,)]
