"""A quality classifier: an additive model over document-level text features, trained on labelled documents."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.additive_model import AdditiveModel
from tillhouse.llm.rows import sample_uniformly
from tillhouse.llm.text_features import FEATURES, extract_text_features
from tillhouse.llm.words import map_texts
from tillhouse.operators.joins import lookup_join
from tillhouse.storage import materialized


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> AdditiveModel:
    """Train a model to predict `labels` (`doc_id`, and `quality` as 0 or 1) from text alone.

    The model is fitted on at most `max_examples` labelled documents, sampled by id hash. Features are computed on
    the executors, so only a small feature vector per example is collected to the driver.

    Labels that are null, not 0 or 1, or for a null or unmatched id are ignored. Multiple labels for an id are
    averaged, and only one text is used per id. If there are no valid labels, every text scores 0.5.
    """
    valid_labels = labels.filter(
        F.isnotnull("doc_id") & F.col("quality").isin(0, 1)
    ).select("doc_id", "quality")
    matched_labels = lookup_join(
        valid_labels, docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    with materialized(
        matched_labels.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    ) as mean_labels:
        sampled_labels = F.broadcast(sample_uniformly(mean_labels, max_examples))
        labelled_docs = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
        features_df = labelled_docs.select(
            "doc_id", "label", quality_features("text").alias("features")
        )
        examples = (
            features_df.groupBy("doc_id", "label")
            .agg(F.min("features").alias("features"))
            .toArrow()
        )
    examples = examples.sort_by("doc_id")
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return AdditiveModel.fit(features, examples["label"].to_numpy())


def quality_features(text: Column | str) -> Column:
    """Return the text's feature vector, in `FEATURES` order."""

    def featurize_batch(texts: pa.Array) -> pa.Array:
        vectors = pa.FixedSizeListArray.from_arrays(
            extract_text_features(texts).ravel(), len(FEATURES)
        )
        return vectors.cast(pa.list_(pa.float64()))

    return map_texts(text, "array<double>", lambda: featurize_batch)


def quality_score(text: Column | str, model: AdditiveModel) -> Column:
    """Return the predicted probability that the full text has label 1. Scoring requires no shuffle.

    Null text is treated as empty, and identical texts get the same score.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(extract_text_features(texts)))

    return map_texts(text, "double", lambda: score_batch)
