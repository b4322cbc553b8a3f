"""Logistic regression on low-cardinality features."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.models.training import repartition_for_training
from tillhouse.storage import materialize

NUM_HASHED_FEATURES = 1 << 12
PROBABILITY_DIGITS = 6


def round_to_multiple(value: Column, step: float) -> Column:
    """Round a numeric feature to the nearest multiple of `step`, treating null as 0."""
    return F.coalesce(F.round(value / step) * step, F.lit(0.0))


def with_predicted_probability(
    scoring_df: DataFrame,
    name: str,
    training_df: DataFrame,
    label_col: str,
    features: Mapping[str, Column],
) -> DataFrame:
    """Fit on `training_df` and add column `name` to `scoring_df` with the probability that `label_col` is 1.

    String features are categorical and numeric features are linear terms. Training rows with the same features and
    label are aggregated into one weighted row, so the data is scanned once and the optimizer iterates over distinct
    combinations. One featureless row per class keeps the model defined when `training_df` is empty or single-class.
    """
    feature_cols = {f"_{feature}": value for feature, value in features.items()}
    weighted_df = materialize(
        training_df.withColumns(feature_cols)
        .groupBy(*feature_cols, label_col)
        .agg(F.count("*").alias("_weight"))
    )
    prior_df = training_df.sparkSession.range(2, numPartitions=1).select(
        F.col("id").alias(label_col), F.lit(1).alias("_weight")
    )
    hasher = FeatureHasher(
        numFeatures=NUM_HASHED_FEATURES,
        inputCols=list(feature_cols),
        outputCol="features",
    )
    estimator = LogisticRegression(
        labelCol=label_col,
        weightCol="_weight",
        family="binomial",
        regParam=1e-3,
        tol=1e-5,
    )
    examples_df = repartition_for_training(
        weighted_df.unionByName(prior_df, allowMissingColumns=True),
        *weighted_df.columns,
    )
    model = estimator.fit(hasher.transform(examples_df))
    probability = F.round(vector_to_array("probability")[1], PROBABILITY_DIGITS)
    predictions_df = model.transform(
        hasher.transform(scoring_df.withColumns(feature_cols))
    )
    return predictions_df.select(*scoring_df.columns, probability.alias(name))
