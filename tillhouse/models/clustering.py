"""K-means clustering for large, low-dimensional datasets."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.models.training import repartition_for_training
from tillhouse.storage import materialize

SEEDS = (1, 2, 3)


def with_cluster(
    df: DataFrame, name: str, features: Sequence[Column], num_clusters: int
) -> DataFrame:
    """Cluster rows on `features`, each scaled to unit variance, and add the cluster ID as column `name`.

    K-means runs on all distinct points, weighted by row count. IDs are ordered by the centroid's first feature.
    """
    stddevs = df.agg(
        *(F.round(F.stddev_pop(feature), 6) for feature in features)
    ).first()
    if not any(stddevs):
        return df.withColumn(name, F.lit(0))

    scaled_features = F.array(
        *(
            feature / stddev if stddev else F.lit(0.0)
            for feature, stddev in zip(features, stddevs)
        )
    )
    points_df = materialize(
        df.groupBy(scaled_features.alias("point")).agg(F.count("*").alias("weight"))
    )
    model = _fit_best_kmeans(
        repartition_for_training(points_df, "point").withColumn(
            "features", array_to_vector("point")
        ),
        num_clusters,
    )

    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    centroid_order = sorted(range(len(centroids)), key=centroids.__getitem__)
    cluster_id = (
        F.array_position(F.lit(centroid_order), F.col("prediction")).cast("int") - 1
    )
    predictions_df = model.transform(
        df.withColumn("features", array_to_vector(scaled_features))
    )
    return predictions_df.select(*df.columns, cluster_id.alias(name))


def _fit_best_kmeans(points_df: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit one model per seed and return the one with the lowest training cost, ignoring floating-point noise.

    Spark's k-means fails unless it starts with exactly k centroids, which only random initialization guarantees.
    """
    estimator = KMeans(
        k=min(num_clusters, points_df.count()),
        initMode="random",
        weightCol="weight",
        tol=1e-2,
    )
    fit_jobs = [
        partial(estimator.fit, points_df, {estimator.seed: seed}) for seed in SEEDS
    ]
    return min(
        run_concurrently(points_df.sparkSession, *fit_jobs),
        key=lambda model: float(f"{model.summary.trainingCost:.6g}"),
    )
