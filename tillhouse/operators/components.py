"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The algorithm needs a
logarithmic number of iterations even for long chains, and never collects a component in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.storage import materialize


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each connected `node` to its `root`, the smallest node in its component. Roots themselves are omitted.

    `input_edges` has two columns, the endpoints of an undirected edge.
    """
    src, dst = (F.col(name) for name in input_edges.columns)
    edges = input_edges.filter(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect every edge to the smallest neighbour of its smaller endpoint."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("root").alias("smallest"))
        .withColumnRenamed("node", "root")
    )
    return (
        lookup_join(edges, min_neighbours, "root")
        .select("node", F.coalesce("smallest", "root").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node, and each of its smaller neighbours, to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    source_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        lookup_join(edges, min_neighbours, "node")
        .select(source_node.alias("node"), F.col("smallest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node points to a single root and no root has an outgoing edge."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "root")).alias("is_root", "id")
    )
    node_stats = endpoints.groupBy("id").agg(
        F.count_if(F.col("is_root") == 0).alias("roots"),
        F.max("is_root").alias("is_root"),
    )
    return node_stats.filter(F.col("roots") + F.col("is_root") > 1).isEmpty()
