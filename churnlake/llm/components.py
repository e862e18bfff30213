"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.llm.tables import broadcast_if_small, stored


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``id`` in a two-column edge list to its ``component``, the smallest reachable id.

    No step increases the edge count or collects adjacency lists, so high-degree nodes are safe. Each
    iteration is materialized, and a chain of ``n`` nodes converges in about ``log n`` iterations.
    """
    oriented = pairs.select(
        F.greatest(*pairs.columns).alias("high"), F.least(*pairs.columns).alias("low")
    )
    edges = stored(oriented.filter(F.col("high") > F.col("low")))
    while not _has_converged(edges):
        edges = stored(_small_star(_large_star(edges)).distinct())
    return edges.toDF("id", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum neighbour, if it has a smaller one."""
    parents = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    return edges.join(parents, "low", "left").select(
        "high", F.coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    node = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return edges.join(_get_min_neighbours(edges), "high").select(
        node.alias("high"), F.col("smallest").alias("low")
    )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return broadcast_if_small(edges.groupBy("high").agg(F.min("low").alias("smallest")))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("degree") > 1)).isEmpty()
