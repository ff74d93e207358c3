"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
is logarithmic in path length, the number of edges never grows, and a node's neighbours are only ever aggregated
to their minimum, never collected into a list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import skew_aware_join
from tillbook.sources.scratch import checkpoint


def _min_parents(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(join_key)).agg(
        F.min("parent").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    with_grandparent = skew_aware_join(
        edges, _min_parents(edges, "parent"), ["parent"], "left"
    )
    return with_grandparent.select(
        "node", F.coalesce("smallest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and attach its other parents to that parent."""
    child = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    with_min_parent = skew_aware_join(edges, _min_parents(edges, "node"), ["node"])
    return with_min_parent.select(
        child.alias("node"), F.col("smallest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("has_parent", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("has_parent").alias("has_parent"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("has_parent") == 1) & (F.col("edges") > 1)).isEmpty()


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected edge list with its ``component``, the smallest node reachable from it.

    The smallest node of each component is omitted from the result.
    """
    edges = pairs.select(
        F.greatest(*pairs.columns).alias("node"),
        F.least(*pairs.columns).alias("parent"),
    )
    edges = checkpoint(edges.filter(F.col("node") != F.col("parent")).distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "component")
