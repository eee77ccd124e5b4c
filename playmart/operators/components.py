"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows with
the logarithm of the longest path, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from playmart.operators.joins import lookup
from playmart.workspace import materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return (node, component, size) for the distinct ``nodes``, labelling each component with its smallest node.

    ``nodes`` has one column, and ``edges`` has two of the same type.
    """
    labels = component_labels(edges)
    sizes = labels.groupBy("component").agg((count("*") + 1).alias("size"))
    labelled = (
        nodes.toDF("node")
        .join(labels, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    return lookup(labelled, sizes, ["component"], "left").selectExpr(
        "node", "component", "coalesce(size, 1) AS size"
    )


def component_labels(raw_edges: DataFrame) -> DataFrame:
    """Return (node, component) for each node with an edge, excluding the smallest node of each component."""
    edges = (
        raw_edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    edges = materialize(edges.distinct(), "edges")
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges.toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
    return lookup(edges, min_neighbours, ["low"], "left").selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    return (
        lookup(edges, min_neighbours, ["high"])
        .selectExpr("IF(low = least, high, low) AS high", "least AS low")
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star, i.e. a node with a smaller neighbour has no other neighbour."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(expr("any(is_high) AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .isEmpty()
    )
