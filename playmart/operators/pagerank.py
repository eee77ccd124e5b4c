"""Weighted PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from playmart.operators.joins import lookup
from playmart.operators.numbering import number_rows
from playmart.workspace import materialize

_DANGLING_POOL_ID = -1
_ITERATIONS_PER_PLAN = 5


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return (node, score) for distinct ``nodes`` and ``edges`` of (source, target, weight). Scores sum to 1.

    A dangling node distributes its score evenly over all nodes. Instead of summing those scores in a separate job on
    every iteration, a virtual pool node receives a copy of all contributions to dangling nodes and has an edge to
    every node. An iteration is then one join and one aggregation.
    """
    edges = edges.toDF("source", "target", "weight")
    out_weights = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("outflow")
    )
    indexed_nodes = number_rows(
        nodes.toDF("node").join(out_weights, "node", "left"), "id"
    )
    num_nodes, num_dangling = indexed_nodes.selectExpr(
        "greatest(count(*), 1)", "count_if(outflow IS NULL)"
    ).first()
    transitions = materialize(
        _build_transitions(indexed_nodes, edges, num_nodes), "links"
    )

    # The pool represents all dangling nodes, so its initial score and teleport term are the sums of theirs.
    base_score = when(
        col("id") == _DANGLING_POOL_ID, num_dangling / num_nodes
    ).otherwise(1 / num_nodes)
    next_score = (
        (1 - damping) * base_score + damping * F.sum(col("score") * col("share"))
    ).alias("score")
    pool_node = nodes.sparkSession.range(
        _DANGLING_POOL_ID, _DANGLING_POOL_ID + 1, numPartitions=1
    )
    scores = indexed_nodes.select("id").union(pool_node).withColumn("score", base_score)
    for iteration in range(1, iterations + 1):
        scores = (
            lookup(transitions, scores.toDF("origin", "score"), ["origin"])
            .groupBy("id")
            .agg(next_score)
        )
        if iteration % _ITERATIONS_PER_PLAN == 0:
            scores = materialize(scores, "scores")
    return indexed_nodes.join(scores, "id").select("node", "score")


def _build_transitions(
    indexed_nodes: DataFrame, edges: DataFrame, num_nodes: int
) -> DataFrame:
    """Return (origin, id, share), where ``share`` is the transition probability from node ``origin`` to node ``id``."""
    sources = indexed_nodes.selectExpr("node AS source", "id AS origin", "outflow")
    targets = indexed_nodes.selectExpr(
        "node AS target", "id", "outflow IS NULL AS dead_end"
    )
    indexed_edges = lookup(lookup(edges, sources, ["source"]), targets, ["target"])
    pool_edges = targets.select(
        lit(_DANGLING_POOL_ID), "id", "dead_end", lit(1 / num_nodes)
    )
    return (
        indexed_edges.selectExpr(
            "origin", "id", "dead_end", "weight / outflow AS share"
        )
        .union(pool_edges)
        .selectExpr(
            "origin",
            f"explode(IF(dead_end, array(id, {_DANGLING_POOL_ID}), array(id))) AS id",
            "share",
        )
    )
