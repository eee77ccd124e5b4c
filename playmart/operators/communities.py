"""Community detection on a weighted graph by modularity optimization.

As in the Louvain method (Blondel et al., 2008), nodes move between communities, and the search then recurses on the
coarsened graph of those communities. Each level is refined as the recursion unwinds, which corrects early mistakes.
Nodes move in parallel, so an iteration is a few joins and aggregations; an iteration that lowers the modularity is
discarded and retried with fewer nodes. The search ends only when every level has converged, and is deterministic.
"""

from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, when, xxhash64

from playmart.operators.joins import lookup
from playmart.workspace import materialize


def find_communities(edges: DataFrame, tolerance: float = 0.002) -> DataFrame:
    """Return (node, community, degree) for each node in the undirected ``edges`` of (source, target, weight).

    Each community is labelled with a node id. A self-loop only declares its node; its weight is ignored. A level has
    converged once the modularity gains of its nodes' best moves sum to at most ``tolerance``.
    """
    # Add a zero-weight self-loop to every node so that its current community is always a candidate.
    adjacency = (
        edges.toDF("a", "b", "weight")
        .withColumn("weight", expr("double(IF(a = b, 0, weight))"))
        .selectExpr(
            "stack(4, a, b, weight, b, a, weight, a, a, 0D, b, b, 0D) AS (node, other, weight)"
        )
    )
    adjacency = materialize(_sum_weights(adjacency, "node", "other"), "links")
    total_weight = adjacency.agg(F.sum("weight")).first()[0] or 1.0
    return _search(adjacency, total_weight, tolerance) or _init_singleton_communities(
        adjacency
    )


class _CommunityState(NamedTuple):
    """A community assignment, with each node's ``best`` move and that move's modularity ``gain``.

    ``promise`` is the sum of the gains, and ``keenest`` is the node with the largest gain.
    """

    nodes: DataFrame
    modularity: float
    promise: float
    keenest: object


def _search(
    edges: DataFrame, total_weight: float, tolerance: float
) -> DataFrame | None:
    """Return (node, community, degree) for one level, or None if singleton communities are already within tolerance."""
    initial = _find_best_moves(edges, _init_singleton_communities(edges), total_weight)
    if initial.promise <= tolerance:
        return None
    # A loose tolerance is enough here, since the final refinement picks up the remaining gain.
    members = _optimize_modularity(
        edges, initial, total_weight, max(tolerance, initial.promise / 4)
    )
    coarse_edges = _aggregate_community_edges(edges, members).toDF(*edges.columns)
    coarse_members = _search(
        materialize(coarse_edges, "links"), total_weight, tolerance
    )
    if coarse_members is not None:
        merged = lookup(
            members,
            coarse_members.selectExpr("node AS community", "community AS group"),
            ["community"],
        )
        members = merged.selectExpr("node", "group AS community", "degree")
    return _optimize_modularity(
        edges, _find_best_moves(edges, members, total_weight), total_weight, tolerance
    )


def _optimize_modularity(
    edges: DataFrame, state: _CommunityState, total_weight: float, tolerance: float
) -> DataFrame:
    """Apply the best moves of an adaptive sample of nodes until the total potential gain is at most ``tolerance``."""
    fraction = 0.5
    for iteration in count():
        if state.promise <= tolerance:
            return state.nodes.select("node", "community", "degree")
        # Always move the highest-gain node. Moving it alone is sure to improve modularity, so the loop cannot stall.
        is_sampled = pmod(xxhash64("node", lit(iteration)), lit(2**30)) < int(
            fraction * 2**30
        )
        community = when(
            is_sampled | (col("node") == state.keenest), col("best")
        ).otherwise(col("community"))
        reassigned = state.nodes.select("node", community.alias("community"), "degree")
        candidate_state = _find_best_moves(edges, reassigned, total_weight)
        if candidate_state.modularity > state.modularity:
            state = candidate_state
            fraction = min(1.5 * fraction, 0.75)
        else:
            fraction /= 2


def _find_best_moves(
    edges: DataFrame, members: DataFrame, total_weight: float
) -> _CommunityState:
    """Find the community with the highest modularity gain for each node."""
    by_candidate = _with_candidates(edges, members).groupBy("node", "candidate")
    volumes = (
        members.groupBy("community").agg(F.sum("degree")).toDF("candidate", "volume")
    )
    scored_candidates = (
        by_candidate.agg(
            F.sum("weight").alias("weight"),
            expr("sum(IF(node = other, weight, 0)) AS loop"),
        )
        .transform(lookup, volumes, ["candidate"])
        .transform(lookup, members, ["node"])
        .withColumn("own", expr("candidate = community"))
        .withColumn(
            "pull",
            expr("weight - loop")
            - expr("degree * (volume - IF(own, degree, 0))") / total_weight,
        )
    )
    nodes = scored_candidates.groupBy("node", "community", "degree").agg(
        expr("max_by(candidate, struct(pull, own, candidate)) AS best"),
        (2 * expr("max(pull) - max(IF(own, pull, NULL))") / total_weight).alias("gain"),
        (
            F.max(
                when(col("own"), col("weight") - expr("degree * volume") / total_weight)
            )
            / total_weight
        ).alias("part"),
    )
    nodes = materialize(nodes, "members")
    totals = nodes.selectExpr(
        "sum(part)", "sum(gain)", "max_by(node, struct(gain, node))"
    )
    modularity, potential_gain, max_gain_node = totals.first()
    return _CommunityState(
        nodes, round(modularity or 0.0, 12), potential_gain or 0.0, max_gain_node
    )


def _sum_weights(edges: DataFrame, *keys: str) -> DataFrame:
    return edges.groupBy(*keys).agg(F.sum("weight").alias("weight"))


def _init_singleton_communities(edges: DataFrame) -> DataFrame:
    return _sum_weights(edges, "node").selectExpr(
        "node", "node AS community", "weight AS degree"
    )


def _with_candidates(edges: DataFrame, members: DataFrame) -> DataFrame:
    return lookup(
        edges, members.selectExpr("node AS other", "community AS candidate"), ["other"]
    )


def _aggregate_community_edges(edges: DataFrame, members: DataFrame) -> DataFrame:
    labelled_edges = lookup(
        _with_candidates(edges, members), members.select("node", "community"), ["node"]
    )
    return _sum_weights(labelled_edges, "community", "candidate")
