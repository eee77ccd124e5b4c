"""Tests for connected components, PageRank and community detection against pure-Python reference results."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

from playmart.analytics.queries import artist_communities
from playmart.operators.communities import find_communities
from playmart.operators.components import connected_components
from playmart.operators.pagerank import pagerank
from playmart.sources.tables import create_literal_df
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


def test_connected_components_of_chain_star_cycle_and_isolated_nodes(spark):
    nodes = random.Random(1).sample(range(300), 300)
    chain = nodes[:150]
    star = nodes[150:280]
    cycle = nodes[280:295]
    isolated = nodes[295:]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        *pairwise(cycle * 2),
        (isolated[0], isolated[0]),
    ]
    components_df = connected_components(
        spark.range(300), create_literal_df(spark, edges, "a bigint, b bigint")
    )
    groups = [chain, star, cycle, *([node] for node in isolated)]
    assert_same_rows(
        collect_sorted_rows(components_df),
        [(node, min(group), len(group)) for group in groups for node in group],
    )


def test_pagerank_with_dangling_nodes_matches_power_iteration(spark):
    rng, num_nodes = random.Random(2), 30
    weights = Counter(
        (rng.randrange(20), rng.choice([0, rng.randrange(27)])) for _ in range(120)
    )
    out_degree = Counter(source for source, _ in weights.elements())
    scores = [1 / num_nodes] * num_nodes
    for _ in range(7):
        contribs = [
            sum(score for node, score in enumerate(scores) if not out_degree[node])
            / num_nodes
        ] * num_nodes
        for (source, target), weight in weights.items():
            contribs[target] += scores[source] * weight / out_degree[source]
        scores = [0.15 / num_nodes + 0.85 * contrib for contrib in contribs]
    edges_df = create_literal_df(
        spark,
        [(*edge, weight) for edge, weight in weights.items()],
        "a bigint, b bigint, w bigint",
    )
    assert_same_rows(
        collect_sorted_rows(pagerank(spark.range(num_nodes), edges_df, iterations=7)),
        enumerate(scores),
    )


def test_recovers_planted_communities_despite_noise_edges(spark):
    rng = random.Random(3)
    planted = [set(range(offset, 60, 4)) for offset in range(4)]
    edges = [
        (*pair, rng.randint(1, 4))
        for group in planted
        for pair in combinations(group, 2)
        if rng.random() < 0.7
    ]
    edges += [(rng.randrange(60), rng.randrange(60), 1) for _ in range(40)] + [
        (99, 99, 1)
    ]
    members = defaultdict(set)
    for node, community, _ in collect_sorted_rows(
        find_communities(create_literal_df(spark, edges, "a int, b int, weight int"))
    ):
        members[community].add(node)
    assert sorted(members.values(), key=min) == [*planted, {99}]


def test_sparse_graph_modularity_is_close_to_planted_partition(spark):
    rng = random.Random(4)
    num_nodes = 3000
    num_groups = 30
    sources = [rng.randrange(num_nodes) for _ in range(12_000)]
    steps = [num_groups if rng.random() < 0.7 else 1 for _ in sources]
    edges = [
        (a, rng.randrange(a % step, num_nodes, step)) for a, step in zip(sources, steps)
    ]
    edges = [(a, b, 1) for a, b in edges if a != b]

    def compute_modularity(get_community) -> float:
        volumes = Counter(get_community(node) for edge in edges for node in edge[:2])
        num_internal_edges = sum(
            get_community(a) == get_community(b) for a, b, _ in edges
        )
        return num_internal_edges / len(edges) - sum(
            (volume / len(edges) / 2) ** 2 for volume in volumes.values()
        )

    community_by_node = dict(
        collect_sorted_rows(
            find_communities(
                create_literal_df(spark, edges, "a int, b int, weight int")
            ),
            "node",
            "community",
        )
    )
    assert (
        compute_modularity(community_by_node.get)
        > compute_modularity(lambda node: node % num_groups) - 0.03
    )


def test_each_played_artist_has_one_community_labeled_by_a_member(spark, awkward_data):
    rows = collect_sorted_rows(
        artist_communities(spark, awkward_data), "artist", "community", "community_size"
    )
    played_artists_sql = "SELECT DISTINCT artist FROM staging_events WHERE page = 'NextSong' AND artist IS NOT NULL"
    assert [(artist,) for artist, _, _ in rows] == collect_sorted_rows(
        run_sql(played_artists_sql, awkward_data)
    )
    sizes = Counter(community for _, community, _ in rows)
    assert all(
        size == sizes[community] and (community, community, size) in rows
        for _, community, size in rows
    )


def test_empty_input_returns_no_communities(spark, empty_data):
    assert artist_communities(spark, empty_data).isEmpty()
