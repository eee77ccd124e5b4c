"""Artist relationships based on listening behaviour and geographic proximity."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, expr

from playmart.analytics.sessions import build_play_sequence
from playmart.catalog.geocoding import get_artist_coordinates
from playmart.operators.communities import find_communities
from playmart.operators.joins import lookup
from playmart.operators.overlap import top_k_by_overlap
from playmart.operators.pagerank import pagerank
from playmart.operators.proximity import neighbours_within
from playmart.star.events import filter_plays
from playmart.workspace import materialize


def find_similar_artists(
    events: DataFrame, top_k: int = 10, min_sessions: int = 2
) -> DataFrame:
    """Return each artist's ``top_k`` most similar artists by Jaccard similarity of their sessions."""
    session_artists = filter_plays(events, "sessionid", "artist").select(
        "sessionid", "artist"
    )
    similar_artists = top_k_by_overlap(session_artists, top_k, min_sessions)
    return similar_artists.toDF(
        "artist", "rank", "other_artist", "shared_sessions", "similarity"
    )


def handovers(events: DataFrame) -> DataFrame:
    """Count artist transitions between consecutive plays, as (artist, next_artist, count).

    The last play of a session counts as a self-transition.
    """
    return (
        build_play_sequence(events)
        .groupBy("artist", coalesce("next.artist", "artist").alias("next_artist"))
        .count()
    )


def compute_artist_pagerank(events: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each played artist's PageRank over the artist transition graph, excluding self-loops."""
    edges = materialize(handovers(events), "handovers")
    scores = pagerank(
        edges.select("artist").distinct(),
        edges.filter("artist != next_artist"),
        iterations,
    )
    return scores.toDF("artist", "score")


def detect_communities(events: DataFrame) -> DataFrame:
    """Assign each played artist to a community based on artist transitions within sessions.

    Each community is named after its highest-degree artist. ``handovers`` counts the artist's transitions to and
    from other artists, which indicates how well supported the assignment is. An artist with none is a singleton.
    """
    self_loops = (
        filter_plays(events, "artist")
        .select("artist")
        .distinct()
        .selectExpr("artist", "artist", "0L")
    )
    members = find_communities(handovers(events).union(self_loops))
    communities = members.groupBy("community").agg(
        expr("min_by(node, struct(-degree, node)) AS name"), count("*").alias("size")
    )
    return lookup(members, communities, ["community"]).selectExpr(
        "node AS artist",
        "name AS community",
        "size AS community_size",
        "bigint(degree) AS handovers",
    )


def find_nearby_artists(records: DataFrame, radius_km: float = 50) -> DataFrame:
    """For each artist with valid coordinates, count the neighbours within ``radius_km`` and find the nearest."""
    neighbours = neighbours_within(get_artist_coordinates(records), radius_km)
    return neighbours.toDF("artist_id", "neighbours", "nearest_artist_id", "nearest_km")
