"""Song recommendations based on a per-user mixture of artist communities.

In the model, a user picks a community according to their preferences, smoothed towards the global distribution,
and then a song by its popularity in that community. A song's score is its probability under that model.

The exact top unplayed songs are found without scoring every user-song pair. If a user has played ``n`` songs
in a popularity chart, its top ``n + count`` entries include ``count`` unplayed ones. Candidates are therefore limited
to that many entries from the chart of each community the user has played, and from the overall chart for the rest.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr

from playmart.analytics.artists import detect_communities
from playmart.functions import clock
from playmart.operators.joins import replicate_rows, lookup
from playmart.operators.ranking import top_rows
from playmart.operators.sequence import with_position
from playmart.star.events import filter_plays
from playmart.workspace import materialize

# Weight of the global prior, as a pseudocount of songs added to each user's history.
SMOOTHING_SONGS = 20

_OVERALL = "overall"
_SONG_KEY = ["artist", "song"]
_TIE_GROUPS = 1024


def recommend(events: DataFrame, cutoff: date, count: int = 10) -> DataFrame:
    """Return (user_id, rank, artist, song, score) for each user's top unplayed songs, using plays before ``cutoff``."""
    plays = filter_plays(events, "userid", *_SONG_KEY).filter(
        col("ts") < clock.date_to_epoch_millis(cutoff)
    )
    artist_charts = detect_communities(plays).selectExpr(
        "artist", f"array('{_OVERALL}', 'like ' || community) AS charts"
    )
    user_songs = plays.selectExpr("userid AS user_id", *_SONG_KEY).distinct()
    user_songs = materialize(lookup(user_songs, artist_charts, ["artist"]), "heard")
    user_chart_songs = user_songs.withColumn("chart", explode("charts"))

    chart_entries = materialize(_rank_chart_songs(user_chart_songs), "charts")
    chart_sizes = chart_entries.groupBy("chart").agg(
        F.sum("listeners").alias("chart_size")
    )
    preferences = lookup(
        user_chart_songs.groupBy("user_id", "chart").agg(F.count("*").alias("played")),
        chart_sizes,
        ["chart"],
    )
    affinity = expr(
        f"IF(chart = '{_OVERALL}', 0, played / chart_size)"
    ) + SMOOTHING_SONGS / max(user_songs.count(), 1)
    candidate_ranks = replicate_rows(
        preferences.withColumn("pull", affinity), col("played") + count, "place"
    )

    candidates = lookup(candidate_ranks, chart_entries, ["chart", "place"]).selectExpr(
        "user_id", *_SONG_KEY, "pull * listeners AS weight"
    )
    # A candidate can come from both its community chart and the overall chart; the former gives its full weight.
    candidates = candidates.groupBy("user_id", *_SONG_KEY).agg(
        F.max("weight").alias("weight")
    )
    unplayed = candidates.join(user_songs, ["user_id", *_SONG_KEY], "left_anti")
    user_totals = user_songs.groupBy("user_id").agg(
        (F.count("*") + SMOOTHING_SONGS).alias("total")
    )
    top_songs = top_rows(unplayed, ["user_id"], [desc("weight"), *_SONG_KEY], count)
    return top_songs.join(user_totals, "user_id").selectExpr(
        "user_id", "rank", *_SONG_KEY, "weight / total AS score"
    )


def _rank_chart_songs(user_chart_songs: DataFrame) -> DataFrame:
    """Rank each chart's songs by their ``listeners`` count; ``place`` is the zero-based rank."""
    songs = user_chart_songs.groupBy("chart", *_SONG_KEY).agg(
        F.count("*").alias("listeners")
    )
    # Break ties among long-tail songs by hash bucket, so that no single task has to sort them all.
    bucket = expr(f"struct(-listeners, pmod(xxhash64(artist, song), {_TIE_GROUPS}))")
    ranked = with_position(songs, ["chart"], _SONG_KEY, bucket)
    return ranked.selectExpr("chart", "position - 1 AS place", *_SONG_KEY, "listeners")
