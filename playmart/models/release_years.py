"""Impute missing release years so that those songs can be included in analyses by decade."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, percentile_approx

from playmart.functions.text import lead_artist
from playmart.operators.joins import lookup
from playmart.workspace import materialize


def estimate_years(staged_songs: DataFrame, cutoff: date) -> DataFrame:
    """Return (song_id, known_year, estimated_year) for songs outside the training set.

    Trains on songs with a known year that were first loaded before ``cutoff``; later ones are held out for
    evaluation. An artist's songs tend to be close in time, so the estimate is the median year for the artist ID,
    falling back to the lead artist's name and then to all songs. The median is robust to incorrect years.
    """
    songs = staged_songs.groupBy("song_id").agg(
        expr("max(IF(year > 0, year, NULL)) AS known_year"),
        expr("min(struct(load_date, artist_id, artist_name)) AS first"),
    )
    songs = songs.select(
        "song_id",
        "known_year",
        "first.artist_id",
        lead_artist("first.artist_name").alias("lead_artist"),
        (isnotnull("known_year") & (col("first.load_date") < cutoff)).alias(
            "is_training"
        ),
    )
    songs = materialize(songs, "songs")
    training_data = songs.filter("is_training")
    songs_to_estimate = songs.filter("NOT is_training")
    median = percentile_approx("known_year", 0.5)
    for key in ("artist_id", "lead_artist"):
        songs_to_estimate = lookup(
            songs_to_estimate,
            training_data.groupBy(key).agg(median.alias(f"by_{key}")),
            [key],
            "left",
        )
    estimate = coalesce(
        "by_artist_id", "by_lead_artist", training_data.agg(median).scalar()
    )
    return songs_to_estimate.select(
        "song_id", "known_year", estimate.alias("estimated_year")
    )
