"""Entry points that run the analytical queries against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from playmart.analytics import artists, listeners, sessions, sketches, songs, traffic
from playmart.sinks import Folder
from playmart.sources.tables import read_staged_events, read_staged_songs
from playmart.star.matching import build_catalog
from playmart.workspace import new_folder_path


def sixties_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who listened to songs from the 1960s.

    One row, with their share of all listeners. Songs match by title and artist name; unknown years are excluded.
    """
    return songs.count_listeners_by_release_years(
        read_staged_events(spark, data_dir), _load_catalog(spark, data_dir), 1960, 1969
    )


def short_song_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who listened to songs shorter than two minutes.

    One row, with the number of such songs played. Uses the catalogue duration rather than the play's length.
    """
    return songs.count_short_song_listeners(
        read_staged_events(spark, data_dir), _load_catalog(spark, data_dir), 120
    )


def paid_listening_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the hours of the day by number of paying listeners.

    One row for each of the 24 UTC hours. Uses the account type at the time of the play. Ties share a rank.
    """
    return traffic.rank_hours_by_listeners(read_staged_events(spark, data_dir), "paid")


def song_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month change in plays for each song.

    One row per song and month with at least one play. growth is null if the previous month had no plays.
    """
    return songs.compute_monthly_trend(
        read_staged_events(spark, data_dir), _load_catalog(spark, data_dir)
    )


def plays_by_gender_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays by user gender and current account type.

    All of a user's plays are attributed to the group of their latest play. Events are deduplicated.
    """
    return listeners.aggregate_by_gender_and_level(read_staged_events(spark, data_dir))


def plays_by_artist_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays by artist location.

    One row per raw location value, including null. Plays without a matching song are excluded.
    """
    return songs.count_plays_by_location(
        read_staged_events(spark, data_dir), _load_catalog(spark, data_dir)
    )


def plays_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays by the client, operating system and device parsed from the user agent.

    One row per combination, with play and listener counts. Fields that cannot be parsed are null.
    """
    return listeners.aggregate_by_client(read_staged_events(spark, data_dir))


def plays_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up plays and listeners at each calendar grain, and by weekday and hour.

    grain identifies a row's aggregation level; calendar columns outside it are null. Events are deduplicated.
    """
    return traffic.build_calendar_rollup(read_staged_events(spark, data_dir))


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten songs by listeners for each location and week, with their previous rank.

    Weeks start on Monday. previous_rank is null for a song that wasn't in the previous week's chart.
    """
    return songs.build_weekly_chart(read_staged_events(spark, data_dir))


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak number of concurrent plays in each hour, for capacity planning.

    One row per hour in which a play starts. Each play is assumed to last the full length of its song.
    """
    return traffic.compute_hourly_peak_concurrency(read_staged_events(spark, data_dir))


def listener_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each user's play count, distinct artists, top artist and longest daily streak.

    One row per user with at least one play. Events are deduplicated.
    """
    return listeners.profiles(read_staged_events(spark, data_dir))


def active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, weekly and monthly active listeners, and new listeners, for each day.

    One row per day from the first play to the last, with exact counts over trailing 1-, 7- and 30-day windows.
    """
    return listeners.count_active_users_by_day(read_staged_events(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute listener retention by weekly cohort.

    One row per cohort (week of first play) and week offset, through the end of the data.
    """
    return listeners.compute_weekly_retention(read_staged_events(spark, data_dir))


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion funnel from free play to upgrade page to paid account.

    One row per month of first free play, with the user count at each step and the mean hours to convert.
    """
    return listeners.compute_upgrade_funnel(read_staged_events(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each session: start and end time, event, play and user counts, and first and last page.

    One row per session id, covering all page types. Events are deduplicated.
    """
    return sessions.summarize_sessions(read_staged_events(spark, data_dir))


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each song is skipped within thirty seconds.

    One row per artist and title. A session's last play has no next play and is excluded from the rate.
    """
    return sessions.compute_skip_rates(read_staged_events(spark, data_dir))


def next_song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five songs most often played right after each song.

    Transitions are counted within sessions. share is relative to all transitions from the song, not just the top five.
    """
    return sessions.find_top_next_songs(read_staged_events(spark, data_dir))


def artist_co_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each artist's ten most similar artists by session co-occurrence.

    Uses the Jaccard similarity of the two artists' sessions. A pair must share at least two sessions.
    """
    return artists.find_similar_artists(read_staged_events(spark, data_dir))


def artist_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank artists by PageRank over the artist transition graph.

    One row per played artist, with the score after twenty iterations. Edges are changes of artist within sessions.
    """
    return artists.compute_artist_pagerank(read_staged_events(spark, data_dir))


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of artists that are played together, as a proxy for genre.

    One row per played artist. Each community is named after its highest-degree member.
    """
    return artists.detect_communities(read_staged_events(spark, data_dir))


def artists_nearby(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the artists within 50 km of each artist and find the nearest.

    One row per artist with valid coordinates. Uses great-circle distance.
    """
    return artists.find_nearby_artists(read_staged_songs(spark, data_dir))


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a HyperLogLog sketch per artist and day, then merge them to estimate monthly and overall listeners.

    One row per artist and period (a month or all). The standard error is under one percent.
    """
    sink = Folder(spark, new_folder_path(spark, "sketches"), sketches.LISTENER_SKETCHES)
    sink.load(
        sketches.build_daily_listener_sketches(read_staged_events(spark, data_dir))
    )
    return sketches.estimate_listeners_by_period(sink.read())


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and other percentiles of session length for each month.

    One row per month and percentile. A session belongs to the month in which it starts.
    """
    return sketches.estimate_session_length_percentiles(
        read_staged_events(spark, data_dir)
    )


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters, songs with at least one in 500 plays, using bounded memory.

    One row per qualifying song, with its exact play count and the overall total. Events are not deduplicated.
    """
    return sketches.find_frequent_songs(read_staged_events(spark, data_dir))


def _load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_catalog(read_staged_songs(spark, data_dir))
