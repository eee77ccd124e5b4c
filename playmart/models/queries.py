"""Train and apply the models on the tables in a data directory. Data from the cutoff onward is held out."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playmart.models import propensity
from playmart.models.recommendations import recommend
from playmart.models.release_years import estimate_years
from playmart.models.segments import segment_listeners
from playmart.sources.tables import read_staged_events, read_staged_songs

CUTOFF = date(2025, 1, 1)


def song_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend to each user ten songs that they haven't played yet.

    Trains only on plays before the cutoff. score is the song's probability given the user's preferences.
    """
    return recommend(read_staged_events(spark, data_dir), cutoff)


def churn_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict which recent listeners will have no plays in the next four weeks.

    Returns the observed outcome and predicted score for each user with a play in the four weeks before the cutoff.
    """
    scored = propensity.score_users(
        read_staged_events(spark, data_dir), propensity.CHURN, cutoff
    )
    return scored.toDF("user_id", "active_days", "churned", "score")


def upgrade_propensity(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict which recent free listeners will upgrade to a paid account in the next four weeks.

    Returns the observed outcome and predicted score for each user with a free-tier play in the four weeks before
    the cutoff.
    """
    scored = propensity.score_users(
        read_staged_events(spark, data_dir), propensity.UPGRADE, cutoff
    )
    return scored.toDF("user_id", "free_days", "upgraded", "score")


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments by the time of day at which they listen.

    Returns one row per user, with their share of plays in each of the four six-hour UTC day parts.
    """
    return segment_listeners(read_staged_events(spark, data_dir))


def song_year_estimate(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Estimate the release year of songs whose year is unknown, and of held-out songs whose year is known.

    Returns one row per song outside the training set. Rows with a known_year can be used to evaluate the estimates.
    """
    return estimate_years(read_staged_songs(spark, data_dir), cutoff)
