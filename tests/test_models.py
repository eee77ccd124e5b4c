"""Model tests covering holdout accuracy against simple baselines, temporal data leakage and edge cases."""

from collections import Counter, defaultdict
from itertools import islice

import pytest
from pyspark.sql.functions import col

from playmart.functions import clock
from playmart.models import propensity, queries
from playmart.models.release_years import estimate_years
from playmart.models.segments import DAY_PARTS
from playmart.sources.tables import read_staged_events
from tests.support import record, records, collect_sorted_rows, run_sql


def area_under_roc(scores, labels) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def get_songs_by_user(data_dir: str, cutoff_operator: str) -> dict[int, set]:
    sql = f"""SELECT userid, artist, song FROM staging_events
              WHERE page = 'NextSong' AND ts {cutoff_operator} {clock.date_to_epoch_millis(queries.CUTOFF)}"""
    songs_by_user = defaultdict(set)
    for user, *song in collect_sorted_rows(run_sql(sql, data_dir).drop_null()):
        songs_by_user[user].add(tuple(song))
    return songs_by_user


def collect_and_validate_recommendations(spark, data_dir: str) -> dict[int, set]:
    """Return each user's recommendations, asserting they are unplayed, ranked by score and fill the top 10 if possible."""
    recs_by_user = defaultdict(list)
    played = get_songs_by_user(data_dir, "<")
    for user, rank, artist, song, score in collect_sorted_rows(
        queries.song_recommendations(spark, data_dir)
    ):
        recs_by_user[user].append((rank, (artist, song), score))
    candidates = set().union(*played.values())
    assert set(recs_by_user) == {
        user for user, user_songs in played.items() if user_songs != candidates
    }
    for user, recs in recs_by_user.items():
        ranks, songs, scores = zip(*recs)
        assert list(ranks) == list(
            range(1, min(10, len(candidates) - len(played[user])) + 1)
        )
        assert len((set(songs) & candidates) - played[user]) == len(ranks)
        assert list(scores) == sorted(scores, reverse=True)
    return {user: {song for _, song, _ in recs} for user, recs in recs_by_user.items()}


def test_recommendations_outperform_popularity_baseline(spark, large_data):
    train = get_songs_by_user(large_data, "<")
    holdout = get_songs_by_user(large_data, ">=")
    listener_counts = Counter(song for songs in train.values() for song in songs)
    ranked_songs = sorted(
        listener_counts, key=lambda song: (-listener_counts[song], song)
    )
    baseline = {
        user: set(islice((song for song in ranked_songs if song not in user_songs), 10))
        for user, user_songs in train.items()
    }

    def count_hits(recs_by_user: dict[int, set]) -> int:
        return sum(bool(songs & holdout[user]) for user, songs in recs_by_user.items())

    assert count_hits(
        collect_and_validate_recommendations(spark, large_data)
    ) > count_hits(baseline)


def test_recommendations_fill_top_k_unless_candidates_are_exhausted(
    spark, awkward_data
):
    assert collect_and_validate_recommendations(spark, awkward_data)


@pytest.mark.parametrize(
    "query, sign_of_days, slack",
    [(queries.churn_prediction, -1, 0.02), (queries.upgrade_propensity, 1, 0.03)],
)
def test_scores_are_calibrated_and_auc_meets_active_days_baseline(
    spark, large_data, query, sign_of_days, slack
):
    users = (
        query(spark, large_data).toDF("user_id", "days", "outcome", "score").toPandas()
    )
    assert users.score.between(0, 1).all()
    assert users.score.mean() == pytest.approx(users.outcome.mean(), abs=0.1)
    baseline_auc = area_under_roc(sign_of_days * users.days, users.outcome)
    assert area_under_roc(users.score, users.outcome) >= baseline_auc - slack


def test_events_after_cutoff_do_not_leak_into_scores(spark, sample_data):
    events_df = read_staged_events(spark, sample_data)
    full_scores, pre_cutoff_scores = (
        dict(
            collect_sorted_rows(
                propensity.score_users(input_df, propensity.CHURN, queries.CUTOFF),
                "user_id",
                "score",
            )
        )
        for input_df in (
            events_df,
            events_df.where(col("ts") < clock.date_to_epoch_millis(queries.CUTOFF)),
        )
    )
    assert full_scores == pytest.approx(pre_cutoff_scores)


def test_segment_inertia_does_not_exceed_dominant_day_part_baseline(spark, large_data):
    users = queries.listener_segments(spark, large_data).toPandas()
    shares = users[list(DAY_PARTS)]

    def compute_inertia(labels) -> float:
        return ((shares - shares.groupby(labels).transform("mean")) ** 2).sum().sum()

    assert set(users.segment) == {0, 1, 2, 3}
    assert users.groupby(list(DAY_PARTS)).segment.nunique().max() == 1
    assert compute_inertia(users.segment) <= compute_inertia(shares.idxmax(axis=1))


def test_year_estimates_outperform_mean_baseline(spark, large_data):
    holdout = (
        queries.song_year_estimate(spark, large_data)
        .toPandas()
        .dropna(subset="known_year")
    )
    train_sql = "SELECT max(year) AS year FROM staging_songs GROUP BY song_id HAVING min(load_date) < DATE '2025-01-01'"
    [(mean_year,)] = collect_sorted_rows(
        run_sql(f"SELECT avg(year) FROM ({train_sql}) WHERE year > 0", large_data)
    )
    mae = (holdout.known_year - holdout.estimated_year).abs().mean(skipna=False)
    assert mae <= 0.8 * (holdout.known_year - mean_year).abs().mean()


def test_year_estimate_falls_back_from_artist_id_to_name_to_all_songs(spark):
    train_rows = [(1960, "A1", "The Owls"), (1990, "A2", "Kite"), (2010, "A3", "Wren")]
    catalog_df = records(
        spark,
        *(
            record(song_id=str(year), year=year, artist_id=artist, artist_name=name)
            for year, artist, name in train_rows
        ),
        record(song_id="by id", year=2020, load_date=queries.CUTOFF),
        record(
            song_id="by name", year=0, artist_id="A4", artist_name="WREN feat. Kite"
        ),
        record(song_id="by others", year=None, artist_id="A5", artist_name="Unheard"),
    )
    estimates = collect_sorted_rows(estimate_years(catalog_df, queries.CUTOFF))
    assert estimates == [
        ("by id", 2020, 1960),
        ("by name", None, 2010),
        ("by others", None, 1990),
    ]
