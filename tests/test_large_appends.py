"""Tests for fact table appends where the batch and song catalog are too large to broadcast."""

import pytest
from pyspark.sql.functions import expr

from playmart.loads import facts
from playmart.operators.hot_keys import HOT_ROWS_SETTING
from playmart.operators.joins import BROADCAST_SETTING
from playmart.schemas import hourly
from playmart.sinks import Folder
from playmart.star.facts import hourly_index, build_hourly_songplays
from playmart.star.storage import with_day_columns
from playmart.workspace import materialize
from tests.support import (
    make_event,
    events,
    record,
    records,
    collect_sorted_rows,
    create_session,
    collect_stage_metrics,
)

NUM_PLAYS = 6_000


def generate_row_variants(template_df, num_rows: int, **column_exprs: str):
    """Replicate a single row ``num_rows`` times, overriding columns with SQL expressions over the row number ``id``."""
    numbered_df = template_df.sparkSession.range(num_rows, numPartitions=1).crossJoin(
        template_df
    )
    return materialize(
        numbered_df.withColumns(
            {name: expr(sql) for name, sql in column_exprs.items()}
        ).drop("id"),
        "rows",
    )


def tables(spark, output):
    return Folder(spark, str(output), facts.APPENDED_SONGPLAYS), Folder(
        spark, str(output), facts.REJECTED_PLAYS
    )


def test_append_shuffles_most_plays_once_without_songplayid(spark, tmp_path):
    session = create_session(
        spark, {BROADCAST_SETTING: 10_000, "spark.sql.autoBroadcastJoinThreshold": 1}
    )
    songs_df = generate_row_variants(
        records(session, record()), 600, title="string(id % 590)", song_id="string(id)"
    )
    # Skew the join key with frequent and rare titles; some match two songs and some match none.
    title_expr = "CASE id % 10 WHEN 0 THEN string(id div 10) WHEN 1 THEN NULL WHEN 2 THEN 'No' ELSE string(id % 20 + 6) END"
    plays_df = generate_row_variants(
        events(session, make_event()),
        NUM_PLAYS,
        song=title_expr,
        ts="ts + 1000 * id",
        sessionid="id div 50",
    )
    (target, rejects), song_index = tables(session, tmp_path), hourly_index(songs_df)

    stages = collect_stage_metrics(
        session, lambda: facts.append_once(target, rejects, plays_df, song_index, 1)
    )
    assert collect_sorted_rows(
        target.read(), *hourly.SONGPLAYS.names
    ) == collect_sorted_rows(build_hourly_songplays(plays_df, song_index))
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1.5 * NUM_PLAYS
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 32 * NUM_PLAYS


@pytest.mark.parametrize(
    "settings",
    [{}, {BROADCAST_SETTING: 0, HOT_ROWS_SETTING: 5}],
    ids=["small", "large"],
)
def test_existing_row_with_different_songplayid_is_not_a_duplicate(
    spark, tmp_path, settings
):
    session = create_session(spark, settings)
    (target, rejects), song_index = tables(session, tmp_path), hourly_index(
        records(session, record())
    )
    unique_plays = [
        make_event(sessionid=session_id, userid=user_id, location=None)
        for session_id in (1, 2)
        for user_id in (1, 2)
    ]
    fact_df = build_hourly_songplays(events(session, *unique_plays), song_index)
    existing_df = fact_df.withColumn(
        "songplayid", expr("IF(userid = 1, songplayid, 'other')")
    )
    target.load(with_day_columns(existing_df))

    facts.append_once(
        target,
        rejects,
        events(session, *unique_plays[1:], *unique_plays[:2] * 2),
        song_index,
        1,
    )
    assert collect_sorted_rows(
        target.read(), *hourly.SONGPLAYS.names
    ) == collect_sorted_rows(existing_df.union(fact_df.filter("userid = 2")))
