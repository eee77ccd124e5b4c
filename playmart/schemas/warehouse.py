"""Warehouse tables: two staging tables and a star schema with strict constraints and a surrogate key on the fact."""

from dataclasses import replace

from playmart.schemas import inputs
from playmart.schemas.table import Table

STAGING_EVENTS = replace(inputs.EVENTS, sort_by=("page",))
STAGING_SONGS = replace(
    inputs.SONG_RECORDS,
    required=("song_id", "title", "duration", "num_songs", "artist_id", "artist_name"),
    cluster_by=("artist_id",),
    sort_by=("artist_id",),
)

SONGS = Table(
    "songs",
    {
        "song_id": "string",
        "title": "string",
        "artist_id": "string",
        "year": "int",
        "duration": "double",
    },
    required=("song_id", "title", "artist_id", "year", "duration"),
    cluster_by=("artist_id",),
    sort_by=("artist_id",),
)
ARTISTS = Table(
    "artists",
    {
        "artist_id": "string",
        "name": "string",
        "location": "string",
        "latitude": "double",
        "longitude": "double",
    },
    required=("artist_id", "name"),
    cluster_by=("artist_id",),
    sort_by=("name",),
)
USERS = Table(
    "users",
    {
        "user_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "gender": "string",
        "level": "string",
    },
    required=("user_id", "first_name", "last_name", "gender", "level"),
    max_bytes={"gender": 1},
    sort_by=("last_name",),
)
TIME = Table(
    "time",
    {
        "start_time": "timestamp_ntz",
        "hour": "int",
        "day": "int",
        "week": "int",
        "month": "int",
        "year": "int",
        "weekday": "int",
    },
    required=("start_time", "hour", "day", "week", "month", "year", "weekday"),
    sort_by=("start_time",),
)
SONGPLAYS = Table(
    "songplays",
    {
        "songplay_id": "bigint",
        "start_time": "timestamp_ntz",
        "user_id": "bigint",
        "level": "string",
        "song_id": "string",
        "artist_id": "string",
        "session_id": "bigint",
        "location": "string",
        "user_agent": "string",
    },
    required=(
        "songplay_id",
        "start_time",
        "user_id",
        "level",
        "session_id",
        "location",
        "user_agent",
    ),
    sort_by=("start_time",),
)

# The warehouse job uses the same partitioning for the fact table and the time dimension.
DAILY_TIME = TIME.by_day()
DAILY_SONGPLAYS = SONGPLAYS.by_day()

TABLES = (
    STAGING_EVENTS,
    STAGING_SONGS,
    ARTISTS,
    SONGS,
    USERS,
    DAILY_TIME,
    DAILY_SONGPLAYS,
)
