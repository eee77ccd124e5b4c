"""Data lake tables: the star schema as five Parquet datasets, with no constraints and ``start_time`` as a string."""

from playmart.schemas import warehouse
from playmart.schemas.table import Table

SONGS = Table(
    "songs",
    warehouse.SONGS.columns,
    partition_by=("year", "artist_id"),
    many_folders=True,
)
SONGS_BY_YEAR = Table(
    "songs",
    warehouse.SONGS.columns,
    partition_by=("year",),
    range_by="year",
    sort_by=("artist_id",),
)
ARTISTS = Table("artists", warehouse.ARTISTS.columns)
USERS = Table("users", warehouse.USERS.columns)
TIME = Table(
    "time",
    {**warehouse.TIME.columns, "start_time": "string"},
    partition_by=("year", "month"),
    cluster_by=("week",),
)
SONGPLAYS = Table(
    "songplays",
    {
        "songplays_id": "bigint",
        "start_time": "string",
        "user_id": "bigint",
        "level": "string",
        "song_id": "string",
        "artist_id": "string",
        "session_id": "bigint",
        "location": "string",
        "user_agent": "string",
        "year": "int",
        "month": "int",
    },
    unique_id="songplays_id",
    partition_by=("year", "month"),
)

TABLES = (SONGS, ARTISTS, USERS, TIME, SONGPLAYS)
