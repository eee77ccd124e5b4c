"""Hourly job tables: doubles are stored as zero-scale decimals, and star schema ID columns have no underscore."""

from collections.abc import Mapping

from playmart.schemas import inputs, warehouse
from playmart.schemas.table import Table

WHOLE_DECIMAL = "decimal(18,0)"


def _doubles_to_decimals(columns: Mapping[str, str]) -> dict[str, str]:
    return {
        name: WHOLE_DECIMAL if dtype == "double" else dtype
        for name, dtype in columns.items()
    }


STAGING_EVENTS = Table("staging_events", _doubles_to_decimals(inputs.EVENTS.columns))
STAGING_SONGS = Table(
    "staging_songs", _doubles_to_decimals(inputs.SONG_RECORDS.columns)
)

SONGPLAYS = Table(
    "songplays",
    inputs.PRIOR_SONGPLAYS.columns,
    required=("songplayid", "start_time", "userid"),
)
USERS = Table("users", inputs.PRIOR_USERS.columns, required=("userid",))
SONGS = Table(
    "songs",
    {
        "songid": "string",
        "title": "string",
        "artistid": "string",
        "year": "int",
        "duration": WHOLE_DECIMAL,
    },
    required=("songid",),
)
ARTISTS = Table(
    "artists",
    {
        "artistid": "string",
        "name": "string",
        "location": "string",
        "latitude": WHOLE_DECIMAL,
        "longitude": WHOLE_DECIMAL,
    },
    required=("artistid",),
)
TIME = Table(
    "time",
    {**warehouse.TIME.columns, "month": "string", "weekday": "string"},
    required=("start_time",),
)
