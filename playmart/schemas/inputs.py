"""Schemas for raw event and song records, and for the Parquet tables in a data directory."""

from playmart.schemas.table import Table

# Activity event fields, named as in the JSON log, in staging column order.
EVENT_FIELDS = {
    "artist": "string",
    "auth": "string",
    "firstName": "string",
    "gender": "string",
    "itemInSession": "int",
    "lastName": "string",
    "length": "double",
    "level": "string",
    "location": "string",
    "method": "string",
    "page": "string",
    "registration": "double",
    "sessionId": "bigint",
    "song": "string",
    "status": "int",
    "ts": "bigint",
    "userAgent": "string",
    "userId": "bigint",
}

# Song record fields, in staging column order.
SONG_FIELDS = {
    "song_id": "string",
    "title": "string",
    "duration": "double",
    "year": "int",
    "num_songs": "int",
    "artist_id": "string",
    "artist_latitude": "double",
    "artist_longitude": "double",
    "artist_location": "string",
    "artist_name": "string",
}

EVENTS = Table(
    "staging_events", {name.lower(): dtype for name, dtype in EVENT_FIELDS.items()}
)
SONG_RECORDS = Table("staging_songs", SONG_FIELDS)

STAGING_EVENTS = EVENTS.with_columns(log_date="date")
STAGING_SONGS = SONG_RECORDS.with_columns(load_date="date")

LOG_LINES = Table(
    "log_lines", {"file_path": "string", "line_no": "bigint", "line": "string"}
)
SONG_FILES = Table("song_files", {"file_path": "string", "body": "string"})
LOG_PATHS = Table("log_paths", {"column_no": "bigint", "json_path": "string"})
LOG_CORRECTIONS = Table("log_corrections", {**LOG_LINES.columns, "sent_date": "date"})
ERASURE_REQUESTS = Table(
    "erasure_requests",
    {"request_id": "bigint", "userid": "bigint", "request_date": "date"},
)

PRIOR_SONGPLAYS = Table(
    "prior_songplays",
    {
        "songplayid": "string",
        "start_time": "timestamp_ntz",
        "userid": "bigint",
        "level": "string",
        "songid": "string",
        "artistid": "string",
        "sessionid": "bigint",
        "location": "string",
        "user_agent": "string",
    },
)
PRIOR_USERS = Table(
    "prior_users",
    {
        "userid": "bigint",
        "first_name": "string",
        "last_name": "string",
        "gender": "string",
        "level": "string",
    },
)
