"""Queries that build the star schema from the input tables in a data directory."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playmart.schemas import Table, hourly, inputs, lake, warehouse
from playmart.sinks import Database, Folder, LoadMode
from playmart.sources.tables import read_table, read_staged_events, read_staged_songs
from playmart.star import dimensions, storage, views
from playmart.star.events import filter_plays
from playmart.star.facts import warehouse_index, warehouse_songplays
from playmart.workspace import new_folder_path

_SONGS_NULLABLE_YEAR = replace(warehouse.SONGS, required=("song_id",))


def dim_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the songs dimension with one row per song, including songs with an unknown year.

    Conflicting records for a song are resolved by keeping the entire record with the latest year.
    """
    return _reload_table(
        _SONGS_NULLABLE_YEAR, dimensions.songs(read_staged_songs(spark, data_dir))
    )


def dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the artists dimension with one row per artist in the song records.

    Conflicting records for an artist are resolved by keeping the entire record whose name sorts first.
    """
    return _reload_table(
        warehouse.ARTISTS, dimensions.artists(read_staged_songs(spark, data_dir))
    )


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the users dimension with one row per user who played a song; missing names are kept as null.

    Attributes come from the user's latest play. Events for other pages are ignored.
    """
    return _reload_table(
        lake.USERS, dimensions.users(read_staged_events(spark, data_dir))
    )


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension from play start times.

    One row per distinct second. The week is the ISO week, the year is the calendar year, and Sunday is weekday 0.
    """
    return dimensions.build_time_dimension(read_staged_events(spark, data_dir))


def dim_time_from_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the hourly job's time dimension from the stored fact table, with month and weekday as strings.

    One row per distinct start_time, so every fact row joins to exactly one dimension row.
    """
    return _reload_table(
        hourly.TIME,
        dimensions.time(read_table(spark, data_dir, inputs.PRIOR_SONGPLAYS)),
    )


def fact_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table of distinct plays, looking up song and artist IDs by title and artist name.

    Each play yields one row per matching song, or one row with null IDs. Rows are deduplicated after truncating
    timestamps to the second.
    """
    return warehouse_songplays(
        filter_plays(read_staged_events(spark, data_dir)),
        warehouse_index(read_staged_songs(spark, data_dir)),
    )


def star_wide_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the five star schema tables as temp views and return the fact joined to all four dimensions.

    One row per fact row. level is the account type at the time of the play; user_level is the user's latest.
    """
    views.register_star(
        read_staged_events(spark, data_dir), read_staged_songs(spark, data_dir)
    )
    return views.wide_plays(spark)


def fact_sorted_range_read(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 8, 26),
    end: datetime = datetime(2024, 9, 9),
) -> DataFrame:
    """Write the full fact table sorted by time, then read back a time range.

    start is inclusive and end is exclusive. Files outside the range are skipped.
    """
    fact = storage.TimeOrderedFact(
        spark, new_folder_path(spark, "star"), hourly.SONGPLAYS
    )
    fact.write(read_table(spark, data_dir, inputs.PRIOR_SONGPLAYS))
    return fact.between(start, end)


def catalog_by_artist_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write songs and artists bucketed by artist, then join them into the lookup catalog.

    One row per song, with its artist's name. Identical bucketing lets the join avoid a shuffle.
    """
    database = Database.scratch(spark, "catalog")
    storage.store_catalog_by_artist(
        database, read_staged_songs(spark, data_dir), _SONGS_NULLABLE_YEAR
    )
    return storage.read_catalog_by_artist(database)


def _reload_table(table: Table, df: DataFrame) -> DataFrame:
    target = Folder(df.sparkSession, new_folder_path(df.sparkSession, "star"), table)
    target.load(df, LoadMode.RELOAD, columns=table.names)
    return target.read()
