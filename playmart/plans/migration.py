"""The migration job: build the lake's five Parquet tables from warehouse history whose raw logs no longer exist."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, substring

from playmart.concurrency import run_concurrently
from playmart.functions import clock
from playmart.operators.differences import diff_rows
from playmart.operators.ranking import greatest_row
from playmart.quality.checks import CheckFailed
from playmart.schemas import Table, hourly, lake
from playmart.sinks import Folder
from playmart.star import dimensions
from playmart.star.events import filter_not_null
from playmart.star.facts import UNKEYED_SONGPLAYS


def migrate_to_lake(
    songplays_df: DataFrame, users_df: DataFrame, songs_df: DataFrame, output_dir: str
) -> None:
    """Overwrite the lake at ``output_dir`` from the hourly job's fact and users tables and the staged song records.

    All fact rows and song records are preserved, including duplicates, and song matching is not rerun. Users and
    artists are deduplicated to one source row per id. Each table is read back and reconciled with its expected rows.

    Raises:
        CheckFailed: If a table fails reconciliation. The message names the table.
    """
    fact_df = (
        songplays_df.select(*hourly.SONGPLAYS.names)
        .drop("songplayid")
        .toDF(*UNKEYED_SONGPLAYS.names)
    )
    formatted_time = {
        "start_time": substring(
            col("start_time").cast("string"), 1, len("YYYY-MM-DD HH:MM:SS")
        )
    }
    time_columns = clock.calendar_parts("start_time", sunday=1) | formatted_time
    deduped_users_df = greatest_row(
        filter_not_null(users_df, "userid"),
        ["userid"],
        ["level", "gender", "last_name", "first_name"],
    )
    table_loads = [
        (lake.SONGPLAYS, fact_df.withColumns(time_columns)),
        (lake.SONGS, songs_df),
        (lake.ARTISTS, dimensions.artists(songs_df)),
        (lake.USERS, deduped_users_df.withColumnRenamed("userid", "user_id")),
        (
            lake.TIME,
            filter_not_null(fact_df, "start_time")
            .select("start_time")
            .distinct()
            .withColumns(time_columns),
        ),
    ]

    def migrate_table(table: Table, df: DataFrame) -> None:
        folder = Folder(songplays_df.sparkSession, output_dir, table)
        folder.load(df)
        verify_copy(folder, df)

    run_concurrently(
        songplays_df.sparkSession,
        [partial(migrate_table, *table_load) for table_load in table_loads],
    )


def verify_copy(folder: Folder, expected_df: DataFrame) -> None:
    """Raise ``CheckFailed`` unless the folder contains exactly the expected rows, ignoring generated surrogate keys."""
    column_pairs = [
        (name, name) for name in folder.table.names if name != folder.table.unique_id
    ]
    if mismatch_count := diff_rows(
        expected_df, folder.read_whole(), column_pairs
    ).count():
        raise CheckFailed(
            f"The lake's {folder.table.name} differ from their source in {mismatch_count} distinct rows."
        )
