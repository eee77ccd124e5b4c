"""Data quality checks and reports for the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from playmart.concurrency import run_concurrently
from playmart.functions import clock
from playmart.operators.differences import diff_rows
from playmart.operators.screening import max_bytes, not_null, validate_rows
from playmart.quality import checks, reports
from playmart.quality.checks import Check, format_result, single_value
from playmart.schemas import inputs
from playmart.sinks import Folder
from playmart.sources.tables import (
    create_literal_df,
    read_table,
    read_staged_events,
    read_staged_songs,
)
from playmart.star import facts
from playmart.star.events import filter_not_null, filter_plays
from playmart.star.facts import WAREHOUSE_REQUIRED_COLUMNS
from playmart.workspace import cached, new_folder_path

# Constraints a play must satisfy to load into the fact and users tables of a warehouse with 256-byte string columns.
PLAY_LIMITS = (
    *not_null([*WAREHOUSE_REQUIRED_COLUMNS, "firstname", "lastname", "gender"]),
    *max_bytes(
        256, ["artist", "song", "firstname", "lastname", "location", "useragent"]
    ),
    *max_bytes(1, ["gender"]),
)


def quality_suite(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Run the ten standard checks on the four dimensions, stopping each table's checks at its first failure.

    Returns one row per check with its status. In strict mode, a failure raises CheckFailed instead.
    """
    songs = read_staged_songs(spark, data_dir)
    timestamps = (
        filter_plays(read_staged_events(spark, data_dir), "ts").select("ts").distinct()
    )
    with cached(
        timestamps.select(clock.utc_second("ts").alias("start_time"))
    ) as time_dim:
        dimensions = {
            "users": (read_table(spark, data_dir, inputs.PRIOR_USERS), "userid"),
            "songs": (songs, "song_id"),
            "artists": (songs.select("artist_id").distinct(), "artist_id"),
            "time": (time_dim, "start_time"),
        }
        results = checks.run_suite(spark, checks.dimension_suite(dimensions), strict)
    report = [
        (table, check_no, result.check.name, result.observed, result.status)
        for table, table_results in results.items()
        for check_no, result in enumerate(table_results, start=1)
    ]
    schema = "table_name string, check_no int, check_name string, observed bigint, status string"
    return create_literal_df(spark, report, schema)


def check_custom_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check four business rules, each defined by a query, a result transform and an expected value.

    Returns one row per rule, with a message if it failed. A failure doesn't stop the other rules.
    """
    events = read_staged_events(spark, data_dir)
    songs = read_staged_songs(spark, data_dir)
    sessions = (
        filter_not_null(events, "sessionid")
        .groupBy("sessionid")
        .agg(expr("min(userid) < max(userid) AS shared"))
    )
    rules = [
        Check(
            "plays_have_user",
            filter_plays(events).selectExpr("count_if(userid IS NULL)"),
            0,
            single_value,
        ),
        Check(
            "one_user_per_session",
            sessions.selectExpr("count_if(shared)"),
            0,
            single_value,
        ),
        Check(
            "registered_first",
            events.selectExpr("count_if(ts < registration)"),
            0,
            single_value,
        ),
        Check(
            "durations_positive",
            songs.agg(F.min("duration")),
            True,
            lambda rows: (single_value(rows) or 0) > 0,
        ),
    ]
    report = [
        (
            result.check.name,
            format_result(result.observed),
            format_result(result.check.expected),
            result.status == checks.PASSED,
            result.message,
        )
        for result in checks.run_checks(spark, rules)
    ]
    schema = "check_name string, observed string, expected string, passed boolean, message string"
    return create_literal_df(spark, report, schema)


def check_has_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report column completeness for the staged and stored tables; a column with no non-null values fails.

    Returns one row per table and column. Empty strings and 0 count as values.
    """
    tables = (
        inputs.STAGING_EVENTS,
        inputs.STAGING_SONGS,
        inputs.PRIOR_SONGPLAYS,
        inputs.PRIOR_USERS,
    )
    return reports.union_with_labels(
        "table_name",
        {
            table.name: reports.column_completeness(read_table(spark, data_dir, table))
            for table in tables
        },
    )


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate primary keys, distinguishing exact duplicates from conflicting rows.

    Returns one row per table and duplicate key; distinct_rows > 1 means that the key's rows conflict.
    """
    keys = (
        (inputs.PRIOR_SONGPLAYS, "songplayid"),
        (inputs.PRIOR_USERS, "userid"),
        (inputs.STAGING_SONGS, "song_id"),
    )
    return reports.union_with_labels(
        "table_name",
        {
            table.name: reports.duplicate_keys(
                read_table(spark, data_dir, table).drop("load_date"), key
            )
            for table, key in keys
        },
    )


def check_valid_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that gender and level contain exactly the allowed values, and report unexpected and missing ones.

    Returns one row per table, column and value, including null. A column fails on any unexpected or missing value.
    """
    return reports.union_with_labels(
        "table_name",
        {
            table.name: reports.accepted_values_report(
                read_table(spark, data_dir, table), checks.USER_VALUES
            )
            for table in (inputs.PRIOR_USERS, inputs.STAGING_EVENTS)
        },
    )


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the referential integrity of the stored fact table against the user, song and artist dimensions.

    Returns one row per column and orphan key, with its fact row count and time range. Null foreign keys are allowed.
    """
    fact = read_table(spark, data_dir, inputs.PRIOR_SONGPLAYS)
    songs = read_staged_songs(spark, data_dir)
    foreign_keys = {
        "userid": (read_table(spark, data_dir, inputs.PRIOR_USERS), "userid"),
        "songid": (songs, "song_id"),
        "artistid": (songs, "artist_id"),
    }
    return reports.union_with_labels(
        "column_name",
        {
            column: reports.orphan_keys(fact, column, *target)
            for column, target in foreign_keys.items()
        },
    )


def check_declared_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write plays that satisfy the NOT NULL and length constraints, quarantine the rest and count violations by rule.

    Returns one row per rule and column. sole_violations counts the plays that would pass if only that rule were relaxed.
    """
    output_path = new_folder_path(spark, "screened")
    accepted = Folder(spark, output_path, inputs.STAGING_EVENTS)
    quarantine = Folder(spark, output_path, inputs.STAGING_EVENTS.rejects())
    plays = validate_rows(
        filter_plays(read_staged_events(spark, data_dir)), PLAY_LIMITS
    )
    run_concurrently(
        spark,
        [
            lambda: accepted.load(plays.accepted),
            lambda: quarantine.load(plays.rejected),
        ],
    )
    return reports.violation_counts(quarantine.read(), PLAY_LIMITS)


def check_delivery_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days whose log delivery is missing, or is less than half or more than twice the baseline volume.

    Returns one row per day from the first delivery to the last; usual_rows is the median of the previous two weeks.
    """
    return reports.delivery_volumes(read_staged_events(spark, data_dir), "log_date")


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conflicting source values that deduplicating by song, artist or user would hide.

    Returns one row per ID and conflicting attribute, with the row count of its most frequent value.
    """
    plays = filter_plays(read_staged_events(spark, data_dir))
    songs = read_staged_songs(spark, data_dir)
    artist_attributes = [
        "artist_name",
        "artist_location",
        "artist_latitude",
        "artist_longitude",
    ]
    return reports.union_with_labels(
        "dimension",
        {
            "songs": reports.attribute_conflicts(
                songs, "song_id", ["title", "artist_id", "year", "duration"]
            ),
            "artists": reports.attribute_conflicts(
                songs, "artist_id", artist_attributes
            ),
            "users": reports.attribute_conflicts(
                plays, "userid", ["firstname", "lastname", "gender", "level"]
            ),
        },
    )


def lake_warehouse_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the lake and warehouse fact tables row by row, so analysts can see where they differ.

    Returns one row per distinct fact row whose counts differ, classified as lake_only, warehouse_only or repeats.
    """
    events = read_staged_events(spark, data_dir)
    songs = read_staged_songs(spark, data_dir)
    indexes = run_concurrently(
        spark,
        [lambda: facts.warehouse_index(songs), lambda: facts.build_lake_index(songs)],
    )
    warehouse_fact = facts.warehouse_songplays(
        filter_plays(events, *WAREHOUSE_REQUIRED_COLUMNS), indexes[0]
    )
    lake_fact = facts.lake_songplays(filter_plays(events), indexes[1])
    column_pairs = [
        (name, col(name).cast(dtype))
        for name, dtype in facts.UNKEYED_SONGPLAYS.columns.items()
    ]
    diff_expr = "CASE WHEN left_rows = 0 THEN 'lake_only' WHEN right_rows = 0 THEN 'warehouse_only' ELSE 'repeats' END"
    return diff_rows(warehouse_fact, lake_fact, column_pairs).selectExpr(
        *warehouse_fact.columns,
        "left_rows AS warehouse_rows",
        "right_rows AS lake_rows",
        f"{diff_expr} AS difference",
    )
